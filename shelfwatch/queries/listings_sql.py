"""DuckDB reference SQL for the listing queries, run against views named after the input tables."""

from shelfwatch.queries.common_sql import (
    CLASSIFIED_LISTINGS,
    PRICED_LISTINGS,
    WHITESPACE_CHARS,
    USABLE_EXAMPLES,
    with_predicted_segment,
    finite_or_null,
    rounded_ratio,
    trim_whitespace,
    to_utc,
    to_utc_date,
)

VALIDATE_LISTINGS = f"""
SELECT listing_id, platform, faults = '' AS is_valid, faults
FROM (
    SELECT *, coalesce(price, price_sell, 0) AS amount, concat_ws(',',
        CASE WHEN regexp_full_match(coalesce(name, ''), '[{WHITESPACE_CHARS}]*') AND amount <= 0 THEN 'no_name_or_price' END,
        CASE WHEN amount < 0 THEN 'negative_price' END,
        CASE WHEN isfinite(rating) AND (rating < 0 OR rating > 5) THEN 'rating_range' END,
        CASE WHEN snapshot_ts IS NULL THEN 'no_snapshot_time' END) AS faults
    FROM listings)
"""

NORMALIZE_LISTINGS = f"""
SELECT listing_id, platform, nullif(trim(regexp_replace(name, '[{WHITESPACE_CHARS}]+', ' ', 'g'), ' '), '') AS name,
       CASE WHEN coalesce(price, price_sell) > 0 THEN coalesce(price, price_sell) END AS amount,
       CASE WHEN regexp_matches(sell, '[0-9]') THEN try_cast(regexp_extract(sell, '[0-9]+') AS BIGINT)
            WHEN regexp_matches(discount, '[0-9]') THEN try_cast(regexp_extract(discount, '[0-9]+') AS BIGINT)
            WHEN old_price > amount THEN (100 * (old_price::HUGEINT - amount) // old_price)::BIGINT END AS discount_pct,
       CASE WHEN rating > 0 AND rating <= 5 THEN rating END AS rating,
       coalesce(reviews_count, try_cast(regexp_replace(rating_count, '[^0-9]', '', 'g') AS BIGINT)) AS reviews,
       CASE WHEN availability <> '' THEN availability WHEN quantit <> '' THEN quantit END AS stock,
       nullif(img_url, '') AS img_url
FROM listings
"""

EXTRACT_METRO = f"""
SELECT listing_id,
       {trim_whitespace(r"regexp_extract(coalesce(location, ''), '[мМ][.]?([^,]+)', 1)")} AS metro_loose,
       nullif({trim_whitespace(rf"regexp_extract(location, '(?i)(?:^|\PL)(?:м[.]|метро[{WHITESPACE_CHARS}])([^,]*)', 1)")}, '') AS metro
FROM listings WHERE platform = 'avito'
"""

EXPORT_LISTING_SNAPSHOTS = f"""
SELECT listing_id, platform, {to_utc_date("snapshot_ts")} AS snapshot_date, {to_utc("snapshot_ts")} AS snapshot_ts,
       name, price, price_sell, rating, img_url
FROM listings
"""

EXPORT_DISPLAY_TABLE = """
SELECT coalesce(name, '') AS name, price, coalesce(discount, '') AS discount, price_discount,
       coalesce(quantit, '') AS quantit, coalesce(img_url, '') AS img_url, rating
FROM listings WHERE platform = 'ozon'
"""

SEGMENT_RULES = f"SELECT listing_id, amount, predicted_segment, confidence FROM {CLASSIFIED_LISTINGS}"

SEGMENT_REPORT = f"""
SELECT predicted_segment, count(*) AS n_listings,
       {rounded_ratio("100 * count(*)", "SELECT count(*) FROM listings", 1)} AS percent,
       (row_number() OVER (ORDER BY count(*) DESC, min(listing_id)))::INT AS place
FROM {CLASSIFIED_LISTINGS} GROUP BY predicted_segment
"""

SALE_PRICE_IMPACT = f"""
SELECT a.platform, a.predicted_segment AS segment_without, b.predicted_segment AS segment_with,
       count(*) AS n_listings, count(*) FILTER (a.confidence = 0.5) AS n_defaulted
FROM {with_predicted_segment("(SELECT *, coalesce(price, 0) AS amount FROM listings)")} a
JOIN {CLASSIFIED_LISTINGS} b USING (listing_id)
GROUP BY ALL
"""

KEYWORD_RULE_AUDIT = f"""
WITH hits AS (
    SELECT k.priority, l.predicted_segment, k.priority = min(k.priority) OVER (PARTITION BY listing_id) AS wins
    FROM {with_predicted_segment(PRICED_LISTINGS)} l JOIN segment_keywords k ON contains(lower(l.name), k.keyword))
SELECT priority, keyword, segment, count(wins) AS n_hits, count(*) FILTER (wins) AS n_wins,
       count(*) FILTER (wins AND predicted_segment = segment) AS n_agree, n_agree / nullif(n_wins, 0) AS agreement
FROM segment_keywords LEFT JOIN hits USING (priority)
GROUP BY priority, keyword, segment
"""

LABEL_RULE_AGREEMENT = f"""
SELECT DISTINCT platform, segment, predicted_segment AS rule_segment,
       count(*) OVER (PARTITION BY platform, segment, predicted_segment) AS n_labels,
       n_labels / count(*) OVER (PARTITION BY platform, segment) AS share,
       avg((segment = predicted_segment)::INT) OVER (PARTITION BY platform) AS platform_accuracy
FROM {with_predicted_segment(USABLE_EXAMPLES)}
"""

SEGMENT_PRICE_SUBTOTALS = f"""
SELECT CASE grouping(platform, segment, crawl_day)
           WHEN 0 THEN 'day' WHEN 1 THEN 'platform_segment' WHEN 3 THEN 'platform' WHEN 5 THEN 'segment' ELSE 'total'
       END AS grain,
       platform, segment, crawl_day, count(*) AS n_listings, count(*) FILTER (confidence = 0.5) AS n_defaulted,
       avg(amount) FILTER (amount > 0) AS mean_price, quantile_disc(amount, 0.5) FILTER (amount > 0) AS median_price
FROM (SELECT *, predicted_segment AS segment, {to_utc_date("snapshot_ts")} AS crawl_day FROM {CLASSIFIED_LISTINGS})
GROUP BY GROUPING SETS ((platform, segment, crawl_day), (platform, segment), (platform), (segment), ())
HAVING count(*) > 0
"""

PRICE_SUMMARY = """
SELECT platform, count(*) AS n_listings, count(amount) AS n_priced,
       (sum(amount) // count(amount))::BIGINT AS mean_price, min(amount) AS min_price, max(amount) AS max_price
FROM (SELECT platform, nullif(greatest(coalesce(price, price_sell), 0), 0) AS amount FROM listings)
GROUP BY platform
"""

PRICE_BANDS = f"""
WITH starts AS (
    SELECT true AS is_property, unnest([0, 1000000, 5000000, 10000000, 20000000, 50000000])::BIGINT AS band_min
    UNION ALL SELECT false, unnest([0, 10000, 50000, 100000, 500000])),
bands AS (SELECT *, lead(band_min) OVER (PARTITION BY is_property ORDER BY band_min) AS band_max FROM starts)
SELECT platform, band_min, band_max, count(*) AS n_listings
FROM {PRICED_LISTINGS} JOIN bands
  ON is_property = (platform = 'avito') AND amount >= band_min AND (band_max IS NULL OR amount < band_max)
GROUP BY ALL
"""

RATING_STATS = f"""
SELECT platform, count(given) AS n_rated, avg(given) AS mean_rating, min(given) AS min_rating, max(given) AS max_rating
FROM (SELECT platform, nullif({finite_or_null("rating")}, 0) AS given FROM listings)
GROUP BY platform
"""

AVAILABILITY_TOP5 = """
SELECT platform, (row_number() OVER (PARTITION BY platform ORDER BY count(*) DESC, min(listing_id)))::INT AS place,
       status, count(*) AS n_listings
FROM (SELECT *, coalesce(availability, quantit) AS status FROM listings)
WHERE status <> '' GROUP BY platform, status QUALIFY place <= 5
"""

DISCOUNT_SHARE = f"""
SELECT *, {rounded_ratio("100 * n_discounted", "n_listings", 1)} AS percent,
       100 * n_discounted // n_listings AS whole_percent
FROM (
    SELECT platform, count(*) AS n_listings,
           count(*) FILTER ((old_price <> 0 AND old_price > price) OR discount <> '' OR sell <> '') AS n_discounted
    FROM listings GROUP BY platform)
"""

STATISTICS_SHEET = f"""
SELECT unnest(range(1, 8))::INT AS line_no,
       unnest(['Всего товаров', 'Средняя цена', 'Мин. цена', 'Макс. цена', 'Средний рейтинг',
               'Товаров со скидкой', 'Товаров в наличии']) AS metric,
       unnest(list_transform(figures, lambda figure: coalesce(figure, 0))) AS figure
FROM (
    SELECT [count(*), {rounded_ratio("sum(price)", "count(price)", 2)}, min(price), max(price),
            {rounded_ratio("sum(stars) * 1000000", "count(stars) * 1000000", 2)},
            count(*) FILTER (discount <> ''), count(*) FILTER (quantit <> '')] AS figures
    FROM (SELECT *, {finite_or_null("rating")}::DECIMAL(18, 6) AS stars FROM listings WHERE platform = 'ozon'))
"""

SEGMENT_REVIEWS_IN_SQL = rf"""
SELECT platform, predicted_segment AS segment, count(*) AS n_listings, avg(confidence) AS mean_confidence,
       count(DISTINCT {to_utc_date("snapshot_ts")}) AS n_days, count(reviews) AS n_reviewed, avg(reviews) AS mean_reviews
FROM (
    SELECT *, regexp_extract(rating_count, '([0-9]+(?:[ \x{{a0}}\x{{2009}}][0-9]{{3}})*)(?:[^0-9]|$)', 1) AS grouped,
           coalesce(reviews_count, try_cast(regexp_replace(grouped, '[^0-9]', '', 'g') AS BIGINT)) AS reviews
    FROM {CLASSIFIED_LISTINGS})
GROUP BY platform, predicted_segment
"""

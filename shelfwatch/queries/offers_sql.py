"""DuckDB reference SQL for the offer queries, run against views named after the input tables."""

from shelfwatch.queries.common_sql import (
    CLASSIFIED_LISTINGS,
    LATEST_OFFERS,
    PRICED_LISTINGS,
    PRICED_OBSERVATIONS,
    WHITESPACE_CHARS,
    with_predicted_segment,
    to_utc,
    to_utc_date,
)
from shelfwatch.queries.listings_sql import EXTRACT_METRO
from shelfwatch.queries.pages_sql import CRAWL_REFETCH_LIST

_PRICE_POINTS = f"""(
    FROM {PRICED_OBSERVATIONS}
    QUALIFY listing_id = max(listing_id) OVER (PARTITION BY platform, img_url, snapshot_ts))"""

_CLOSING_PRICES = f"""
closing AS (
    SELECT platform, img_url, {to_utc_date("snapshot_ts")} AS crawl_day,
           last(amount ORDER BY snapshot_ts, listing_id) AS amount
    FROM {PRICED_OBSERVATIONS} GROUP BY ALL),
days AS (
    SELECT platform, crawl_day, lag(crawl_day) OVER (PARTITION BY platform ORDER BY crawl_day) AS previous_day
    FROM closing GROUP BY platform, crawl_day),
compared AS (
    SELECT platform, crawl_day, today.amount, earlier.amount AS earlier_amount
    FROM closing today
    FULL JOIN (
        SELECT d.platform, d.crawl_day, c.img_url, c.amount
        FROM days d JOIN closing c ON c.platform = d.platform AND c.crawl_day = d.previous_day
    ) earlier USING (platform, crawl_day, img_url))"""

_PRODUCT_OFFERS = rf"""(
    SELECT *, list_sort(list_distinct(regexp_extract_all(lower(name), '[\pL\pN]+'))) AS words
    FROM {LATEST_OFFERS} WHERE platform <> 'avito' AND len(words) > 0)"""

UPSERT_CURRENT_OFFERS = f"""
SELECT platform, img_url, listing_id, name, amount, predicted_segment,
       {to_utc("min(snapshot_ts) OVER offer")} AS first_seen, {to_utc("snapshot_ts")} AS last_seen,
       count(*) OVER offer AS n_sightings
FROM {CLASSIFIED_LISTINGS} WHERE img_url <> '' AND snapshot_ts IS NOT NULL
WINDOW offer AS (PARTITION BY platform, img_url)
QUALIFY row_number() OVER (offer ORDER BY snapshot_ts DESC, listing_id DESC) = 1
"""

OFFER_PRICE_HISTORY = f"""
WITH runs AS (
    SELECT platform, img_url, amount, {to_utc("min(snapshot_ts)")} AS valid_from, count(*) AS n_snapshots
    FROM (
        SELECT *, row_number() OVER (PARTITION BY platform, img_url ORDER BY snapshot_ts)
                - row_number() OVER (PARTITION BY platform, img_url, amount ORDER BY snapshot_ts) AS run
        FROM {_PRICE_POINTS})
    GROUP BY platform, img_url, amount, run)
SELECT platform, img_url, valid_from, lead(valid_from) OVER offer AS valid_to, amount,
       lag(amount) OVER offer AS previous_amount, n_snapshots
FROM runs WINDOW offer AS (PARTITION BY platform, img_url ORDER BY valid_from)
"""

DAILY_OFFER_CHANGES = f"""
WITH {_CLOSING_PRICES}
SELECT platform, crawl_day, previous_day,
       count(*) FILTER (earlier_amount IS NULL) AS n_new, count(*) FILTER (amount IS NULL) AS n_gone,
       count(*) FILTER (amount < earlier_amount) AS n_cheaper, count(*) FILTER (amount > earlier_amount) AS n_dearer,
       count(*) FILTER (amount = earlier_amount) AS n_same
FROM compared JOIN days USING (platform, crawl_day) WHERE previous_day IS NOT NULL GROUP BY ALL
"""

DAILY_PRICE_INDEX = f"""
WITH {_CLOSING_PRICES}
SELECT *, 100 * product(day_ratio) OVER (PARTITION BY platform ORDER BY crawl_day) AS price_index
FROM (
    SELECT platform, crawl_day, count(amount / earlier_amount) AS n_matched,
           coalesce(geomean(amount / earlier_amount), 1) AS day_ratio
    FROM compared GROUP BY ALL)
"""

SEGMENT_TRANSITIONS = f"""
SELECT platform, from_segment, predicted_segment AS to_segment, count(*) AS n_moves,
       count(DISTINCT img_url) AS n_offers, avg(ratio) AS mean_ratio
FROM (
    SELECT *, lag(predicted_segment) OVER offer AS from_segment, amount / lag(amount) OVER offer AS ratio
    FROM {with_predicted_segment(_PRICE_POINTS)} WINDOW offer AS (PARTITION BY platform, img_url ORDER BY snapshot_ts))
WHERE from_segment <> predicted_segment GROUP BY ALL
"""

PRICE_OUTLIERS = f"""
SELECT listing_id, platform, amount, usual_amount,
       CASE WHEN amount >= 10 * usual_amount::HUGEINT THEN 'high'
            WHEN usual_amount >= 10 * amount::HUGEINT THEN 'low' END AS direction
FROM {PRICED_LISTINGS} JOIN (
    SELECT platform, img_url, quantile_disc(amount, 0.5) AS usual_amount
    FROM {PRICED_LISTINGS} WHERE img_url <> '' GROUP BY ALL HAVING count(*) >= 3
) USING (platform, img_url)
WHERE direction IS NOT NULL
"""

CLAIMED_DISCOUNT_CHECK = f"""
SELECT c.listing_id, c.price, c.old_price, max(p.amount) AS highest_before,
       CASE WHEN highest_before IS NULL THEN 'no_history'
            WHEN highest_before >= c.old_price THEN 'confirmed' ELSE 'unconfirmed' END AS verdict
FROM (FROM {PRICED_OBSERVATIONS} WHERE price > 0 AND old_price > price) c
LEFT JOIN {PRICED_OBSERVATIONS} p
  ON p.platform = c.platform AND p.img_url = c.img_url
 AND epoch_us(c.snapshot_ts) - epoch_us(p.snapshot_ts) BETWEEN 1 AND 336 * 3600000000
GROUP BY c.listing_id, c.price, c.old_price
"""

TOP_RATED_OFFERS = f"""
SELECT platform, predicted_segment AS segment,
       (row_number() OVER (PARTITION BY platform, segment ORDER BY rating DESC, amount, img_url))::INT AS place,
       img_url, name, amount, rating
FROM {with_predicted_segment(LATEST_OFFERS)} WHERE rating > 0 AND rating <= 5 QUALIFY place <= 10
"""

METRO_PRICE_PER_SQM = f"""
SELECT metro, count(*) AS n_offers, median(amount / area) AS median_per_sqm, avg(area) AS mean_area
FROM (
    SELECT amount, metro, try_cast(
        replace(regexp_extract(lower(name), '([0-9]+(?:[.,][0-9]+)?)[{WHITESPACE_CHARS}]*м[²2]', 1), ',', '.') AS DOUBLE) AS area
    FROM {LATEST_OFFERS} JOIN ({EXTRACT_METRO}) USING (listing_id))
WHERE metro IS NOT NULL AND area > 0 GROUP BY metro
"""

CROSS_PLATFORM_PRICE_GAPS = f"""
SELECT array_to_string(words, ' ') AS product_key, count(DISTINCT platform) AS n_platforms, count(*) AS n_offers,
       count(DISTINCT predicted_segment) AS n_segments, min(amount) AS min_price, max(amount) AS max_price,
       first(platform ORDER BY amount, platform) AS cheapest_platform
FROM {with_predicted_segment(_PRODUCT_OFFERS)} GROUP BY product_key HAVING n_platforms > 1
"""

BEST_PRICE_HISTORY = rf"""
WITH daily AS (
    SELECT array_to_string(list_sort(list_distinct(regexp_extract_all(lower(name), '[\pL\pN]+'))), ' ') AS product_key,
           {to_utc_date("snapshot_ts")} AS day, first(platform ORDER BY amount, platform) AS best_platform,
           min(amount) AS best_amount
    FROM {PRICED_OBSERVATIONS} WHERE platform <> 'avito' AND product_key <> '' GROUP BY ALL),
marked AS (
    SELECT *, lag((day + 1, best_platform, best_amount)) OVER (PARTITION BY product_key ORDER BY day)
              IS DISTINCT FROM (day, best_platform, best_amount) AS is_new
    FROM daily)
SELECT product_key, min(day)::TIMESTAMP AS valid_from, (max(day) + 1)::TIMESTAMP AS valid_to, best_platform, best_amount
FROM (SELECT *, sum(is_new::INT) OVER (PARTITION BY product_key ORDER BY day) AS run FROM marked)
GROUP BY product_key, run, best_platform, best_amount
"""

OFFER_UNDERCUT_PERIODS = f"""
WITH periods AS (
    SELECT platform, img_url, array_to_string(words, ' ') AS product_key, valid_from, history.amount,
           coalesce(valid_to, ({to_utc_date("snapshot_ts")} + 1)::TIMESTAMP) AS valid_to
    FROM ({OFFER_PRICE_HISTORY}) history JOIN {_PRODUCT_OFFERS} USING (platform, img_url))
SELECT platform, img_url, product_key, greatest(own.valid_from, best.valid_from) AS undercut_from,
       least(own.valid_to, best.valid_to) AS undercut_to, amount, best_platform, best_amount
FROM periods own JOIN ({BEST_PRICE_HISTORY}) best USING (product_key)
WHERE undercut_from < undercut_to AND best_amount < amount AND best_platform <> platform
"""

MATCH_SIMILAR_PRODUCTS = f"""
WITH words AS (SELECT listing_id, platform, amount, len(words) AS n, unnest(words) AS word FROM {_PRODUCT_OFFERS})
SELECT a.listing_id AS listing_id_a, b.listing_id AS listing_id_b,
       count(*) / (a.n + b.n - count(*)) AS similarity, b.amount - a.amount AS price_gap
FROM words a JOIN words b ON a.word = b.word AND a.listing_id < b.listing_id AND a.platform <> b.platform
GROUP BY a.listing_id, b.listing_id, a.n, b.n, a.amount, b.amount
HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))
"""

OFFER_TIME_ON_MARKET = f"""
WITH offers AS (
    SELECT platform, arg_min(predicted_segment, (snapshot_ts, listing_id)) AS segment,
           max({to_utc_date("snapshot_ts")}) AS last_day, (last_day - min({to_utc_date("snapshot_ts")}) + 1)::INT AS n_days
    FROM {CLASSIFIED_LISTINGS} WHERE img_url <> '' AND snapshot_ts IS NOT NULL GROUP BY platform, img_url),
steps AS (
    SELECT platform, segment, n_days,
           sum(count(*)) OVER (PARTITION BY platform, segment ORDER BY n_days DESC)::BIGINT AS n_at_risk,
           count(*) FILTER (has_ended) AS n_ended, count(*) FILTER (NOT has_ended) AS n_open
    FROM (SELECT *, max(last_day) OVER (PARTITION BY platform) - last_day >= 3 AS has_ended FROM offers)
    GROUP BY platform, segment, n_days)
SELECT *, product(1 - n_ended / n_at_risk) OVER (PARTITION BY platform, segment ORDER BY n_days) AS share_listed
FROM steps
"""

PRICE_PERIOD_BLIND_TIME = f"""
WITH periods AS ({OFFER_PRICE_HISTORY}),
failed AS (
    SELECT site, {to_utc("min(fetched_at)")} AS first_fetch, {to_utc("max(fetched_at)")} AS last_fetch
    FROM crawl_pages SEMI JOIN ({CRAWL_REFETCH_LIST}) USING (site, run_id) GROUP BY site, run_id),
shared AS (
    SELECT platform, img_url, valid_from, epoch_us(greatest(first_fetch, valid_from)) AS since,
           epoch_us(least(last_fetch, valid_to)) AS until
    FROM periods JOIN failed
        ON site = platform AND last_fetch >= valid_from AND first_fetch < coalesce(valid_to, 'infinity'::TIMESTAMP)),
totals AS (
    SELECT platform, img_url, valid_from, count(*) AS n, sum(greatest(until - greatest(since, reached), 0)) AS micros
    FROM (SELECT *, max(until) OVER (
              PARTITION BY platform, img_url, valid_from ORDER BY since ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
          ) AS reached FROM shared)
    GROUP BY ALL)
SELECT platform, img_url, valid_from, valid_to, amount, coalesce(n, 0) AS n_failed_runs,
       (coalesce(micros, 0) // 1000000)::BIGINT AS blind_seconds
FROM periods LEFT JOIN totals USING (platform, img_url, valid_from)
"""

VALUE_BY_COMPARABLES = rf"""
WITH offers AS (
    SELECT listing_id, metro, regexp_extract(lower(name), '\pL+') AS kind, amount,
           replace(regexp_extract(lower(name), '([0-9]+(?:[.,][0-9]+)?)[{WHITESPACE_CHARS}]*м[²2]', 1), ',', '.') AS stated,
           try_cast(stated AS DOUBLE) AS area, try_cast(stated AS DECIMAL(37, 18)) AS exact
    FROM {LATEST_OFFERS} JOIN ({EXTRACT_METRO}) USING (listing_id) WHERE metro IS NOT NULL AND area > 0),
nearest AS (
    SELECT own.listing_id, other.listing_id AS other_id, other.amount / other.area AS per_sqm,
           row_number() OVER (PARTITION BY own.listing_id ORDER BY abs(other.exact - own.exact), other_id) AS place
    FROM offers own JOIN offers other USING (metro, kind) WHERE other.listing_id <> own.listing_id QUALIFY place <= 5)
SELECT listing_id, metro, kind, area, amount, count(other_id)::INT AS n_comparables,
       arg_min(other_id, place) AS nearest_id, area * median(per_sqm) AS estimate, amount / estimate AS price_ratio
FROM offers LEFT JOIN nearest USING (listing_id) GROUP BY listing_id, metro, kind, area, amount
"""

_WEEK_START = f"date_trunc('week', {to_utc_date('snapshot_ts')})::DATE"

# Exact counts. The estimates match them as long as no assortment exceeds the sketch capacity.
APPROX_ASSORTMENT_OVERLAP = rf"""
WITH assortments AS (
    SELECT platform, {_WEEK_START} AS week, list(DISTINCT array_to_string(words, ' ')) AS products
    FROM (SELECT *, list_sort(list_distinct(regexp_extract_all(lower(name), '[\pL\pN]+'))) AS words FROM listings)
    WHERE platform <> 'avito' AND snapshot_ts IS NOT NULL AND len(words) > 0 GROUP BY ALL)
SELECT a.platform AS platform_a, a.week AS week_a, b.platform AS platform_b, b.week AS week_b,
       len(list_intersect(a.products, b.products)) AS n_shared,
       len(a.products) - n_shared AS n_only_a, len(b.products) - n_shared AS n_only_b
FROM assortments a JOIN assortments b
    ON a.week = b.week AND a.platform < b.platform OR a.platform = b.platform AND a.week < b.week
"""

APPROX_ASSORTMENT_TURNOVER = rf"""
WITH sold AS (
    SELECT DISTINCT platform, {_WEEK_START} AS week_start, array_to_string(words, ' ') AS product
    FROM (SELECT *, list_sort(list_distinct(regexp_extract_all(lower(name), '[\pL\pN]+'))) AS words FROM listings)
    WHERE platform <> 'avito' AND snapshot_ts IS NOT NULL AND len(words) > 0),
numbered AS (SELECT *, dense_rank() OVER (PARTITION BY platform ORDER BY week_start) AS week_no FROM sold),
traced AS (
    SELECT *, week_no - lag(week_no) OVER (PARTITION BY platform, product ORDER BY week_no) AS gap,
           count(*) OVER (PARTITION BY week_start, product) AS n_platforms
    FROM numbered),
weeks AS (
    SELECT platform, week_start, count(*) AS n_products, count(*) FILTER (gap = 1) AS n_kept,
           count(*) FILTER (gap > 1) AS n_returned, count(*) FILTER (gap IS NULL) AS n_new,
           count(*) FILTER (n_platforms = 1) AS n_exclusive
    FROM traced GROUP BY ALL)
SELECT * EXCLUDE (n_exclusive),
       lag(n_products, 1, 0) OVER (PARTITION BY platform ORDER BY week_start) - n_kept AS n_dropped, n_exclusive
FROM weeks
"""

WEEKLY_TITLE_TRENDS = rf"""
WITH kept AS (
    SELECT platform, {_WEEK_START} AS week_start,
           regexp_extract_all(lower(last(name ORDER BY snapshot_ts, listing_id)), '[\pL\pN_]{{2,}}') AS words
    FROM listings WHERE img_url <> '' AND snapshot_ts IS NOT NULL GROUP BY platform, img_url, week_start),
sizes AS (SELECT platform, week_start, count(*) AS n_all FROM kept GROUP BY ALL),
shares AS (
    SELECT platform, week_start, term, count(*) AS n_offers, count(*) / any_value(n_all) AS share
    FROM (SELECT *, unnest(list_distinct(words || list_transform(words[2:], lambda w, i: words[i] || ' ' || w))) AS term
          FROM kept)
    JOIN sizes USING (platform, week_start) GROUP BY ALL)
SELECT now.platform, now.week_start,
       row_number() OVER (PARTITION BY now.platform, now.week_start ORDER BY now.n_offers DESC, now.term)::INT AS place,
       now.term, now.n_offers, now.share, if(n_all IS NULL, NULL, coalesce(earlier.share, 0)) AS previous_share
FROM shares now
LEFT JOIN sizes ON sizes.platform = now.platform AND sizes.week_start = now.week_start - 7
LEFT JOIN shares earlier
    ON earlier.platform = now.platform AND earlier.week_start = now.week_start - 7 AND earlier.term = now.term
QUALIFY place <= 50
"""

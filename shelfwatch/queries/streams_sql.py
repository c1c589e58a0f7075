"""DuckDB reference SQL over the input tables for the streaming jobs' output after all batches are processed."""

from shelfwatch.queries.common_sql import (
    CLASSIFIED_LISTINGS,
    VALIDATED_PAGES,
    PRICED_OBSERVATIONS,
    to_utc,
    to_utc_date,
)

_ON_TIME = "epoch_us(loaded_at) - epoch_us(snapshot_ts) BETWEEN 0 AND 24 * 3600000000"

STREAM_CRAWL_HEALTH = f"""
SELECT site, min(fetched) AS first_fetch, max(fetched) AS last_fetch, count(*) AS n_pages,
       count(*) FILTER (verdict <> 'ok') AS n_rejected, count(*) FILTER (verdict = 'captcha') AS n_captcha,
       min(fetched) FILTER (verdict <> 'ok') AS first_failure
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY site ORDER BY fetched) AS burst
    FROM (
        SELECT site, verdict, {to_utc("fetched_at")} AS fetched,
               fetched > lag(fetched) OVER (PARTITION BY site ORDER BY fetched) + INTERVAL 10 MINUTES AS starts
        FROM {VALIDATED_PAGES}))
GROUP BY site, burst
"""

STREAM_REFETCH_OUTCOMES = f"""
WITH fetches AS (
    SELECT *, (run_id, site, category_code, category, page_no) AS page, epoch_us(fetched_at) AS time
    FROM {VALIDATED_PAGES} WHERE epoch_us(landed_at) - time BETWEEN 0 AND 24 * 3600000000)
SELECT bad.page_id, bad.site, bad.verdict, if(good.page_id IS NULL, 'unrecovered', 'recovered') AS outcome,
       good.page_id AS repair_page_id, (good.time - bad.time) // 1000000 AS wait_seconds
FROM (FROM fetches WHERE verdict <> 'ok') bad
LEFT JOIN (FROM fetches WHERE verdict = 'ok') good
    ON good.page = bad.page AND good.time > bad.time AND good.time <= bad.time + 3600000000
QUALIFY row_number() OVER (PARTITION BY bad.page_id ORDER BY good.time, good.page_id) = 1
"""

STREAM_SILENCE_ALERTS = f"""
WITH fresh AS (
    SELECT site, verdict, {to_utc("fetched_at")} AS time FROM {VALIDATED_PAGES}
    WHERE epoch_us(landed_at) - epoch_us(fetched_at) BETWEEN 0 AND 600000000)
SELECT sign.site, sign.time AS silent_since, count(later.verdict) AS n_rejected,
       if(n_rejected > 0, 'blocked', 'stopped') AS cause
FROM (SELECT DISTINCT site, time FROM fresh WHERE verdict = 'ok') sign
LEFT JOIN fresh later ON later.site = sign.site AND later.time > sign.time AND later.time <= sign.time + INTERVAL 1 HOUR
WHERE sign.time + INTERVAL 70 MINUTES < (SELECT {to_utc("max(landed_at)")} FROM crawl_pages)
GROUP BY sign.site, sign.time HAVING count(*) FILTER (later.verdict = 'ok') = 0
"""

STREAM_SEGMENT_WINDOWS = f"""
SELECT time_bucket(INTERVAL 6 HOURS, {to_utc("snapshot_ts")}) - to_hours(back) AS window_start,
       platform, predicted_segment, count(*) AS n_listings, avg(amount) FILTER (amount > 0) AS mean_price
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM {CLASSIFIED_LISTINGS} WHERE {_ON_TIME})
GROUP BY ALL
"""

STREAM_DEDUP_OFFERS = f"""
SELECT platform, img_url, {to_utc_date("l.snapshot_ts")} AS crawl_day, listing_id, {to_utc("l.snapshot_ts")} AS snapshot_ts,
       coalesce(price, price_sell) AS amount
FROM (FROM listings WHERE img_url <> '' AND {_ON_TIME}) l
QUALIFY row_number() OVER (PARTITION BY platform, img_url, crawl_day ORDER BY loaded_at, listing_id) = 1
"""

STREAM_PRICE_DROP_ALERTS = f"""
WITH accepted AS (
    FROM {PRICED_OBSERVATIONS}
    QUALIFY (snapshot_ts <= max(snapshot_ts) OVER (
        PARTITION BY platform, img_url ORDER BY loaded_at, listing_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE)
SELECT listing_id, platform, img_url, {to_utc("snapshot_ts")} AS snapshot_ts, amount,
       lag(amount) OVER (PARTITION BY platform, img_url ORDER BY loaded_at, listing_id) AS previous_amount
FROM accepted QUALIFY 10 * amount::HUGEINT <= 9 * previous_amount::HUGEINT
"""

"""DuckDB reference SQL for the file queries, run against views named after the input tables.

Queries that parse the files' JSON have no reference SQL; the tests check them against Python's JSON parser.
"""

SNAPSHOT_TIMES_FROM_NAMES = r"""
WITH forms(place, shape) AS (VALUES
    (1, '\d{4}(_\d\d){5}'), (2, '\d{4}(_\d\d){4}'), (3, '\d{4}-\d\d-\d\d_\d\d-\d\d'), (4, '\d{8}_\d{6}')),
stamped AS (
    SELECT file_id, landed_at, arg_min(regexp_extract(file_name, '(' || shape || ')\.json$', 1), place) AS stamp
    FROM listing_files LEFT JOIN forms ON regexp_matches(file_name, shape || '\.json$') GROUP BY ALL)
SELECT file_id,
       try_strptime(stamp, ['%Y_%m_%d_%H_%M_%S', '%Y_%m_%d_%H_%M', '%Y-%m-%d_%H-%M', '%Y%m%d_%H%M%S']) AS snapshot_ts,
       floor((epoch_us(landed_at) - epoch_us(snapshot_ts)) / 1000000)::BIGINT AS lag_seconds
FROM stamped
"""

REPEATED_SNAPSHOT_FILES = """
SELECT file_id, first_value(file_id) OVER by_age AS original_file_id, count(*) OVER (PARTITION BY body) AS group_size,
       folder = first_value(folder) OVER by_age AS same_folder
FROM listing_files WHERE body <> ''
WINDOW by_age AS (PARTITION BY body ORDER BY landed_at, file_id)
QUALIFY file_id <> original_file_id
"""

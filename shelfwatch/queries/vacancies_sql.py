"""DuckDB reference SQL for the vacancy queries, run against views named after the input tables."""

from shelfwatch.queries.common_sql import finite_or_null

_DOCUMENTS = f"""(
    SELECT *, {finite_or_null("salary['from']")} AS low, {finite_or_null("salary['to']")} AS high, salary.currency AS currency,
           coalesce((low + high) / 2, low, high) AS midpoint
    FROM vacancies)"""

_BANDS = f"""(
    SELECT collection_name, unnest(generate_series(20000, floor(max(greatest(low, high)))::BIGINT, 10000)) AS band_min
    FROM {_DOCUMENTS} GROUP BY collection_name)"""

SALARY_MEAN = f"""
SELECT collection_name, count(*) AS n_docs, count(midpoint) AS n_salaried, avg(midpoint) AS mean_salary
FROM {_DOCUMENTS} GROUP BY collection_name
"""

SALARY_BAND_MEMBERS = f"""
SELECT doc_id, band_min, collection_name, id, name,
       CASE WHEN has_low AND has_high THEN 'both' WHEN has_low THEN 'from' ELSE 'to' END AS matched_by
FROM (
    SELECT *, low >= band_min AND low < band_min + 10000 AS has_low,
           high >= band_min AND high < band_min + 10000 AS has_high
    FROM {_DOCUMENTS} JOIN {_BANDS} USING (collection_name))
WHERE has_low OR has_high
"""

SALARY_BANDS = f"""
SELECT collection_name, band_min, band_min || ' - ' || (band_min + 10000) AS band_label, count(doc_id) AS n_vacancies
FROM {_BANDS} LEFT JOIN ({SALARY_BAND_MEMBERS}) USING (collection_name, band_min)
GROUP BY collection_name, band_min
"""

FLATTEN_AREA_TREE = """
WITH regions AS (SELECT id AS country_id, name AS country_name, unnest(areas) AS region FROM area_tree)
SELECT country_id, country_name, town.id AS area_id, town.name AS area_name
FROM (SELECT *, unnest(region.areas) AS town FROM regions) WHERE town IS NOT NULL
UNION ALL
SELECT country_id, country_name, region.id, region.name
FROM regions WHERE region IS NOT NULL AND coalesce(list_count(region.areas), 0) = 0
"""

SALARY_BY_AREA = f"""
WITH areas AS (
    FROM ({FLATTEN_AREA_TREE})
    QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY country_id, area_name NULLS LAST) = 1),
counted AS (
    SELECT coalesce(a.country_id, 'unknown') AS country_id, coalesce(a.area_id, 'unknown') AS area_id,
           coalesce(d.currency, 'unknown') AS currency,
           CASE WHEN a.area_id IS NULL THEN 'unknown' ELSE a.area_name END AS area_name, midpoint
    FROM {_DOCUMENTS} d LEFT JOIN areas a ON a.area_id = d.area_id
    WHERE midpoint IS NOT NULL QUALIFY id IS NULL OR doc_id = max(doc_id) OVER (PARTITION BY id))
SELECT country_id, area_id, currency, area_name, count(*) AS n_vacancies, avg(midpoint) AS mean_salary,
       any_value(in_country) AS country_mean
FROM (SELECT *, avg(midpoint) OVER (PARTITION BY country_id, currency) AS in_country FROM counted)
GROUP BY ALL
"""

_SAME_CURRENCY = "dated.currency IS NOT DISTINCT FROM earlier.currency"

VACANCY_CHURN = rf"""
WITH dated AS (
    SELECT id, midpoint, currency, try_strptime(collection_name, '%d-%m-%Y')::DATE AS collection_date
    FROM {_DOCUMENTS}
    WHERE id IS NOT NULL AND regexp_full_match(collection_name, '\d\d-\d\d-\d\d\d\d') AND collection_date IS NOT NULL
    QUALIFY doc_id = max(doc_id) OVER (PARTITION BY collection_name, id)),
dates AS (
    SELECT collection_date, lag(collection_date) OVER (ORDER BY collection_date) AS previous_date
    FROM dated GROUP BY collection_date),
earlier AS (
    SELECT dates.collection_date, id, midpoint, currency FROM dates JOIN dated ON dated.collection_date = previous_date)
SELECT collection_date, previous_date,
       count(*) FILTER (earlier.id IS NULL) AS n_opened, count(*) FILTER (dated.id IS NULL) AS n_closed,
       count(*) FILTER (dated.id = earlier.id) AS n_kept,
       count(*) FILTER ({_SAME_CURRENCY} AND dated.midpoint > earlier.midpoint) AS n_raised,
       count(*) FILTER ({_SAME_CURRENCY} AND dated.midpoint < earlier.midpoint) AS n_lowered
FROM dated FULL JOIN earlier USING (collection_date, id) JOIN dates USING (collection_date)
WHERE previous_date IS NOT NULL GROUP BY ALL
"""

"""DuckDB reference SQL for the page and card-text queries, run against views named after the input tables.

Queries that parse HTML have no reference SQL; the tests check them against a tree built by Python's HTML parser.
"""

from shelfwatch.queries.common_sql import VALIDATED_PAGES, WHITESPACE_CHARS

PAGE_GATE = (
    f"SELECT page_id, site, verdict, length(html) AS html_length FROM {VALIDATED_PAGES}"
)

CRAWL_REFETCH_LIST = f"""
SELECT run_id, site, category_code, category, page_no::INT AS page_no, count(page_id) AS n_attempts,
       coalesce(last(verdict ORDER BY fetched_at, page_id), 'absent') AS reason,
       'catalog/' || category_code || '/' || category || '/' AS category_path,
       (min(page_no) OVER (PARTITION BY run_id, site, category_code, category))::INT AS resume_page
FROM (
    SELECT run_id, site, category_code, category, unnest(generate_series(1, max(page_no))) AS page_no
    FROM crawl_pages GROUP BY run_id, site, category_code, category
) LEFT JOIN {VALIDATED_PAGES} USING (run_id, site, category_code, category, page_no)
GROUP BY run_id, site, category_code, category, page_no HAVING count(*) FILTER (verdict = 'ok') = 0
"""

CLEAN_CARD_RATINGS = r"""
SELECT card_id,
       try_cast(replace(regexp_extract(rating_text, '[0-9]+([.,][0-9]+)?'), ',', '.') AS DOUBLE) AS rating,
       try_cast(regexp_replace(
           regexp_extract(reviews_text, '([0-9]+(?:[ \x{a0}\x{2009}][0-9]{3})*)(?:[^0-9]|$)', 1), '[^0-9]', '', 'g'
       ) AS BIGINT) AS reviews_count
FROM card_texts
"""

RESOLVE_CARD_IMAGES = f"""
SELECT card_id, CASE WHEN starts_with(address, '//') THEN 'https:' || address ELSE address END AS img_url, taken_from
FROM (
    SELECT card_id,
           CASE WHEN img.src <> '' THEN 'src' WHEN img.data_src <> '' THEN 'data_src'
                WHEN img.data_url <> '' THEN 'data_url' WHEN img.srcset <> '' THEN 'srcset' END AS taken_from,
           CASE taken_from WHEN 'src' THEN img.src WHEN 'data_src' THEN img.data_src WHEN 'data_url' THEN img.data_url
                WHEN 'srcset' THEN regexp_extract(split_part(img.srcset, ',', 1), '[^{WHITESPACE_CHARS}]+') END AS address
    FROM card_texts)
"""

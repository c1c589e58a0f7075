"""DuckDB reference SQL for the feature queries, run against views named after the input tables."""

from shelfwatch.queries.common_sql import (
    CLASSIFIED_LISTINGS,
    LATEST_OFFERS,
    USABLE_EXAMPLES,
    with_predicted_segment,
)

_TERMS = rf"""(
    SELECT label_id, unnest(words || list_transform(words[2:], lambda word, i: words[i] || ' ' || word)) AS term
    FROM (
        SELECT label_id, list_filter(
            regexp_extract_all(lower(platform || ' ' || name), '[\pL\pN_]+'), lambda word: length(word) > 1) AS words
        FROM {USABLE_EXAMPLES}))"""


def _has_segment_keyword(segment: str) -> str:
    return f"EXISTS (FROM segment_keywords WHERE segment = '{segment}' AND contains(lower(title), keyword))::INT"


LISTING_FEATURES = rf"""
SELECT listing_id, greatest(amount, 0) AS price,
       (platform = 'avito')::INT AS platform_avito, (platform = 'ozon')::INT AS platform_ozon,
       (platform = 'citilink')::INT AS platform_citilink, (platform = 'wildberries')::INT AS platform_wildberries,
       length(title)::INT AS name_length,
       len(regexp_extract_all(title, '[\p{{Nd}}⁰¹²³⁴⁵⁶⁷⁸⁹₀₁₂₃₄₅₆₇₈₉]'))::INT AS digit_count,
       len(regexp_extract_all(title, '[\p{{Lu}}Ⅰ-ⅯⒶ-Ⓩ🄰-🅉🅐-🅩🅰-🆉]'))::INT AS uppercase_count,
       (amount > 0)::INT AS has_price,
       {_has_segment_keyword("Люкс")} AS keyword_luxury,
       {_has_segment_keyword("Премиум")} AS keyword_premium,
       {_has_segment_keyword("Бюджетный")} AS keyword_budget
FROM (SELECT listing_id, platform, coalesce(name, '') AS title, coalesce(price, price_sell, 0) AS amount FROM listings)
"""

TFIDF_VOCABULARY = f"""
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, n_occurrences, n_docs,
       ln((1 + (SELECT count(*) FROM {USABLE_EXAMPLES})) / (1 + n_docs)) + 1 AS idf
FROM (
    SELECT term, count(*) AS n_occurrences, count(DISTINCT label_id) AS n_docs
    FROM {_TERMS} GROUP BY term ORDER BY n_occurrences DESC, term LIMIT 50)
"""

TFIDF_WEIGHTS = f"""
SELECT label_id, term, tf, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY label_id)) AS weight
FROM (SELECT label_id, term, idf, count(*) AS tf FROM {_TERMS} JOIN ({TFIDF_VOCABULARY}) USING (term) GROUP BY ALL)
"""

SCALE_PRICES_ENCODE_LABELS = f"""
SELECT label_id, segment, (dense_rank() OVER (ORDER BY segment) - 1)::INT AS label_index,
       coalesce((base - price_mean) / nullif(price_std, 0), 0) AS price_scaled, price_mean, price_std
FROM (
    SELECT *, avg(base) OVER () AS price_mean, stddev_pop(base) OVER () AS price_std
    FROM (SELECT *, greatest(amount, 0) AS base FROM {USABLE_EXAMPLES}))
"""

PROPOSE_SEGMENT_KEYWORDS = rf"""
WITH examples AS MATERIALIZED (
    SELECT lower(name) AS title, predicted_segment AS segment, regexp_extract_all(title, '[\pL\pN_]{{2,}}') AS words
    FROM {with_predicted_segment(LATEST_OFFERS)}),
defaulted AS MATERIALIZED (
    SELECT lower(name) AS title FROM {CLASSIFIED_LISTINGS} WHERE amount = 0 AND confidence = 0.5),
candidates AS (
    SELECT keyword FROM (
        SELECT unnest(list_distinct(words || list_transform(words[2:], lambda word, i: words[i] || ' ' || word)))
            AS keyword
        FROM examples)
    WHERE keyword NOT IN (SELECT keyword FROM segment_keywords) GROUP BY keyword HAVING count(*) >= 10),
proposals AS (
    SELECT keyword, segment, sum(count(*)) OVER (PARTITION BY keyword)::BIGINT AS n_hits, count(*) AS n_agree
    FROM candidates JOIN examples ON contains(title, keyword)
    GROUP BY keyword, segment QUALIFY n_hits >= 10 AND 10 * n_agree >= 7 * n_hits)
SELECT *, (SELECT count(*) FROM defaulted WHERE contains(title, keyword)) AS n_defaulted FROM proposals
"""

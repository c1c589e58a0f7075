"""Reference DuckDB SQL for the corpus queries that can be expressed in SQL."""

_LINES_CTE = r"""
lines AS (
    SELECT *, trim(regexp_replace(lower(line), '[\x20\x09-\x0D]+', ' ', 'g'), ' ') AS normal
    FROM (SELECT doc_id, source, md5(coalesce(text, '')) || (text IS NULL) AS content,
                 unnest(string_split(text, chr(10))) AS line,
                 generate_subscripts(string_split(text, chr(10)), 1) AS line_no
          FROM documents))"""

QUALITY_VERDICTS = rf"""
WITH {_LINES_CTE},
hosts AS (SELECT source, count(DISTINCT (text IS NULL, text)) AS n_texts FROM documents GROUP BY ALL),
template AS (
    SELECT lines.source, normal FROM lines JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source
    GROUP BY lines.source, normal, n_texts
    HAVING count(DISTINCT content) > least(2000, greatest(5, n_texts / 100))),
by_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup, count(template.normal) AS n_removed,
           sum(len(string_split(template.normal, ' '))) AS n_lost
    FROM lines LEFT JOIN template
        ON lines.source IS NOT DISTINCT FROM template.source AND lines.normal = template.normal
    WHERE lines.normal <> '' GROUP BY ALL),
worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents),
windows AS (
    SELECT doc_id, start, list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        AS five
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM worded)),
repeats AS (
    SELECT doc_id, count(DISTINCT position) AS n_repeated
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS position
          FROM (FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1))
    GROUP BY ALL),
measured AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(list_aggregate(words, 'string_agg', '')), 0) AS word_chars,
           n_symbols, coalesce(n_dup, 0) AS n_dup_lines, coalesce(n_repeated, 0) AS n_repeat_words,
           coalesce(n_removed, 0) AS n_removed_lines, coalesce(n_lost, 0)::BIGINT AS n_removed_words,
           n_words - n_removed_words < greatest(10, n_words / 5) AS too_little
    FROM worded LEFT JOIN by_lines USING (doc_id) LEFT JOIN repeats USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed, NOT base_failed AND NOT too_little AS kept,
       n_removed_words > 0 AND too_little AS depleted, n_removed_lines, n_removed_words
FROM measured"""

BOILERPLATE_REMOVED = f"""
WITH {_LINES_CTE},
worded AS (
    SELECT doc_id, (source IS NULL, source) AS site, line_no, normal, len(string_split(normal, ' ')) AS n_words,
           count(DISTINCT site) OVER (PARTITION BY normal) >= 10 AS is_shared
    FROM lines WHERE normal <> ''),
texts AS (
    SELECT doc_id, md5(string_agg(normal, chr(10) ORDER BY line_no)) AS whole,
           sum(if(is_shared, 0, n_words)) >= greatest(10, sum(n_words) / 5) AS has_own_text
    FROM worded GROUP BY ALL),
shared AS (FROM worded JOIN texts USING (doc_id) WHERE is_shared),
bodies AS (
    SELECT normal FROM shared GROUP BY ALL
    HAVING count(DISTINCT site) FILTER (NOT has_own_text) > count(DISTINCT site) FILTER (has_own_text)),
holders AS (
    SELECT normal, first(whole ORDER BY body_words DESC, doc_id) AS whole
    FROM (SELECT *, sum(n_words) OVER (PARTITION BY doc_id) AS body_words FROM shared JOIN bodies USING (normal))
    GROUP BY ALL),
removed AS (SELECT doc_id, line_no, true AS goes FROM shared ANTI JOIN holders USING (normal, whole)),
edits AS (
    SELECT doc_id, count(goes)::INT AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (goes IS NULL), '') AS rest
    FROM lines LEFT JOIN removed USING (doc_id, line_no) GROUP BY ALL HAVING n_removed > 0)
SELECT doc_id, coalesce(rest, text) AS text, lang, source, coalesce(length(rest), n_chars) AS n_chars,
       coalesce(n_removed, 0) AS n_removed_lines
FROM documents LEFT JOIN edits USING (doc_id)"""

NEAREST_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM (SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
      FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
      WHERE query.vec_id % 100 = 0)
QUALIFY rank <= 10"""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SOURCE_DIVERGENCE = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents),
occurrences AS (SELECT row_no, lang, source, unnest(terms) AS term FROM texts),
kept AS (SELECT lang, term, count(*) AS in_lang FROM occurrences GROUP BY ALL HAVING count(DISTINCT row_no) >= 3),
groups AS (SELECT DISTINCT lang, source FROM texts),
counts AS (
    SELECT lang, source, term, in_lang::HUGEINT AS in_lang, coalesce(n, 0)::HUGEINT AS n
    FROM groups JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM occurrences GROUP BY ALL) USING (lang, source, term)),
shares AS (
    SELECT lang, source, term, n,
           1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p,
           1 + 1000000000 * (in_lang + 1) // sum(in_lang + 1) OVER (PARTITION BY lang, source) AS q
    FROM counts),
gaps AS (
    SELECT lang, own.source, other.source AS item, sum((own.p - other.p) * (own.p - other.p) // other.p) AS value
    FROM shares own JOIN shares other USING (lang, term) GROUP BY ALL),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM (SELECT lang, own.source, other.source AS item FROM groups own JOIN groups other USING (lang))
    LEFT JOIN gaps USING (lang, source, item) WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 200"""

_NORMALISED_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_NORMALISED_WORDS} AS words FROM documents),
windows AS (
    SELECT item_id::VARCHAR AS item, words[first:first + 9] AS wanted
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS first
          FROM (SELECT item_id, {_NORMALISED_WORDS} AS words FROM benchmark) WHERE len(words) > 0)),
passages AS (
    SELECT row_no, start, word,
           list(word) OVER (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)),
hits AS (
    SELECT row_no, count(DISTINCT position) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT row_no, item, unnest(range(start, start + len(wanted))) AS position
          FROM passages JOIN windows ON word = wanted[1] AND ahead[:len(wanted)] = wanted)
    GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.row_no IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)"""

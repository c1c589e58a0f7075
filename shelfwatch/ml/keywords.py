"""Mine title keywords that predict a listing's price segment.

A keyword matches any substring of a title, including part of a word. Testing every candidate against every title
would require a cross join. However, a match always lies within one *fragment*: a word, or two words separated by a
space. So only the distinct fragments are exploded into substrings, which are then equi-joined to the candidates.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    expr,
    inline,
    length,
    lower,
    spark_partition_id,
)

from shelfwatch.config.rules import SegmentRules
from shelfwatch.functions.arrays import long_array_sql
from shelfwatch.functions.json_values import typed_literal
from shelfwatch.ml.features import extract_title_terms
from shelfwatch.operators.listings import get_latest_offers, with_amount
from shelfwatch.operators.ordering import with_running_total
from shelfwatch.operators.segments import BY_DEFAULT, BY_KEYWORD, classify
from shelfwatch.operators.skew import size_aware_join
from shelfwatch.sources.tables import collect_settings, repartition_small_scan
from shelfwatch.sources.workspace import materialize

MIN_EXAMPLES = 10
MIN_AGREEMENT = Fraction(str(BY_KEYWORD))

_WORD_CHAR = r"[\p{L}\p{N}_]"
_FRAGMENTS_SQL = f"""array_union(
    regexp_extract_all(name, r'{_WORD_CHAR}++', 0),
    regexp_extract_all(name, r'(?<!{_WORD_CHAR})(?=({_WORD_CHAR}++ {_WORD_CHAR}++))', 1))"""


def _count_titles(listings: DataFrame, rules: SegmentRules) -> DataFrame:
    """Count rows by lowercased ``name`` and ``segment``, which is null for listings that fall back to the default."""
    examples = classify(get_latest_offers(listings, ["name"]), rules).selectExpr(
        "name", "predicted_segment AS segment"
    )
    defaulted = classify(with_amount(listings).filter("amount = 0"), rules).filter(
        f"confidence = {BY_DEFAULT}"
    )
    combined = examples.union(defaulted.selectExpr("name", "NULL")).filter("name <> ''")
    return combined.groupBy(lower("name").alias("name"), "segment").count()


def _find_candidate_keywords(titles: DataFrame, rules: SegmentRules) -> DataFrame:
    return (
        titles.filter("segment IS NOT NULL")
        .select(
            explode(array_distinct(extract_title_terms("name"))).alias("keyword"),
            "count",
        )
        .groupBy("keyword")
        .agg(expr("sum(count) AS n_examples"))
        .filter(f"n_examples >= {MIN_EXAMPLES}")
        .filter(~col("keyword").isin([rule.keyword for rule in rules.keywords]))
        .select("keyword")
    )


def _match_candidates(titles: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row for each row of ``titles`` and each candidate keyword it contains."""
    lengths = [
        n
        for (n,) in collect_settings(
            candidates.select(length("keyword")).distinct(), "keyword lengths"
        )
    ]
    fragments = titles.selectExpr(
        "xxhash64(name) AS title",
        "segment",
        "count",
        f"explode({_FRAGMENTS_SQL}) AS fragment",
    )
    substrings = (
        repartition_small_scan(materialize(fragments.select("fragment").distinct()))
        .selectExpr(
            "fragment",
            f"explode(filter({long_array_sql(lengths)}, n -> n <= length(fragment))) AS n",
        )
        .selectExpr(
            "fragment", "n", "explode(sequence(1, length(fragment) - n + 1)) AS start"
        )
        .selectExpr("fragment", "substring(fragment, start, n) AS keyword")
        .filter("contains(keyword, ' ') = contains(fragment, ' ')")
    )
    matches = size_aware_join(
        substrings, candidates, ["keyword"], "semi", "fragment"
    ).distinct()
    return (
        size_aware_join(fragments, matches, ["fragment"], row_id="title")
        .drop("fragment")
        .distinct()
    )


def propose_keywords(listings: DataFrame, rules: SegmentRules) -> DataFrame:
    """Propose new keywords whose precision for a segment is at least the confidence of a keyword rule.

    The labeled examples are the offers at their latest known price. ``n_hits`` counts the examples a keyword matches,
    ``n_agree`` the matches in its ``segment``, and ``n_defaulted`` the matching unpriced listings that currently fall
    back to the default segment.
    """
    titles = repartition_small_scan(materialize(_count_titles(listings, rules)))
    by_segment = _match_candidates(
        titles, materialize(_find_candidate_keywords(titles, rules))
    ).groupBy("keyword", "segment")
    return (
        by_segment.agg(expr("sum(count) AS n"))
        .groupBy("keyword")
        .agg(
            expr("max(struct(n, segment)) FILTER (WHERE segment IS NOT NULL) AS best"),
            expr("sum(IF(segment IS NULL, 0, n)) AS n_hits"),
            expr("sum(IF(segment IS NULL, n, 0)) AS n_defaulted"),
        )
        .selectExpr(
            "keyword", "best.segment", "n_hits", "best.n AS n_agree", "n_defaulted"
        )
        .filter(f"n_hits >= {MIN_EXAMPLES}")
        .filter(
            f"n_agree * {MIN_AGREEMENT.denominator} >= n_hits * {MIN_AGREEMENT.numerator}"
        )
    )


def extend_keywords(proposals: DataFrame, rules: SegmentRules) -> DataFrame:
    """Build ``segment_keywords`` rows: the existing keywords, followed by the proposals in descending precision."""
    existing_keywords = typed_literal(
        [rule._asdict() for rule in rules.keywords],
        "array<struct<priority: bigint, segment: string, keyword: string>>",
    )
    max_priority = max((rule.priority for rule in rules.keywords), default=0)
    order_by = [expr("-n_agree / n_hits"), expr("-n_hits"), "keyword"]
    partitioned = materialize(
        proposals.repartitionByRange(*order_by).withColumn(
            "range_no", spark_partition_id()
        )
    )
    ranked = with_running_total(partitioned, [], col("range_no"), order_by)
    new_keywords = ranked.selectExpr(
        f"{max_priority} + 1 + weight_before AS priority", "segment", "keyword"
    )
    return (
        proposals.sparkSession.range(1, numPartitions=1)
        .select(inline(existing_keywords))
        .union(new_keywords)
    )

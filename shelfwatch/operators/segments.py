"""Rule-based price segmentation and reports on how the rules behave.

The rules compile to a single expression, so classification needs neither a join nor a shuffle.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, posexplode

from shelfwatch.config.rules import FALLBACK_PLATFORM, MIDDLE, PriceRange, SegmentRules
from shelfwatch.functions.arrays import let_sql
from shelfwatch.functions.json_values import typed_literal
from shelfwatch.functions.numbers import percent
from shelfwatch.functions.text import sql_text
from shelfwatch.functions.times import utc_day
from shelfwatch.operators.listings import get_latest_offers, filter_priced, with_amount
from shelfwatch.operators.ordering import LOWER_MEDIAN, compute_order_statistics
from shelfwatch.operators.skew import top_n_per_group

BY_PRICE, BY_KEYWORD, BY_DEFAULT = 0.9, 0.7, 0.5

# Grouping columns for each subtotal grain.
GRAINS = {
    "day": ("platform", "segment", "crawl_day"),
    "platform_segment": ("platform", "segment"),
    "platform": ("platform",),
    "segment": ("segment",),
    "total": (),
}


def _case_when_sql(branches: Sequence[tuple[str, str]], otherwise: str = "NULL") -> str:
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if branches else otherwise


def _in_range_sql(rule: PriceRange, amount_sql: str) -> str:
    return f"{amount_sql} >= {rule.min_price}" + (
        "" if rule.max_price is None else f" AND {amount_sql} < {rule.max_price}"
    )


def _segment_by_price_sql(rules: SegmentRules, amount_sql: str) -> str:
    ranges_by_platform = groupby(
        sorted(rules.ranges, key=lambda rule: rule.platform),
        key=lambda rule: rule.platform,
    )
    lookups = {
        platform: _case_when_sql(
            [
                (_in_range_sql(rule, amount_sql), sql_text(rule.segment))
                for rule in ranges
            ]
        )
        for platform, ranges in ranges_by_platform
    }
    fallback = lookups.pop(FALLBACK_PLATFORM, "string(NULL)")
    platform_branches = [
        (f"platform = {sql_text(platform)}", lookup)
        for platform, lookup in lookups.items()
    ]
    return _case_when_sql(platform_branches, fallback)


def segment_by_price(rules: SegmentRules, amount_col: str = "amount") -> Column:
    """Return the segment whose price range for the row's ``platform`` contains the amount, or null if none does."""
    return expr(_segment_by_price_sql(rules, amount_col))


def _fallback_title_sql(amount_col: str) -> str:
    return f"IF(coalesce({amount_col}, 0) = 0 AND name <> '', lower(name), NULL)"


def _matched_segment_sql(rules: SegmentRules, amount_col: str) -> str:
    keyword_branches = [
        (f"contains(_title, {sql_text(rule.keyword)})", sql_text(rule.segment))
        for rule in rules.keywords
    ]
    return f"IF(_title IS NULL, {_segment_by_price_sql(rules, f'coalesce({amount_col}, 0)')}, {_case_when_sql(keyword_branches)})"


_SEGMENT_SQL = f"coalesce(_found, {sql_text(MIDDLE)})"
_CONFIDENCE_SQL = f"CASE WHEN _found IS NULL THEN {BY_DEFAULT}D WHEN _title IS NULL THEN {BY_PRICE}D ELSE {BY_KEYWORD}D END"


def segment_sql(rules: SegmentRules) -> str:
    """Return :func:`classify` as a struct-valued SQL expression over ``platform``, ``name`` and ``amount``."""
    result_sql = f"struct({_SEGMENT_SQL} AS segment, {_CONFIDENCE_SQL} AS confidence)"
    return let_sql(
        "_title",
        _fallback_title_sql("amount"),
        let_sql("_found", _matched_segment_sql(rules, "amount"), result_sql),
    )


def classify(
    df: DataFrame, rules: SegmentRules, amount_col: str = "amount"
) -> DataFrame:
    """Add ``predicted_segment`` and ``confidence`` to rows with a ``platform``, a ``name`` and an amount.

    Rows with a non-empty name and a zero or null amount use the first keyword rule that matches the title
    (confidence 0.7). All other rows use their platform's price ranges (0.9). Rows that match no rule
    default to the middle segment (0.5).
    """
    return (
        df.selectExpr("*", f"{_fallback_title_sql(amount_col)} AS _title")
        .selectExpr("*", f"{_matched_segment_sql(rules, amount_col)} AS _found")
        .selectExpr(
            "* EXCEPT (_title, _found)",
            f"{_SEGMENT_SQL} AS predicted_segment",
            f"{_CONFIDENCE_SQL} AS confidence",
        )
    )


def compute_segment_shares(
    classified: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Compute each segment's count and percentage. ``place`` ranks by count, then by first row in ``order_cols``."""
    sort_key = (
        order_cols[0] if len(order_cols) == 1 else f"struct({', '.join(order_cols)})"
    )
    return (
        classified.groupBy("predicted_segment")
        .agg(expr("count(*) AS n_listings"), expr(f"min({sort_key}) AS first_seen"))
        .selectExpr(
            "*",
            "sum(n_listings) OVER () AS n_all",
            "row_number() OVER (ORDER BY n_listings DESC, first_seen) AS place",
        )
        .select(
            "predicted_segment",
            "n_listings",
            percent("n_listings", "n_all").alias("percent"),
            "place",
        )
    )


def compute_platform_shares(classified: DataFrame) -> DataFrame:
    """Aggregate extracted listings by platform and segment: row and page counts, platform share and mean confidence."""
    return (
        classified.groupBy("platform", "predicted_segment")
        .agg(
            expr("count(*) AS n_listings"),
            expr("count(DISTINCT page_id) AS n_pages"),
            expr("avg(confidence) AS mean_confidence"),
        )
        .selectExpr("*", "sum(n_listings) OVER (PARTITION BY platform) AS n_all")
        .withColumn("percent", percent("n_listings", "n_all"))
        .select(
            "platform",
            "predicted_segment",
            "n_listings",
            "n_pages",
            "percent",
            "mean_confidence",
        )
    )


def sale_price_impact(listings: DataFrame, rules: SegmentRules) -> DataFrame:
    """Count segment transitions when the sale price is used as the price instead of being ignored."""
    baseline = classify(listings, rules, "price").withColumnsRenamed(
        {"predicted_segment": "segment_without", "confidence": "confidence_without"}
    )
    return (
        classify(with_amount(baseline), rules)
        .groupBy(
            "platform", "segment_without", expr("predicted_segment AS segment_with")
        )
        .agg(
            expr("count(*) AS n_listings"),
            expr(f"count_if(confidence_without = {BY_DEFAULT}) AS n_defaulted"),
        )
    )


def audit_keywords(listings: DataFrame, rules: SegmentRules) -> DataFrame:
    """Count each keyword's matches, first matches and agreements with the price-based segment on priced listings."""
    classified = classify(
        filter_priced(listings.filter("name IS NOT NULL")), rules
    ).selectExpr("predicted_segment", "lower(name) AS title")
    # Pre-aggregate titles by the combination of keywords they match, since few distinct combinations occur.
    match_exprs = ", ".join(
        f"contains(title, {sql_text(rule.keyword)})" for rule in rules.keywords
    )
    match_flags = expr(f"CAST(array({match_exprs}) AS array<boolean>) AS occurs")
    combination_counts = classified.groupBy("predicted_segment", match_flags).count()
    # A zero-count placeholder row keeps the keywords in the report even if there are no listings.
    padded = combination_counts.unionByName(
        listings.sparkSession.range(1).toDF("count"), allowMissingColumns=True
    )
    keyword_rules = typed_literal(
        [rule._asdict() for rule in rules.keywords],
        "array<struct<priority: bigint, keyword: string, segment: string>>",
    )
    is_first_match = "array_position(occurs, true) = i + 1"
    return (
        padded.select("*", posexplode(keyword_rules).alias("i", "rule"))
        .groupBy("rule.priority", "rule.keyword", "rule.segment")
        .agg(
            expr("sum(IF(occurs[i], count, 0)) AS n_hits"),
            expr(f"sum(IF({is_first_match}, count, 0)) AS n_wins"),
            expr(
                f"sum(IF({is_first_match} AND predicted_segment = rule.segment, count, 0)) AS n_agree"
            ),
        )
        .selectExpr("*", "try_divide(n_agree, n_wins) AS agreement")
    )


def _expand_grains(df: DataFrame) -> DataFrame:
    def grouping_key_sql(column: str) -> str:
        grains = ", ".join(
            f"'{grain}'" for grain, columns in GRAINS.items() if column in columns
        )
        return f"IF(grain IN ({grains}), {column}, NULL)"

    exploded = df.selectExpr("*", f"explode(array{tuple(GRAINS)}) AS grain")
    return exploded.withColumns(
        {column: expr(grouping_key_sql(column)) for column in GRAINS["day"]}
    )


def compute_price_subtotals(listings: DataFrame, rules: SegmentRules) -> DataFrame:
    """Compute counts, mean and exact median price by platform, segment and day, with subtotals and a grand total.

    All grains are derived from a single histogram of counts per distinct price.
    """
    histogram = (
        classify(with_amount(listings), rules)
        .groupBy(
            "platform",
            expr("predicted_segment AS segment"),
            utc_day("snapshot_ts").alias("crawl_day"),
            "amount",
        )
        .agg(
            expr("count(*) AS n"),
            expr(f"count_if(confidence = {BY_DEFAULT}) AS n_defaulted"),
        )
    )
    keys = ["grain", *GRAINS["day"]]
    sum_exprs = {
        "n_listings": "n",
        "n_defaulted": "n_defaulted",
        "price_total": "IF(amount > 0, double(amount) * n, NULL)",
    }
    medians = compute_order_statistics(
        _expand_grains(histogram),
        keys,
        "amount",
        {"median_price": LOWER_MEDIAN},
        "IF(amount > 0, n, 0)",
        sum_exprs,
    )
    return medians.selectExpr(
        *keys,
        "n_listings",
        "n_defaulted",
        "try_divide(price_total, n_values) AS mean_price",
        "median_price",
    )


def top_rated_offers(
    listings: DataFrame, rules: SegmentRules, count: int = 10
) -> DataFrame:
    """Return the top offers per platform and segment by latest rating, breaking ties by lowest price."""
    rated = get_latest_offers(listings, ["name", "rating"]).filter(
        "rating > 0 AND rating <= 5"
    )
    classified = classify(rated, rules).withColumnRenamed(
        "predicted_segment", "segment"
    )
    ranked = top_n_per_group(
        classified,
        ["platform", "segment"],
        [desc("rating"), "amount", "img_url"],
        count,
    )
    return ranked.select(
        "platform", "segment", "place", "img_url", "name", "amount", "rating"
    )

"""Skew-handling operators return exactly the same results as their naive equivalents."""

import random
from fractions import Fraction
from itertools import combinations
from operator import itemgetter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from shelfwatch.config.rules import default_rules
from shelfwatch.ml.keywords import extend_keywords
from shelfwatch.operators import components, matching, ordering, skew
from shelfwatch.operators.similarity import find_similar_sets
from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_input_df,
    group_by,
    collect_tuples,
)
from tests.test_against_sql import assert_matches_sql


@pytest.fixture
def low_limits(monkeypatch):
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 40)
    monkeypatch.setattr(components, "EDGES_PER_TASK", 150)
    monkeypatch.setattr(matching, "OFFERS_PER_BLOCK", 2)


@pytest.fixture(scope="module")
def lopsided(spark):
    return spark.range(3_000).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 <> 1 THEN id % 97 END AS key",
        "1 + pmod(hash(id), 500) AS value",
    )


@pytest.mark.parametrize(
    "name",
    [
        "offer_price_history",
        "segment_transitions",
        "price_outliers",
        "claimed_discount_check",
        "match_similar_products",
        "repeated_snapshot_files",
        "stream_price_drop_alerts",
        "price_period_blind_time",
        "value_by_comparables",
        "offer_undercut_periods",
    ],
)
def test_query_matches_sql_with_hot_keys(spark, awkward_dir, low_limits, name):
    assert_matches_sql(spark, awkward_dir, name)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, lopsided, low_limits, how):
    lookup_df = spark.range(60).selectExpr("id AS key", "-id AS found")
    assert_same_rows(
        skew.salted_join(lopsided, lookup_df, ["key"], "id", how),
        lopsided.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("n_words", [1, 4, 2**20])
def test_join_above_broadcast_limit_matches_plain_join_for_any_bitmap_size(
    spark, lopsided, monkeypatch, how, n_words
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ENTRIES", 0)
    monkeypatch.setattr(skew, "BITMAP_WORDS", n_words)
    lookup_df = spark.range(60).selectExpr("nullif(id % 50, 7) AS key", "-id AS found")
    assert_same_rows(
        skew.size_aware_join(lopsided, lookup_df, ["key"], how),
        lopsided.join(lookup_df, "key", how),
    )


def test_bitmap_filtered_join_rejects_mismatched_key_types(spark, lopsided):
    with pytest.raises(ValueError, match="types"):
        skew.bitmap_filtered_join(
            lopsided, spark.range(3).selectExpr("int(id) AS key"), ["key"]
        )


def test_salted_join_spreads_hot_key_across_partitions(spark, low_limits):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(3_000).selectExpr("id", "id div 3000 AS key")
    joined_df = skew.salted_join(skewed_df, session.range(1).toDF("key"), ["key"], "id")
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 600
    )


def test_explode_range_spreads_long_range_across_partitions(spark):
    exploded_df = skew.explode_range(
        spark.sql("SELECT 1 AS first, 3000000 AS last"), "n", "first", "last"
    )
    partition_stats = (
        exploded_df.groupBy(spark_partition_id())
        .agg(F.count("n"), F.sum("n"))
        .collect()
    )
    assert sum(total for _, _, total in partition_stats) == 3_000_000 * 3_000_001 // 2
    assert (
        max(count for _, count, _ in partition_stats)
        <= 3_000_000 / spark.sparkContext.defaultParallelism + 10_000
    )


def test_running_total_matches_window_function(lopsided):
    totals_df = ordering.with_running_total(
        lopsided, ["key"], expr("id div 100"), ["id"], "value"
    )
    window_exprs = (
        "sum(value) OVER (PARTITION BY key ORDER BY id) - value",
        "sum(value) OVER (PARTITION BY key)",
    )
    assert_same_rows(
        totals_df.select("id", "weight_before", "group_weight"),
        lopsided.selectExpr("id", *window_exprs),
    )


def test_order_statistics_match_full_sort(lopsided):
    ranks = {"lowest": "1", "middle": "(n_values + 1) div 2", "highest": "n_values"}
    values_by_key = {
        key: sorted(row[2] for row in rows)
        for key, rows in group_by(collect_tuples(lopsided), itemgetter(1)).items()
    }
    expected = [
        (key, len(values), values[0], values[(len(values) - 1) // 2], values[-1])
        for key, values in values_by_key.items()
    ]
    assert_same_rows(
        ordering.compute_order_statistics(lopsided, ["key"], "value", ranks), expected
    )


def test_connected_components_on_chain_star_and_grid_graphs(spark, low_limits):
    chain = [(n, n + 1) for n in range(200)]
    star = [(1_000, 1_001 + n) for n in range(200)]
    grid = [(2_000 + n, 2_000 + n + step) for n in range(50) for step in (1, 7)]
    edges = chain + star + grid + [(3_000, 3_000), (4_000, 4_001), (4_001, 4_000)]
    labels = collect_tuples(
        components.connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint"), len(edges)
        )
    )
    assert sorted(node for node, _ in labels) == sorted(
        {node for edge in edges for node in edge}
    )
    assert len({component for _, component in labels}) == 5
    assert all(node // 1_000 == component // 1_000 for node, component in labels)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(2, 3), Fraction(1)])
def test_similar_sets_match_brute_force_across_set_sizes(spark, threshold):
    rng, sets = random.Random(5), []
    for size in (1, 2, 3, 4, 5, 9, 15, 30, 34, 38, 95, 105, 300):
        vocabulary = [f"w{n}" for n in rng.sample(range(400), size + size // 4 + 1)]
        for _ in range(14):
            sets.append(
                (
                    len(sets),
                    rng.choice("abc"),
                    rng.sample(
                        vocabulary, rng.randint(max(size * 9 // 10, 1), len(vocabulary))
                    ),
                )
            )
    expected = [
        (a, b, float(jaccard))
        for (a, a_source, a_words), (b, b_source, b_words) in combinations(sets, 2)
        if a_source != b_source
        and (
            jaccard := Fraction(len({*a_words} & {*b_words}), len({*a_words, *b_words}))
        )
        >= threshold
    ]
    pairs_df = find_similar_sets(
        spark.createDataFrame(
            sets, "set_id bigint, source string, words array<string>"
        ),
        threshold,
    )
    assert expected
    assert_same_rows(
        pairs_df.selectExpr(
            "least(larger, smaller)", "greatest(larger, smaller)", "similarity"
        ),
        expected,
    )


def test_finds_all_pairs_for_title_with_many_offers_and_matches(spark, low_limits):
    title = "игровой ноутбук aero 15 чёрный"
    offers = [("ozon", title)] * 12 + [("dns", f"{title} v{n % 9}") for n in range(14)]
    rows = [
        {
            "listing_id": n,
            "platform": platform,
            "name": name,
            "img_url": str(n),
            "price": 1 + n,
            "snapshot_ts": timestamp_at(),
        }
        for n, (platform, name) in enumerate(offers)
    ]
    expected = [(a, b, 5 / 6, b - a) for a in range(12) for b in range(12, 26)]
    assert_same_rows(
        matching.find_similar_products(create_input_df(spark, "listings", rows)),
        expected,
    )


def test_proposed_keywords_get_sequential_priorities_across_partitions(spark):
    rows = [(f"w{n:03d}", "Люкс", 10 + n % 3, 10 - n % 2) for n in range(300)]
    proposals_df = spark.createDataFrame(
        rows, "keyword string, segment string, n_hits bigint, n_agree bigint"
    )
    rules = default_rules()
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, False)
    try:
        extended_df = extend_keywords(proposals_df, rules)
    finally:
        spark.conf.unset(conf_key)
    max_priority = max(rule.priority for rule in rules.keywords)
    ranked = [
        keyword
        for *_, keyword in sorted(
            (-n_agree / n_hits, -n_hits, keyword)
            for keyword, _, n_hits, n_agree in rows
        )
    ]
    assert_same_rows(
        extended_df.filter(f"priority > {max_priority}").drop("segment"),
        enumerate(ranked, max_priority + 1),
    )

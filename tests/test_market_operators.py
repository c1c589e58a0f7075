"""Tests for interval overlap, nearest neighbors, frequent items and set sketches against brute force on skewed data."""

import random
from collections import Counter
from operator import itemgetter

import pytest

from shelfwatch.operators import frequent, intervals, skew
from shelfwatch.operators.assortments import (
    estimate_assortment_overlaps,
    build_assortment_sketches,
    merge_assortment_sketches,
)
from shelfwatch.operators.comparables import with_nearest_neighbors
from tests.support import assert_same_rows, group_by, physical_plan, collect_tuples


def test_overlap_stats_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(intervals, "CHUNK_LENGTH", 16)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    rng = random.Random(5)

    def random_interval(keys: list, lengths: list) -> tuple:
        start = rng.choice([7, *rng.choices(range(-100, 200), k=2)])
        length = rng.choice(lengths)
        return rng.choice(keys), start, None if length is None else start + length

    periods = [
        (n, *random_interval(["a", "a", "b", "c", None], [None, -3, 0, 1, 2, 9, 150]))
        for n in range(600)
    ]
    spans = [
        random_interval(["a", "a", "b", "d", None], [None, -1, 0, 0, 1, 3, 20])
        for _ in range(150)
    ]
    expected = []
    for period_id, key, start, end in periods:
        instants = set(range(start, 999 if end is None else end))
        key_spans = [
            (span_start, span_end)
            for span_key, span_start, span_end in spans
            if key and span_key == key and span_end is not None
        ]
        covered = {
            instant
            for span_start, span_end in key_spans
            for instant in range(span_start, span_end)
        }
        n_spans = sum(
            not instants.isdisjoint(range(span_start, span_end + 1))
            for span_start, span_end in key_spans
        )
        expected.append((period_id, n_spans, len(instants & covered)))

    timestamp_exprs = "timestamp_micros(a) AS a", "timestamp_micros(b) AS b"
    periods_df = spark.createDataFrame(
        periods, "id int, key string, a bigint, b bigint"
    ).selectExpr("id", "key", *timestamp_exprs)
    spans_df = spark.createDataFrame(
        spans, "key string, a bigint, b bigint"
    ).selectExpr("key", *timestamp_exprs)
    result_df = intervals.with_overlap_stats(
        periods_df, spans_df, ["key"], ("a", "b"), ("a", "b"), "id"
    )
    assert "NestedLoop" not in physical_plan(result_df)
    assert_same_rows(result_df.select("id", "n_spans", "covered_micros"), expected)


def test_nearest_neighbors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    rng = random.Random(6)
    sizes = (
        rng.choice([50, rng.randrange(40, 60), rng.randrange(400)]) for _ in range(500)
    )
    rows = [(n, rng.choice("aaab"), size) for n, size in enumerate(sizes)]
    rows += [(500, "alone", 1), (501, "two", 0), (502, "two", 10**9)]
    expected = [
        (
            row_id,
            [
                n
                for _, n in sorted(
                    (abs(neighbor_size - row_size), n)
                    for n, _, neighbor_size in group
                    if n != row_id
                )[:5]
            ],
        )
        for group in group_by(rows, itemgetter(1)).values()
        for row_id, _, row_size in group
    ]
    result_df = with_nearest_neighbors(
        spark.createDataFrame(rows, "id int, key string, size bigint"),
        ["key"],
        "size",
        "id",
        [],
        5,
    )
    assert_same_rows(result_df.selectExpr("id", "nearest.id AS ids"), expected)


@pytest.mark.parametrize("has_flat_group", [False, True])
def test_most_frequent_items_are_exact_when_sketches_overflow(
    spark, monkeypatch, has_flat_group
):
    monkeypatch.setattr(frequent, "TRACKED_ITEMS", 300)
    rng = random.Random(7)
    rows = [
        (n, "steep", list({int(rng.paretovariate(0.7)) for _ in range(5)} | {-n}))
        for n in range(6_000)
    ]
    rows += [(1, "tiny", [2, 1]), (2, "none", []), (3, "none", None)]
    rows += [
        (n, "flat", rng.sample(range(3_000), 3)) for n in range(2_000 * has_flat_group)
    ]
    expected = []
    for key, group in group_by(rows, itemgetter(1)).items():
        counts = Counter(item for _, _, items in group for item in items or ())
        top_items = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:5]
        expected += [(key, *entry, rank) for rank, entry in enumerate(top_items, 1)]
    df = spark.createDataFrame(rows, "id int, key string, items array<bigint>")
    result_df = frequent.find_most_frequent_items(df, ["key"], "items", "id", 5)
    # The plan falls back to counting all items only when a group has no heavy hitters.
    assert ("explode(items" in physical_plan(result_df)) == has_flat_group
    assert_same_rows(result_df, expected)


def test_overlap_estimates_stay_within_error_bounds_for_large_assortments(spark):
    id_ranges = {
        "a": range(700_000),
        "b": range(630_000, 1_000_000),
        "c": range(699_000, 702_000),
    }
    a_df, b_df, c_df = (
        spark.range(ids.start, ids.stop).selectExpr(
            f"'{name}' AS platform", "string(id) AS name", "id"
        )
        for name, ids in id_ranges.items()
    )
    listings_df = (
        a_df.union(b_df)
        .union(c_df)
        .selectExpr("*", "timestamp_seconds(0) AS snapshot_ts")
    )
    estimates = collect_tuples(
        estimate_assortment_overlaps(build_assortment_sketches(listings_df))
    )
    assert len(estimates) == 3
    for left_platform, _, right_platform, _, *counts in estimates:
        left_ids = set(id_ranges[left_platform])
        right_ids = set(id_ranges[right_platform])
        for estimate, exact in zip(
            counts,
            map(
                len, (left_ids & right_ids, left_ids - right_ids, right_ids - left_ids)
            ),
            strict=True,
        ):
            assert abs(estimate - exact) <= max(
                0.05 * exact, 0.005 * len(left_ids | right_ids)
            )
    batch_sketches = (
        build_assortment_sketches(listings_df.filter(predicate))
        for predicate in ("id % 3 > 0", "id % 3 < 2")
    )
    assert_same_rows(
        estimate_assortment_overlaps(merge_assortment_sketches(*batch_sketches)),
        estimates,
    )

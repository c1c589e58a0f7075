"""Tests for the binned interval join against a brute-force pairwise comparison."""

import random

from pyspark.sql import DataFrame

from shelfwatch.operators import interval_join, skew
from shelfwatch.operators.interval_join import join_overlapping_intervals
from tests.support import assert_same_rows, physical_plan

BOUND_COLUMNS = ("first", "last")
RESULT_COLUMNS_MICROS = (
    "one.row AS one",
    "other.row AS other",
    "unix_micros(shared_from)",
    "unix_micros(shared_to)",
)


def create_intervals_df(spark, rows: list[tuple]) -> DataFrame:
    """Create an intervals DataFrame whose column names collide with the join's internal columns."""
    df = spark.createDataFrame(rows, "row int, key string, first bigint, last bigint")
    return df.selectExpr(
        "row",
        "key",
        *(f"timestamp_micros({bound}) AS {bound}" for bound in BOUND_COLUMNS),
    )


def test_returns_each_overlapping_pair_once_for_any_interval_length(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    rng = random.Random(8)

    def random_interval(row_id: int) -> tuple:
        start = rng.choice([64, rng.randrange(-70, 70), rng.randrange(-5_000, 5_000)])
        length = rng.choice([None, -3, 0, 1, 2, 4, 5, 16, 17, 64, 1_000, 10**15])
        return (
            row_id,
            rng.choice(["a", "a", "b", None]),
            start,
            None if length is None else start + length,
        )

    left_rows, right_rows = (
        [*map(random_interval, range(size)), (-1, "a", None, 9), *[(-2, "a", 3, 9)] * 2]
        for size in (300, 200)
    )
    expected = []
    for left_id, left_key, left_start, left_end in left_rows:
        for right_id, right_key, right_start, right_end in right_rows:
            if (
                left_key
                and left_key == right_key
                and None not in (left_start, right_start)
            ):
                overlap_start = max(left_start, right_start)
                overlap_end = min({left_end, right_end} - {None}, default=None)
                if overlap_end is None or overlap_start < overlap_end:
                    expected.append((left_id, right_id, overlap_start, overlap_end))

    pairs_df = join_overlapping_intervals(
        create_intervals_df(spark, left_rows),
        create_intervals_df(spark, right_rows),
        ["key"],
        BOUND_COLUMNS,
        BOUND_COLUMNS,
    )
    assert not any(
        node in physical_plan(pairs_df)
        for node in ("NestedLoop", "Cartesian", "Broadcast")
    )
    assert_same_rows(pairs_df.selectExpr(*RESULT_COLUMNS_MICROS), expected)


def test_candidate_count_for_single_key_is_linear_in_output_size(spark, monkeypatch):
    candidate_dfs = []

    def salted_join_spy(*args) -> DataFrame:
        candidate_dfs.append(skew.salted_join(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(interval_join, "salted_join", salted_join_spy)
    left_rows = [(n, "a", 10 * n, 10 * n + 10) for n in range(3_000)]
    right_rows = [(n, "a", 30 * n + 5, 30 * n + 35) for n in range(1_000)]
    right_rows += [(n, "a", 29_995, None) for n in range(1_000, 1_500)]
    pairs_df = join_overlapping_intervals(
        create_intervals_df(spark, left_rows),
        create_intervals_df(spark, right_rows),
        ["key"],
        BOUND_COLUMNS,
        BOUND_COLUMNS,
    )
    assert pairs_df.count() == 4_499
    assert sum(df.count() for df in candidate_dfs) < 5 * 4_499


def test_empty_input_returns_no_pairs(spark):
    non_empty_df = create_intervals_df(spark, [(1, "a", -9, None)])
    empty_df = create_intervals_df(spark, [])
    assert (
        join_overlapping_intervals(
            non_empty_df, empty_df, ["key"], BOUND_COLUMNS, BOUND_COLUMNS
        ).collect()
        == []
    )

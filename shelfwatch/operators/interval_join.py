"""Interval overlap join for two large tables, implemented as an equi-join on time bins.

No single bin width suits intervals ranging from a second to a year: narrow bins replicate long intervals excessively,
and wide bins compare all the short ones with each other. Bin widths are therefore powers of four, and each interval is
assigned the smallest width that covers its length. A pair is joined at the width of its longer interval, where each
spans at most two bins, and is deduplicated by keeping only the bin in which the overlap starts. Binning splits up hot
keys, and bins that are still skewed are salted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    monotonically_increasing_id,
    struct,
    unix_micros,
)

from shelfwatch.operators.intervals import NEVER, IntervalColumns
from shelfwatch.operators.skew import salted_join
from shelfwatch.sources.workspace import materialize_with_metrics


def _normalize_intervals(
    rows: DataFrame, keys: Sequence[str], bounds: IntervalColumns
) -> DataFrame:
    """Return each valid, non-empty ``row`` with its join ``key`` and inclusive ``first`` and ``last`` microsecond."""
    start, end = map(unix_micros, bounds)
    intervals = rows.dropna(subset=list(keys)).select(
        struct(*keys).alias("key"),
        struct("*").alias("row"),
        monotonically_increasing_id().alias("row_no"),
        start.alias("first"),
        coalesce(end - 1, lit(NEVER)).alias("last"),
    )
    return intervals.filter("first <= last")


def _with_bin_width(intervals: DataFrame, side: str, max_start: int) -> DataFrame:
    """Compute each interval's bin width and pack all columns except the key into a struct named ``side``.

    No overlap starts after ``max_start``, so bins are capped there.
    """
    capped = intervals.selectExpr("*", f"least(last, {max_start}L) AS reach")
    width_bits = "int((length(bin(reach - first)) + 1) div 2 * 2) AS width_bits"
    return capped.selectExpr(
        "key", f"struct(row, row_no, first, last, reach, {width_bits}) AS {side}"
    )


def _explode_bins(intervals: DataFrame, side: str, widths: str) -> DataFrame:
    bins = f"sequence(shiftright({side}.first, width_bits), shiftright({side}.reach, width_bits))"
    return intervals.selectExpr("*", f"explode({widths}) AS width_bits").selectExpr(
        "*", f"explode({bins}) AS bin"
    )


def _join_on_bins(shorter: DataFrame, longer: DataFrame, comparison: str) -> DataFrame:
    """Return the overlapping pairs whose bin widths satisfy ``shorter <comparison> longer``."""
    shorter_side = shorter.columns[-1]
    longer_side = longer.columns[-1]
    (distinct_widths,) = longer.selectExpr(
        f"collect_set({longer_side}.width_bits)"
    ).first()
    widths = f"CAST(array({', '.join(map(str, distinct_widths))}) AS array<int>)"
    shorter_bins = _explode_bins(
        shorter,
        shorter_side,
        f"filter({widths}, bits -> {shorter_side}.width_bits {comparison} bits)",
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would otherwise broadcast this side.
    longer_bins = _explode_bins(
        longer, longer_side, f"array({longer_side}.width_bits)"
    ).hint("merge")
    return (
        salted_join(
            shorter_bins,
            longer_bins,
            ["bin", "width_bits", "key"],
            f"{shorter_side}.row_no",
        )
        .selectExpr(
            "*",
            "greatest(one.first, other.first) AS first",
            "least(one.last, other.last) AS last",
        )
        .filter("first <= last AND shiftright(first, width_bits) = bin")
        .selectExpr(
            "one.row AS one",
            "other.row AS other",
            "timestamp_micros(first) AS shared_from",
            f"timestamp_micros(nullif(last, {NEVER}) + 1) AS shared_to",
        )
    )


def join_overlapping_intervals(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_bounds: IntervalColumns,
    right_bounds: IntervalColumns,
) -> DataFrame:
    """Join rows with equal keys and overlapping intervals.

    Each pair is returned once, as the structs ``one`` (left row) and ``other`` (right row). The bounds name each
    table's start and end timestamp columns. Intervals are half-open, and a null end means unbounded; the same applies
    to the overlap, from ``shared_from`` to ``shared_to``. Adjacent intervals don't overlap. Empty or reversed intervals
    and rows with a null start or key never match. Duplicate rows are preserved, and the tables may share column names.
    """
    materialized = [
        materialize_with_metrics(
            _normalize_intervals(rows, keys, bounds), latest="coalesce(max(first), 0)"
        )
        for rows, bounds in ((left, left_bounds), (right, right_bounds))
    ]
    max_start = max(metrics["latest"] for _, metrics in materialized)
    left_intervals, right_intervals = (
        _with_bin_width(intervals, side, max_start)
        for (intervals, _), side in zip(materialized, ("one", "other"), strict=True)
    )
    return _join_on_bins(left_intervals, right_intervals, "<=").union(
        _join_on_bins(right_intervals, left_intervals, "<")
    )

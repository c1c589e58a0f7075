"""Overlap statistics for two large interval tables, computed without enumerating the overlapping pairs.

An open-ended or long period can overlap nearly every span, so even a binned join would be quadratic. Instead, a single
sweep-line pass over the span boundaries gives, for any instant, the number of spans started, the number ended, and the
total time covered. A period's statistics are the differences between these running totals at its end and start. The
sweep is partitioned into time chunks, so it tolerates any degree of key skew in either table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfwatch.functions.times import MINUTE
from shelfwatch.operators.ordering import with_running_totals
from shelfwatch.operators.skew import find_hot_keys, salted_join
from shelfwatch.sources.workspace import materialize

CHUNK_LENGTH = 10 * MINUTE

NEVER = 2**63 - 1

IntervalColumns = tuple[str, str]


def _sweep_events(
    events: DataFrame, keys: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Sum the weights per key and ``instant``, and add their running totals over all earlier instants."""
    sums = (expr(f"coalesce(sum({weight}), 0) AS {weight}") for weight in weights)
    instants = materialize(events.groupBy(*keys, "instant").agg(*sums))
    return with_running_totals(
        instants, keys, expr(f"instant div {CHUNK_LENGTH}"), ["instant"], weights
    )


def _build_boundary_events(
    spans: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Count the spans that ``started`` and ``ended`` at each boundary instant.

    ``turn`` is 1 where coverage begins, -1 where it ends, and 0 otherwise.
    """
    boundaries = f"stack(2, unix_micros({start_col}), 1, 0, unix_micros({end_col}), 0, 1) AS (instant, started, ended)"
    n_open = "started_before - ended_before"
    return (
        _sweep_events(
            spans.filter(f"{start_col} <= {end_col}").selectExpr(*keys, boundaries),
            keys,
            ["started", "ended"],
        )
        .selectExpr(
            "*", f"int({n_open} + started - ended > 0) - int({n_open} > 0) AS turn"
        )
        .selectExpr(
            *keys,
            "instant",
            "started",
            "ended",
            "turn",
            "1BD * turn * instant AS turned_at",
        )
    )


def with_overlap_stats(
    periods: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    period_bounds: IntervalColumns,
    span_bounds: IntervalColumns,
    row_id: str,
) -> DataFrame:
    """Add ``n_spans``, the number of same-key spans overlapping each period, and ``covered_micros``, the time covered.

    The bounds name each table's start and end timestamp columns. Periods are half-open, and a null end means unbounded.
    Spans are closed and may be a single instant. Time covered by several spans is counted once. Reversed intervals,
    empty periods and rows with a null start or key overlap nothing. ``row_id`` is used to salt the joins when many
    periods share a boundary.
    """
    start, end = (f"coalesce(unix_micros({name}), {NEVER})" for name in period_bounds)
    bounded_periods = materialize(
        periods.selectExpr(
            "*", f"{start} AS _start", f"greatest({start}, {end}) AS _end"
        )
    )
    query_points = bounded_periods.selectExpr(
        *keys, "explode(array(_start, _end)) AS instant"
    )
    events = _build_boundary_events(spans, keys, *span_bounds).unionByName(
        query_points, allowMissingColumns=True
    )
    state = "struct(started_before, ended_before, bigint(1BD * instant * turn_before - turned_at_before) AS covered)"
    running_totals = _sweep_events(
        events, keys, ["started", "ended", "turn", "turned_at"]
    )
    states = materialize(
        running_totals.selectExpr(*keys, "instant", f"{state} AS state")
    )
    joined = bounded_periods
    for bound_col in ("_start", "_end"):
        lookup = states.toDF(*keys, bound_col, f"{bound_col}_state")
        join_keys = [*keys, bound_col]
        joined = salted_join(
            joined,
            lookup,
            join_keys,
            row_id,
            "left",
            find_hot_keys(bounded_periods, join_keys),
        )
    return joined.selectExpr(
        *periods.columns,
        "coalesce(IF(_start < _end, _end_state.started_before - _start_state.ended_before, 0), 0) AS n_spans",
        "coalesce(_end_state.covered - _start_state.covered, 0) AS covered_micros",
    )

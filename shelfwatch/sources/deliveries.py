"""Split a stored table into batches by arrival time, to backfill an incremental job."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame

DEFAULT_NUM_DELIVERIES = 3


def split_by_arrival(
    df: DataFrame, arrival_col: str, n_batches: int = DEFAULT_NUM_DELIVERIES
) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(label, DataFrame)`` for equal time ranges of ``arrival_col``, oldest first. The label names the range."""
    micros_expr = f"unix_micros({arrival_col})"
    min_micros, max_micros = df.selectExpr(
        f"coalesce(min({micros_expr}), 0)", f"coalesce(max({micros_expr}), 0)"
    ).first()
    span_micros = max(max_micros + 1 - min_micros, n_batches)
    for start, stop in pairwise(
        min_micros + span_micros * i // n_batches for i in range(n_batches + 1)
    ):
        range_filter = f"{arrival_col} >= timestamp_micros({start}) AND {arrival_col} < timestamp_micros({stop})"
        yield f"from_{start}_until_{stop}", df.filter(range_filter)

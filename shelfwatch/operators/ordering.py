"""Running totals, ranks and lagged values for groups too large for a single window partition.

A window function processes each group in one task. These operators split each group into ordered *chunks*,
compute within each chunk, and pass only one summary row per chunk to a window over the whole group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, struct

from shelfwatch.functions import ColumnOrName
from shelfwatch.sources.workspace import materialize

VALUE_CHUNKS_PER_DOUBLING = 32

LOWER_MEDIAN = "(n_values + 1) div 2"
UPPER_MEDIAN = "n_values div 2 + 1"


def _preceding_rows_window(
    partition_by: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_chunk_context(
    df: DataFrame,
    keys: Sequence[str],
    summary_agg: Column,
    context_cols: Mapping[str, Column],
) -> DataFrame:
    """Aggregate each ``_chunk`` to a ``_summary`` row, evaluate the ``context_cols`` windows and join them back."""
    chunk_keys = [*keys, "_chunk"]
    chunks = (
        df.groupBy(*chunk_keys)
        .agg(summary_agg.alias("_summary"))
        .withColumns(dict(context_cols))
    )
    lookup = chunks.selectExpr(
        *(f"{column} AS _of_{column}" for column in chunk_keys), *context_cols
    )
    join_condition = F.expr(
        " AND ".join(f"{column} <=> _of_{column}" for column in chunk_keys)
    )
    return df.join(lookup, join_condition).selectExpr(*df.columns, *context_cols)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    order_by: Sequence[ColumnOrName],
    weight: str = "1",
) -> DataFrame:
    """Add ``weight_before``, the total weight of the group's preceding rows, and ``group_weight``, the group total.

    ``order_by`` must be unique within a group, and ``chunk`` must be non-decreasing in that order.
    """
    weight_sum = F.expr(f"sum({weight})")
    context_cols = {
        "_offset": F.sum("_summary").over(_preceding_rows_window(keys, ["_chunk"])),
        "group_weight": F.sum("_summary").over(Window.partitionBy(*keys)),
    }
    return (
        _with_chunk_context(
            df.withColumn("_chunk", chunk), keys, weight_sum, context_cols
        )
        .withColumn(
            "_in_chunk",
            weight_sum.over(_preceding_rows_window(["_chunk", *keys], order_by)),
        )
        .selectExpr(
            *df.columns,
            "group_weight",
            "coalesce(_offset, 0) + coalesce(_in_chunk, 0) AS weight_before",
        )
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    order_by: Sequence[ColumnOrName],
    weights: Sequence[str],
) -> DataFrame:
    """Add ``<weight>_before`` for each of ``weights``; the multi-column version of :func:`with_running_total`."""
    summary_agg = struct(*(F.sum(weight).alias(weight) for weight in weights))
    context_cols = {
        f"{weight}_before": F.sum(f"_summary.{weight}").over(
            _preceding_rows_window(keys, ["_chunk"])
        )
        for weight in weights
    }
    chunk_window = _preceding_rows_window(["_chunk", *keys], order_by)
    totals = {
        name: coalesce(name, lit(0))
        + coalesce(F.sum(weight).over(chunk_window), lit(0))
        for name, weight in zip(context_cols, weights, strict=True)
    }
    chunked = _with_chunk_context(
        df.withColumn("_chunk", chunk), keys, summary_agg, context_cols
    )
    return chunked.withColumns(totals).drop("_chunk")


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    chunk: Column | None = None,
) -> DataFrame:
    """Add ``greatest_before``, the maximum ``value_col`` over the group's preceding rows; null for the first row.

    ``order_by`` must be unique within a group, and ``chunk``, if given, must be non-decreasing in that order.
    For a struct that starts with the ``order_by`` columns, this is equivalent to ``lag``.
    """
    if chunk is None:
        return df.withColumn(
            "greatest_before",
            F.max(value_col).over(_preceding_rows_window(keys, order_by)),
        )
    context_cols = {
        "_carried": F.max("_summary").over(_preceding_rows_window(keys, ["_chunk"]))
    }
    return (
        _with_chunk_context(
            df.withColumn("_chunk", chunk), keys, F.max(value_col), context_cols
        )
        .withColumn(
            "greatest_before",
            greatest(
                "_carried",
                F.max(value_col).over(
                    _preceding_rows_window(["_chunk", *keys], order_by)
                ),
            ),
        )
        .drop("_chunk", "_carried")
    )


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, str],
    weight: str = "1",
    sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute exact order statistics of a column's positive values: ``n_values`` and one column per rank, per group.

    Ranks are 1-based SQL expressions over ``n_values``, such as ``LOWER_MEDIAN``. Each row counts ``weight``
    times, and its weight must be 0 unless its value is positive. ``sums`` maps output names to SQL expressions
    that are summed per group in the same pass.
    """
    sums = sums or {}
    sum_exprs = (
        F.expr(f"sum({expr}) AS {name}")
        for name, expr in {"_repeats": weight, **sums}.items()
    )
    histogram = materialize(df.groupBy(*keys, value_col).agg(*sum_exprs))
    chunk = F.expr(f"floor(log2({value_col}) * {VALUE_CHUNKS_PER_DOUBLING})")
    cumulative = with_running_total(histogram, keys, chunk, [value_col], "_repeats")
    rank_exprs = [
        f"max(IF(_repeats > 0 AND weight_before < {rank}, {value_col}, NULL)) AS {name}"
        for name, rank in ranks.items()
    ]
    grouped = cumulative.withColumnRenamed("group_weight", "n_values").groupBy(
        *keys, "n_values"
    )
    return grouped.agg(
        *map(F.expr, rank_exprs), *(F.expr(f"sum({name}) AS {name}") for name in sums)
    )

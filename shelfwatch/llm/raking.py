"""Iterative proportional fitting (raking) of sampling probabilities to multiple margins.

A *cell* is a combination of one value from each margin. Up to ``MAX_LOCAL_CELLS`` cells are fitted on the driver.
Larger inputs run the same algorithm as Spark aggregations and joins. In both cases, each value has its own target.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit, ln

from shelfwatch.operators.skew import size_aware_join
from shelfwatch.sources.workspace import materialize, materialize_with_metrics

MAX_LOCAL_CELLS = 1_000_000
MAX_SWEEPS, TOLERANCE = 500, 1e-6

_PROBABILITY = "exp(least(log_rate, 0))"


def allocate_budget(
    weights: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate a budget by weight, capping each value at ``available`` and redistributing the shortfall."""
    is_capped = np.zeros(len(weights), bool)
    while (uncapped_weight := weights[~is_capped].sum()) > 0:
        allocation = np.where(
            is_capped,
            available,
            weights * (budget - available[is_capped].sum()) / uncapped_weight,
        )
        if not (allocation > available).any():
            return allocation
        is_capped |= allocation > available
    return np.where(is_capped, available, 0.0)


def rake(
    tokens: np.ndarray, margins: Sequence[np.ndarray], targets: Sequence[np.ndarray]
) -> np.ndarray:
    """Fit a probability per cell so that the expected token count of each margin value matches its target.

    ``margins`` give each cell's value as an index into ``targets``. Each probability is the product of one factor
    per margin, capped at 1. Conflicting targets result in a compromise that favours the last margin.
    """
    log_rate = np.zeros(len(tokens))
    for _ in range(MAX_SWEEPS):
        max_change = 0.0
        for value_indices, target in zip(margins, targets, strict=True):
            expected = np.bincount(
                value_indices, tokens * np.exp(np.minimum(log_rate, 0)), len(target)
            )
            factor = np.divide(
                target, expected, out=np.ones(len(target)), where=expected > 0
            )
            log_rate += np.log(
                factor, out=np.full(len(target), -np.inf), where=factor > 0
            )[value_indices]
            max_change = np.abs(factor - 1).max(initial=max_change)
        if max_change < TOLERANCE:
            break
    return np.exp(np.minimum(log_rate, 0))


def _fit_in_memory(
    cells: DataFrame, powers: Sequence[float], budget: float
) -> DataFrame:
    table = cells.toArrow().sort_by("cell")
    margins = []
    targets = []
    for margin, power in enumerate(powers):
        _, first_rows, value_indices = np.unique(
            table[f"value_{margin}"].to_numpy(), return_index=True, return_inverse=True
        )
        available = np.bincount(value_indices, table["usable"].to_numpy()).astype(float)
        weights = (
            table[f"weight_{margin}"].to_numpy()[first_rows]
            * np.maximum(available, 1) ** power
        )
        margins.append(value_indices)
        targets.append(allocate_budget(weights, available, budget))
    rates = rake(table["tokens"].to_numpy().astype(float), margins[::-1], targets[::-1])
    return cells.sparkSession.createDataFrame(
        pa.table({"cell": table["cell"], "probability": rates})
    )


def _compute_margin_targets(
    cells: DataFrame, margin: int, power: float, budget: float
) -> DataFrame:
    """Compute one margin's targets with the Spark equivalent of :func:`allocate_budget`."""
    scaled_weight = (
        F.max(f"weight_{margin}") * greatest(F.sum("usable"), lit(1)) ** power
    )
    agg_exprs = F.sum("usable").alias("available"), scaled_weight.alias("weight")
    values_df = materialize(cells.groupBy(f"value_{margin}").agg(*agg_exprs))
    tokens_per_weight = 0.0
    while True:
        is_capped = (col("available") < tokens_per_weight * col("weight")).cast("int")
        sums = F.sum(is_capped * col("available")), F.sum(
            (1 - is_capped) * col("weight")
        )
        capped_tokens, uncapped_weight = values_df.agg(*sums).first()
        if not uncapped_weight or (
            budget - capped_tokens
        ) / uncapped_weight <= tokens_per_weight * (1 + 1e-12):
            return values_df.select(
                f"value_{margin}",
                least("available", tokens_per_weight * col("weight")).alias("goal"),
            )
        tokens_per_weight = (budget - capped_tokens) / uncapped_weight


def _fit_distributed(
    cells: DataFrame, powers: Sequence[float], budget: float
) -> DataFrame:
    targets = {
        f"value_{margin}": _compute_margin_targets(cells, margin, power, budget)
        for margin, power in enumerate(powers)
    }
    rates_df = cells.selectExpr("cell", "tokens", *targets, "0D AS log_rate")
    for _ in range(MAX_SWEEPS):
        max_change = 0.0
        for value_col, target_df in reversed(targets.items()):
            expected_df = rates_df.groupBy(value_col).agg(
                expr(f"sum(tokens * {_PROBABILITY}) AS drawn")
            )
            factors_df = expected_df.join(target_df, value_col).selectExpr(
                value_col, "IF(drawn > 0, goal / drawn, 1) AS factor"
            )
            new_log_rate = col("log_rate") + coalesce(ln("factor"), lit(-math.inf))
            scaled_df = size_aware_join(
                rates_df.drop("factor"), factors_df, [value_col], row_id="cell"
            ).withColumn("log_rate", new_log_rate)
            rates_df, metrics = materialize_with_metrics(
                scaled_df, change="coalesce(max(abs(factor - 1)), 0)"
            )
            max_change = max(max_change, metrics["change"])
        if max_change < TOLERANCE:
            break
    return rates_df.selectExpr("cell", f"{_PROBABILITY} AS probability")


def fit_probabilities(
    cells: DataFrame, powers: Sequence[float], sample_fraction: float
) -> DataFrame:
    """Return each ``cell``'s sampling ``probability`` for a sample with ``sample_fraction`` of all ``tokens``.

    For margin n, each cell has a ``value_n`` and that value's ``weight_n``. A value's target share is proportional to
    its weight times its token count raised to ``powers[n]``. If margins conflict, the first takes priority.
    """
    # A cell excluded by one margin must not count towards the tokens available to the others.
    is_eligible = " AND ".join(f"weight_{margin} > 0" for margin in range(len(powers)))
    total_exprs = {name: f"coalesce(sum({name}), 0)" for name in ("tokens", "usable")}
    with_usable_df = cells.selectExpr("*", f"IF({is_eligible}, tokens, 0) AS usable")
    materialized_df, metrics = materialize_with_metrics(
        with_usable_df, n_cells="count(*)", **total_exprs
    )
    fit = _fit_in_memory if metrics["n_cells"] <= MAX_LOCAL_CELLS else _fit_distributed
    return fit(
        materialized_df,
        powers,
        min(sample_fraction * metrics["tokens"], metrics["usable"]),
    )

"""Estimate property prices from comparable offers, the nearest neighbors by floor area."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, collect_list, expr, lit, struct

from shelfwatch.functions.printed import floor_area
from shelfwatch.operators.ordering import VALUE_CHUNKS_PER_DOUBLING, with_running_total
from shelfwatch.operators.reports import get_property_offers
from shelfwatch.operators.skew import salted_join, top_n_per_group
from shelfwatch.sources.workspace import materialize

# Compare areas as decimals so that 44.9 and 45.1 are equidistant from 45. Areas that overflow become LARGEST_AREA.
EXACT_AREA = "decimal(37, 18)"
LARGEST_AREA = "9" * 19


def with_nearest_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    row_id: str,
    payload_cols: Sequence[str],
    k: int,
) -> DataFrame:
    """Add ``nearest``: the ``k`` other rows in the group that are closest in ``value_col``, nearest first.

    Each neighbor has its ``distance``, its ``row_id`` (the tiebreaker) and the ``payload_cols``. Keys must be non-null,
    and values non-null and non-negative. There is no pairwise self-join: each distinct value is represented by its
    rows with the lowest ids and collects candidates only from nearby values, so skewed groups and values are safe.
    """
    value_keys = [*keys, value_col]
    materialized = materialize(df)
    representatives = top_n_per_group(materialized, value_keys, [row_id], k + 1)
    members = collect_list(struct(value_col, row_id, *payload_cols)).alias("members")
    distinct_values = materialize(representatives.groupBy(*value_keys).agg(members))
    chunk = expr(f"floor(log2({value_col}) * {VALUE_CHUNKS_PER_DOUBLING})")
    neighbor_ranks_sql = f"sequence(greatest(weight_before - {k}, 0), least(weight_before + {k}, group_weight - 1))"
    fields_sql = ", ".join(
        f"other.{name} AS {name}" for name in (row_id, *payload_cols)
    )
    distances_sql = f"transform(members, other -> struct(abs(other.{value_col} - {value_col}) AS distance, {fields_sql}))"
    neighbors_by_value = (
        with_running_total(distinct_values, keys, chunk, [value_col])
        .selectExpr("*", f"explode({neighbor_ranks_sql}) AS centre")
        .groupBy(*keys, "centre")
        .agg(
            expr(f"max(IF(weight_before = centre, {value_col}, NULL)) AS {value_col}"),
            expr("flatten(collect_list(members)) AS members"),
        )
        .selectExpr(
            *value_keys, f"slice(sort_array({distances_sql}), 1, {k + 1}) AS nearest"
        )
    )
    nearest_excluding_self = expr(
        f"slice(filter(nearest, other -> other.{row_id} <> {row_id}), 1, {k})"
    )
    return salted_join(materialized, neighbors_by_value, value_keys, row_id).withColumn(
        "nearest", nearest_excluding_self
    )


def value_by_comparables(listings: DataFrame, k: int = 5) -> DataFrame:
    """Compute each property offer's ``estimate``: its area times its comparables' median price per square metre.

    Comparables are the ``k`` offers nearest in area with the same metro station and ``kind`` (the title's first word).
    An offer's own price is excluded from its estimate, which is null if there are no comparables.
    """
    offers = get_property_offers(listings).select(
        "listing_id",
        "metro",
        expr(r"regexp_extract(lower(name), r'\p{L}+', 0) AS kind"),
        "area",
        "amount",
        coalesce(
            floor_area("name", EXACT_AREA), lit(LARGEST_AREA).cast(EXACT_AREA)
        ).alias("exact_area"),
        expr("amount / area AS per_sqm"),
    )
    return (
        with_nearest_neighbors(
            offers, ["metro", "kind"], "exact_area", "listing_id", ["per_sqm"], k
        )
        .selectExpr(
            "*",
            "size(nearest) AS n_comparables",
            "sort_array(nearest.per_sqm) AS prices",
        )
        .selectExpr(
            "listing_id",
            "metro",
            "kind",
            "area",
            "amount",
            "n_comparables",
            "get(nearest, 0).listing_id AS nearest_id",
            "area * (get(prices, (n_comparables - 1) div 2) + get(prices, n_comparables div 2)) / 2 AS estimate",
        )
        .selectExpr("*", "try_divide(amount, estimate) AS price_ratio")
    )

"""Exact top-k frequent items per group, without shuffling the long tail of rare items.

Each task builds a frequent-items sketch per group, and only the sketches are merged. Their candidates are then counted
exactly. A sketch also gives an upper bound on the count of any item it omits. If too few candidates exceed that bound,
as in a near-uniform distribution, only that group falls back to a full count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from shelfwatch.operators.skew import size_aware_join, top_n_per_group
from shelfwatch.sources.workspace import materialize, materialize_with_count

TRACKED_ITEMS, CANDIDATES_PER_PLACE = 24_000, 4
# A sketch of n occurrences has a maximum error of 3.5 * n / TRACKED_ITEMS, and reports every item whose count
# reaches twice that error.
_UNREPORTED_FACTOR = 7


def _explode_items(
    rows: DataFrame, keys: Sequence[str], items: str, row_id: str
) -> DataFrame:
    return rows.selectExpr(*keys, row_id, f"explode({items}) AS item")


def _count_occurrences(occurrences: DataFrame, keys: Sequence[str]) -> DataFrame:
    return occurrences.groupBy(*keys, "item").agg(expr("count(*) AS n_rows"))


def count_items(
    rows: DataFrame, keys: Sequence[str], items: str, row_id: str, candidates: DataFrame
) -> DataFrame:
    """Return the exact ``n_rows`` for each key and item in ``candidates`` that occurs in ``rows``.

    All other items are filtered out map-side.
    """
    occurrences = _explode_items(rows, keys, items, row_id)
    return _count_occurrences(
        size_aware_join(occurrences, candidates, [*keys, "item"], "semi", row_id), keys
    )


def _sketch_candidates(
    occurrences: DataFrame, keys: Sequence[str], n_candidates: int
) -> DataFrame:
    """Return each group's ``candidates`` and ``ceiling``, an upper bound on the count of any other item."""
    max_tracked = max(TRACKED_ITEMS, n_candidates)
    unreported_bound = (
        f"IF(n <= {max_tracked}, 0, {_UNREPORTED_FACTOR} * n div {max_tracked})"
    )
    return (
        occurrences.groupBy(*keys)
        .agg(
            expr(f"approx_top_k(item, {n_candidates}, {max_tracked}) AS top"),
            expr("count(*) AS n"),
        )
        .selectExpr(
            *keys,
            "top.item AS candidates",
            f"greatest({unreported_bound}, get(top, {n_candidates - 1}).count) AS ceiling",
        )
    )


def find_most_frequent_items(
    rows: DataFrame, keys: Sequence[str], items: str, row_id: str, count: int
) -> DataFrame:
    """Return the ``count`` most frequent values of an array column per group.

    Each result row has the ``item``, its ``n_rows`` and its 1-based rank, ``place``. Ties are broken by ascending
    item. Keys and items must be non-null, and arrays must not contain duplicates. ``rows`` is scanned two or three
    times, so it should be materialized.
    """
    sketches = materialize(
        _sketch_candidates(
            _explode_items(rows, keys, items, row_id),
            keys,
            count * CANDIDATES_PER_PLACE,
        )
    )
    candidates = sketches.selectExpr(*keys, "explode(candidates) AS item")
    counts = materialize(count_items(rows, keys, items, row_id, candidates))
    fallback_groups, n_fallback_groups = materialize_with_count(
        sketches.filter("ceiling > 0")
        .join(counts, list(keys), "left")
        .groupBy(*keys)
        .agg(expr("count_if(n_rows > ceiling) AS n_certain"))
        .filter(f"n_certain < {count}")
    )
    if n_fallback_groups:
        fallback_items = _explode_items(
            size_aware_join(rows, fallback_groups, keys, "semi", row_id),
            keys,
            items,
            row_id,
        )
        counts = counts.join(fallback_groups, list(keys), "anti").unionByName(
            _count_occurrences(fallback_items, keys)
        )
    return top_n_per_group(counts, keys, [desc("n_rows"), "item"], count)

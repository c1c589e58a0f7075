"""Skew-resistant joins and per-group operations that return exact results when one key dominates a table."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfwatch.functions import ColumnOrName
from shelfwatch.sources.store import quoted
from shelfwatch.sources.workspace import materialize_with_metrics

HOT_KEY_ROWS = 20_000
# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
# Approximate number of salts across all hot keys. This bounds the replication of lookup rows.
SALT_BUDGET = 8_192
MAX_BROADCAST_ENTRIES = 500_000
TEXT_BYTES_PER_ENTRY = 64
# Maximum key bitmap size in 64-bit words. Below MIN_BITS_PER_KEY, the bitmap filters too few rows to be worthwhile.
BITMAP_WORDS, MIN_BITS_PER_KEY = 2**20, 2
NUMBERS_PER_ARRAY = 10_000

Transform = Callable[[DataFrame], DataFrame]


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map key hash to row count for the top ``MAX_HOT_KEYS`` keys with more than ``HOT_KEY_ROWS`` rows."""
    return _collect_hot_keys(rows.groupBy(xxhash64(*keys)).agg(expr("count(*) AS n")))


def find_hot_keys_from_counts(
    key_counts: DataFrame, keys: Sequence[str]
) -> dict[int, int]:
    """Like :func:`find_hot_keys`, but for pre-aggregated input with one row per key and a ``count`` column."""
    return _collect_hot_keys(
        key_counts.select(xxhash64(*keys), col("count").alias("n"))
    )


def _collect_hot_keys(sizes: DataFrame) -> dict[int, int]:
    return dict(
        sizes.filter(f"n > {HOT_KEY_ROWS}")
        .orderBy(desc("n"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )


def _key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    return expr(f"xxhash64({', '.join(keys)}) IN ({', '.join(map(str, hashes))})")


def salt_count(keys: Sequence[str], hot: dict[int, int]) -> Column:
    """Return the number of salts for a row's key: a power of two scaled to its row count if it is hot, otherwise 1."""
    rows_per_salt = max(HOT_KEY_ROWS / 4, sum(hot.values()) / SALT_BUDGET)
    hashes_by_salt_count = defaultdict(list)
    for key_hash, n_rows in hot.items():
        hashes_by_salt_count[
            2 ** max(math.ceil(math.log2(n_rows / rows_per_salt)), 0)
        ].append(key_hash)
    return coalesce(
        *(
            when(_key_hash_in(keys, hashes), count)
            for count, hashes in hashes_by_salt_count.items()
        ),
        lit(1),
    )


def join_with_min_partitions(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    n_tasks: int | None,
    how: str = "inner",
    join_hint: str = "merge",
) -> DataFrame:
    """Join using at least ``n_tasks`` partitions. If it is unset, Spark picks the join strategy and partitioning.

    A ``join_hint`` of 'shuffle_hash' avoids the sort, but each lookup partition must fit in task memory.
    """
    if n_tasks:
        rows = rows.repartition(n_tasks, *keys)
        lookup = lookup.repartition(n_tasks, *keys).hint(join_hint)
    return rows.join(lookup, list(keys), how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
    hot: dict[int, int] | None = None,
    n_tasks: int | None = None,
    join_hint: str = "merge",
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys by ``row_id`` to spread them across tasks.

    Only the lookup rows of hot keys are replicated. Detecting those keys takes an extra scan of ``rows``, unless
    the result of :func:`find_hot_keys` is passed as ``hot``. For ``n_tasks`` and ``join_hint``, see
    :func:`join_with_min_partitions`.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    if not hot:
        return join_with_min_partitions(rows, lookup, keys, n_tasks, how, join_hint)
    n_salts = salt_count(keys, hot)
    salted_rows = rows.withColumn("_salt", pmod(F.hash(row_id), n_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return join_with_min_partitions(
        salted_rows, replicated_lookup, [*keys, "_salt"], n_tasks, how, join_hint
    ).drop("_salt")


def bitmap_filtered_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join that shuffles only the rows that might match.

    The lookup keys are hashed into a bounded-size bitmap, which is broadcast. Rows whose bit is unset cannot match and
    skip the shuffle, so a left or anti join scans ``rows`` twice. Join keys must have the same types on both sides.
    """
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise ValueError("Equal keys of different types would have different hashes.")
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {BITMAP_WORDS})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = broadcast(
        lookup.groupBy(expr(f"{word_index} AS _word")).agg(
            expr(f"bit_or({bit_mask}) AS _bits")
        )
    )
    might_match = expr(f"{word_index} = _word AND (_bits & {bit_mask}) <> 0")
    joined = rows.join(bitmap, might_match, "semi").join(lookup, list(keys), how)
    if how in ("inner", "semi"):
        return joined
    return joined.unionByName(
        rows.join(bitmap, might_match, "anti"), allowMissingColumns=True
    )


def size_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_id: str | None = None,
    entries: str = "1",
) -> DataFrame:
    """Materialize and measure ``lookup``, then broadcast it if it is small enough, to avoid shuffling ``rows``.

    ``entries`` is a SQL expression for the size of a lookup row that contains an array; long string and binary values
    count as extra entries. A larger lookup falls back to a shuffle join: :func:`salted_join` if ``row_id`` is given,
    otherwise :func:`bitmap_filtered_join` if the bitmap has enough capacity, otherwise a plain join.
    """
    text_columns = (
        quoted(name)
        for name, data_type in lookup.dtypes
        if data_type in ("string", "binary")
    )
    size_sql = " + ".join(
        [
            entries,
            *(
                f"coalesce(octet_length({column}) div {TEXT_BYTES_PER_ENTRY}, 0)"
                for column in text_columns
            ),
        ]
    )
    cached_lookup, metrics = materialize_with_metrics(
        lookup, size=f"coalesce(sum({size_sql}), 0)", n_rows="count(*)"
    )
    if metrics["size"] <= MAX_BROADCAST_ENTRIES:
        return rows.join(broadcast(cached_lookup), list(keys), how)
    if row_id:
        return salted_join(rows, cached_lookup, keys, row_id, how)
    if metrics["n_rows"] * MIN_BITS_PER_KEY <= BITMAP_WORDS * 64:
        return bitmap_filtered_join(rows, cached_lookup, keys, how)
    return rows.join(cached_lookup, list(keys), how)


def apply_with_hot_key_isolation(
    rows: DataFrame, keys: Sequence[str], regular: Transform, hot: Transform
) -> DataFrame:
    """Apply the ``hot`` transform to hot keys and ``regular`` to the rest, which are co-located by a single shuffle.

    Both transforms receive a ``key_hash`` column and should use it as their first grouping or window key: this reuses
    the shuffle, and Spark sorts faster on a numeric leading key.
    """
    hot_keys = find_hot_keys(rows, keys)
    hashed = rows.withColumn("key_hash", xxhash64(*keys))
    if not hot_keys:
        return regular(hashed.repartition("key_hash"))
    is_hot = _key_hash_in(keys, hot_keys)
    return regular(hashed.filter(~is_hot).repartition("key_hash")).unionByName(
        hot(hashed.filter(is_hot))
    )


def max_by_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str],
    aggregates: Sequence[str] = (),
) -> DataFrame:
    """Return each group's maximum ``order_by`` values, that row's ``value_columns``, and any SQL ``aggregates``.

    Uses an aggregate instead of a window, so partial aggregation leaves one row per group and task before the shuffle.
    """
    # This is a sort-based aggregate, and Spark's fast prefix comparison covers only the first bytes of the first key.
    grouped = rows.groupBy(xxhash64(*keys).alias("_sort_key"), *keys)
    max_rows = grouped.agg(
        F.max(struct(*order_by, *value_columns)).alias("_row"), *map(expr, aggregates)
    )
    return max_rows.selectExpr("* EXCEPT (_sort_key, _row)", "_row.*")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group, ranked from 1 in ``place``. Spark limits groups before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(f"place <= {count}")


def explode_range(
    rows: DataFrame, name: str, start_column: str, end_column: str, step: int = 1
) -> DataFrame:
    """Explode each row over the inclusive range ``start_column`` to ``end_column``, without building one large array.

    Long ranges are split into chunks, which are repartitioned across all cores before being exploded.
    """
    chunk_span = step * NUMBERS_PER_ARRAY
    chunks = rows.selectExpr(
        "*",
        f"explode(sequence(bigint({start_column}), {end_column}, {chunk_span})) AS _start",
    )
    sequence_sql = (
        f"sequence(_start, least(_start + {chunk_span - step}, {end_column}), {step})"
    )
    repartitioned = chunks.repartition(
        rows.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned.selectExpr(
        "* EXCEPT (_start)", f"explode({sequence_sql}) AS {name}"
    )

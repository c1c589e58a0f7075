"""Sharding by histogram sort: shards of nearly equal byte size, in a deterministic pseudo-random order.

Each pass over a narrow key table counts the exact bytes below candidate boundaries and refines the histogram
wherever a boundary is still too far from its target. The documents are then shuffled once. Each shard consists
of several key ranges found in the same passes, so no task has to hold or number an entire shard.
Only built-in Spark functions are used.
"""

import math
from bisect import bisect_right
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from shelfwatch.functions.arrays import count_at_most_sql, long_array_sql
from shelfwatch.functions.text import null_to_empty
from shelfwatch.llm.documents import wrap_in_struct
from shelfwatch.sources.workspace import materialize_with_metrics

KEY_BITS, ID_BITS = 62, 24
PROBE_BITS = 8
# Capped because each pass collects its probes to the driver, and the ranges are inlined in the query plan.
MAX_PROBES, MAX_RANGES = 2**18, 2**16
RANGE_BYTES = 256 * 2**20


class Boundary(NamedTuple):
    """A split key with the exact number of bytes and rows below it."""

    key: int
    bytes_below: int
    rows_below: int


class Bin(NamedTuple):
    """A histogram bin covering the keys whose high bits equal ``prefix``."""

    prefix: int
    start: Boundary
    end: Boundary


def _sort_key() -> Column:
    """Build a key that sorts identical texts together, salted by id so that a boundary can split a large group."""
    text_hash = shiftrightunsigned(xxhash64("text"), 64 - KEY_BITS + ID_BITS)
    return shiftleft(text_hash, ID_BITS) + shiftrightunsigned(
        xxhash64("doc_id"), 64 - ID_BITS
    )


def _subdivide(
    keys: DataFrame, starts: dict[int, Boundary], shift: int, bits: int
) -> list[Bin]:
    """Split the bins in ``starts`` by ``bits`` more key bits and return the non-empty sub-bins in key order."""
    filtered_df = keys.filter(
        f"shiftright(key, {shift}) IN ({', '.join(map(str, starts))})"
    )
    histogram_df = filtered_df.groupBy(shiftright("key", shift - bits)).agg(
        F.min("key"), F.max("key"), F.sum("size"), count("*")
    )
    cursors, bins = dict(starts), []
    for prefix, min_key, max_key, n_bytes, n_rows in sorted(histogram_df.collect()):
        start = cursors[prefix >> bits]._replace(key=min_key)
        cursors[prefix >> bits] = Boundary(
            max_key + 1, start.bytes_below + n_bytes, start.rows_below + n_rows
        )
        bins.append(Bin(prefix, start, cursors[prefix >> bits]))
    return bins


def find_splitters(
    keys: DataFrame, targets: list[int], tolerance: float
) -> list[Boundary]:
    """Return a boundary for each ascending target, with that many bytes below it to within ``tolerance`` bytes.

    ``keys`` must have ``key`` and ``size`` columns. If a single key holds too many bytes to meet the tolerance,
    the boundary is placed on the side of that key closest to the target.
    """
    splitters, pending_targets = {}, set(targets)
    starts, shift = {0: Boundary(0, 0, 0)}, KEY_BITS
    while pending_targets:
        bits = min(PROBE_BITS, shift, max(int(math.log2(MAX_PROBES / len(starts))), 1))
        bins = _subdivide(keys, starts, shift, bits)
        starts, shift = {}, shift - bits
        for target in pending_targets:
            target_bin = bins[
                bisect_right(bins, target, key=lambda b: b.start.bytes_below) - 1
            ]
            nearest = min(
                target_bin.start,
                target_bin.end,
                key=lambda edge: abs(edge.bytes_below - target),
            )
            if (
                abs(nearest.bytes_below - target) <= tolerance
                or target_bin.end.key - target_bin.start.key == 1
            ):
                splitters[target] = nearest
            else:
                starts[target_bin.prefix] = target_bin.start
        pending_targets -= splitters.keys()
    return sorted(splitters[target] for target in targets)


def shard_documents(
    docs: DataFrame, n_shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Return the sorted documents with their ``size``, 0-based ``shard`` and contiguous 0-based ``slot`` in the shard.

    A document's size is its text's UTF-8 byte length plus 1, so null or empty text has size 1. Each shard boundary
    is within ``tolerance`` of a shard, or half a document if that is larger, of its target. Identical texts are
    adjacent and are only separated when a boundary falls between them. Rows with the same id and text go to the
    same shard; null ids are allowed. Shards may be empty if documents are few or very long. Existing columns with
    one of the three output names are overwritten, and all others are preserved. Empty input produces no rows.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1.")
    size = octet_length(null_to_empty("text")).cast("bigint") + 1
    keyed_df = wrap_in_struct(docs, _sort_key().alias("key"), size.alias("size"))
    keys, metrics = materialize_with_metrics(
        keyed_df.select("key", "size"), total="coalesce(sum(size), 0)"
    )
    total_bytes = metrics["total"]

    desired_ranges = max(
        total_bytes / RANGE_BYTES,
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    ranges_per_shard = math.ceil(min(desired_ranges, MAX_RANGES) / n_shards)
    n_ranges = n_shards * ranges_per_shard
    targets = (
        [total_bytes * i // n_ranges for i in range(1, n_ranges)] if total_bytes else []
    )
    splitters = find_splitters(
        keys,
        targets,
        min(tolerance * total_bytes / n_shards, total_bytes / n_ranges / 4),
    )

    row_offsets = [0, *(splitter.rows_below for splitter in splitters)]
    slot_offsets = [
        offset - row_offsets[i - i % ranges_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    boundaries_sql = long_array_sql([splitter.key for splitter in splitters])
    bucketed_df = keyed_df.withColumn(
        "range", expr(count_at_most_sql(boundaries_sql, "key"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("range").orderBy("key", "doc.doc_id")
    )
    numbered_df = bucketed_df.repartitionById(n_ranges, "range").withColumn(
        "place", row_number
    )
    doc = (
        col("doc")
        .withField("size", col("size"))
        .withField("shard", expr(f"int(range div {ranges_per_shard})"))
        .withField("slot", expr(f"{long_array_sql(slot_offsets)}[range] + place - 1"))
    )
    return numbered_df.select(doc.alias("doc")).select("doc.*")


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write the documents as Parquet to a new directory, partitioned by shard, with each file sorted by slot."""
    shard_documents(docs, n_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)

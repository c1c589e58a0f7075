"""Count aggregation for high-cardinality 64-bit hashes, shuffled as compressed packets instead of individual rows.

A packet holds one task's counts for one key range. A task never splits its counts into more than ``FAN_OUT``
packets: if there are more shards, intermediate shuffle stages merge packets and split them into finer ranges. This
keeps packets large at any corpus size, and sums hot keys by tree aggregation.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from shelfwatch.llm.batches import run_starts
from shelfwatch.llm.bloom import scale_to_range
from shelfwatch.llm.compression import pack, pack_keys, unpack_all, unpack_keys

FAN_OUT = 256
PACKET_SCHEMA = "shard int, once binary, often binary, counts binary"


def _encode_packets(
    keys: np.ndarray, counts: np.ndarray, n_ranges: int
) -> pa.RecordBatch:
    """Encode one packet per non-empty key range. Most keys occur only once, so those are stored without a count."""
    range_ids = scale_to_range(keys, n_ranges)
    is_singleton = counts == 1
    nonempty_ranges = range_ids[run_starts(range_ids)]

    def encode_column(
        values: np.ndarray, mask: np.ndarray, encode: Callable = pack_keys
    ) -> pa.Array:
        values, offsets = values[mask], np.searchsorted(
            range_ids[mask], [*nonempty_ranges, n_ranges]
        )
        return pa.array(
            [encode(values[start:end]) for start, end in pairwise(offsets)], pa.binary()
        )

    packed = {
        "once": encode_column(keys, is_singleton),
        "often": encode_column(keys, ~is_singleton),
        "counts": encode_column(counts, ~is_singleton, pack),
    }
    return pa.record_batch({"shard": nonempty_ranges.astype(np.int32), **packed})


def build_packets(
    sorted_keys: np.ndarray, counts: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Encode ascending keys and their counts as packets for :func:`shuffle_to_shards`."""
    return _encode_packets(sorted_keys, counts, min(n_shards, FAN_OUT))


def merge_counts(packets: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Merge packets and return their distinct keys in ascending order, with the total count of each."""
    keys = np.zeros(0, np.uint64)
    counts = np.zeros(0, np.int64)
    for batch in packets:
        counted_keys = np.concatenate([keys, *map(unpack_keys, batch["often"])])
        extra_counts = (
            np.concatenate([counts, unpack_all(batch["counts"]).astype(np.int64)]) - 1
        )
        merged_keys = np.sort(
            np.concatenate([counted_keys, *map(unpack_keys, batch["once"])])
        )
        starts = run_starts(merged_keys)
        keys = merged_keys[starts]
        counts = np.diff(starts, append=len(merged_keys))
        np.add.at(counts, np.searchsorted(keys, counted_keys), extra_counts)
    return keys, counts


def _merge_and_split_packets(
    packets: DataFrame, n_salts: int, n_ranges: int
) -> DataFrame:
    def merge_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _encode_packets(*merge_counts(batches), n_ranges)

    salted = packets.withColumn("salt", pmod(xxhash64("once", "counts"), lit(n_salts)))
    return salted.groupBy("shard", "salt").applyInArrow(merge_and_split, PACKET_SCHEMA)


def shuffle_to_shards(packets: DataFrame, n_shards: int) -> DataFrame:
    """Merge and split packets until each ``shard`` is one of ``n_shards`` equal key ranges."""
    n_ranges = FAN_OUT
    while n_ranges < n_shards:
        n_salts = math.ceil(n_shards / n_ranges)
        n_ranges = min(n_ranges * FAN_OUT, n_shards)
        packets = _merge_and_split_packets(packets, n_salts, n_ranges)
    return packets

"""Lookups on a sharded language model, either by broadcasting it in parts or by probing the distributed shards.

Each shard holds the filter for one range of n-gram keys, and the exact counts of the words in that range.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, sequence

from shelfwatch.llm.batches import (
    broadcast,
    lookup_sorted,
    mmap_broadcast,
    run_starts,
    slice_batches,
)
from shelfwatch.llm.bloom import LogFrequencyFilter, scale_to_range
from shelfwatch.llm.compression import pack, pack_keys, unpack_all, unpack_keys
from shelfwatch.llm.ngrams import is_unigram

# Approximate budget per lookup task: the bytes of model it holds, and the bytes of text whose probes it serves.
PART_BYTES = 32 * 2**20
TEXT_BYTES_PER_COPY = 128 * 2**20

PROBE_SCHEMA = "block bigint, task int, keys binary"
_RESPONSE_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "task": pa.int32(),
        "levels": pa.binary(),
        "word_counts": pa.binary(),
    }
)


class NgramCounts(NamedTuple):
    """Lookup tables for scoring: the log-frequency filter, and sorted word keys with their exact counts."""

    filter: LogFrequencyFilter
    words: np.ndarray
    word_counts: np.ndarray

    @classmethod
    def gather(cls, shards: Iterable[Mapping], shard_ids: range, n_shards: int) -> Self:
        """Merge the rows for ``shard_ids`` one at a time. Missing shards point to the filter's leading all-zero word."""
        bits, vocabulary = bytearray(8), {}
        starts = np.zeros(len(shard_ids), np.int64)
        sizes = np.ones(len(shard_ids), np.uint64)
        for row in shards:
            idx = shard_ids.index(row["shard"])
            starts[idx], sizes[idx] = len(bits) // 8, len(row["filter"]) // 8
            bits += row["filter"]
            counts = np.frombuffer(row["word_counts"], np.int64)
            vocabulary[idx] = row["words"], counts.astype(
                np.min_scalar_type(counts.max(initial=0))
            )
        words, counts = zip(
            (b"", np.zeros(0, np.uint8)),
            *map(vocabulary.get, sorted(vocabulary)),
            strict=True,
        )
        merged = LogFrequencyFilter(
            np.frombuffer(bits, np.uint64),
            starts,
            sizes,
            shard_ids.start,
            n_shards - shard_ids.stop,
        )
        return cls(
            merged, np.frombuffer(b"".join(words), np.uint64), np.concatenate(counts)
        )

    def exact(self, keys: np.ndarray) -> np.ndarray:
        return lookup_sorted(self.words, self.word_counts, keys)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        return self.filter.levels(keys)


class PartitionedCounts(NamedTuple):
    """:class:`NgramCounts` lookups across all parts of a model. The parts must be in shard order."""

    parts: Sequence[NgramCounts]

    def _ask(
        self,
        lookup: Callable[[NgramCounts, np.ndarray], np.ndarray],
        sorted_keys: np.ndarray,
    ) -> np.ndarray:
        shards = scale_to_range(sorted_keys, self.parts[0].filter.n_ranges)
        part_keys = np.split(
            sorted_keys,
            np.searchsorted(shards, [part.filter.n_before for part in self.parts[1:]]),
        )
        return np.concatenate(
            [
                lookup(part, keys)
                for part, keys in zip(self.parts, part_keys, strict=True)
            ]
        )

    def exact(self, sorted_keys: np.ndarray) -> np.ndarray:
        return self._ask(NgramCounts.exact, sorted_keys)

    def levels(self, sorted_keys: np.ndarray) -> np.ndarray:
        return self._ask(NgramCounts.levels, sorted_keys)


class BroadcastPart(NamedTuple):
    """A broadcast model part. The filter's ``bits`` are broadcast separately so that workers can share them via mmap."""

    rest: Broadcast
    bits: Broadcast
    n_bytes: int

    @classmethod
    def of(cls, spark: SparkSession, counts: NgramCounts) -> Self:
        bits = counts.filter.words
        rest = counts._replace(filter=counts.filter._replace(words=None))
        return cls(
            broadcast(spark, rest),
            spark.sparkContext.broadcast(pickle.PickleBuffer(bits)),
            bits.nbytes,
        )

    def open(self) -> NgramCounts:
        rest = self.rest.value
        return rest._replace(
            filter=rest.filter._replace(words=mmap_broadcast(self.bits, self.n_bytes))
        )


def broadcast_parts(
    shards: DataFrame, n_shards: int, n_bytes: int
) -> Iterator[BroadcastPart]:
    """Broadcast contiguous ranges of shards, collecting one range at a time on the driver."""
    n_parts = min(n_bytes // PART_BYTES + 1, n_shards)
    for first, end in pairwise(n_shards * i // n_parts for i in range(n_parts + 1)):
        part_df = shards.filter(f"shard >= {first} AND shard < {end}")
        yield BroadcastPart.of(
            shards.sparkSession,
            NgramCounts.gather(part_df.toLocalIterator(), range(first, end), n_shards),
        )


class ProbedCounts:
    """:class:`NgramCounts` lookups for the sorted keys of one block, backed by the responses to its probes."""

    def __init__(self, keys: np.ndarray, responses: pa.Table):
        sorted_responses = responses.sort_by("task")
        self.keys = keys
        self.key_levels = unpack_all(sorted_responses["levels"])
        self.words = keys[is_unigram(keys)]
        self.word_counts = unpack_all(sorted_responses["word_counts"])

    def exact(self, keys: np.ndarray) -> np.ndarray:
        return lookup_sorted(self.words, self.word_counts, keys)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        return lookup_sorted(self.keys, self.key_levels, keys)


class Exchange(NamedTuple):
    """Routes probes to a distributed model that is partitioned into parts of contiguous shards.

    Each part is replicated in proportion to the probe volume, so scoring a large corpus doesn't overload any task.
    """

    n_shards: int
    shards_per_part: int
    n_copies: int

    @classmethod
    def plan(cls, n_shards: int, model_bytes: int, text_bytes: int, cores: int) -> Self:
        shards_per_part = max(
            n_shards // max(math.ceil(model_bytes / PART_BYTES), cores), 1
        )
        return cls(
            n_shards,
            shards_per_part,
            math.ceil(text_bytes * shards_per_part / n_shards / TEXT_BYTES_PER_COPY),
        )

    def probes(self, block: int, sorted_keys: np.ndarray) -> pa.RecordBatch:
        """Split a block's keys into one request per model part, as rows of ``PROBE_SCHEMA``."""
        parts = scale_to_range(sorted_keys, self.n_shards) // self.shards_per_part
        starts = run_starts(parts)
        tasks = (parts[starts] * self.n_copies + block % self.n_copies).astype(np.int32)
        packed_keys = [
            pack_keys(sorted_keys[start:end])
            for start, end in pairwise([*starts, len(parts)])
        ]
        return pa.record_batch(
            {"block": np.full(len(starts), block), "task": tasks, "keys": packed_keys}
        )

    def answer(self, probes: DataFrame, shards: DataFrame) -> DataFrame:
        """Return one response per request, for :class:`ProbedCounts`. Values are in key order; the keys are omitted."""

        def serve_requests(requests: pa.Table, part: pa.Table) -> pa.Table:
            if not len(requests):
                return _RESPONSE_SCHEMA.empty_table()
            first_shard = (
                requests["task"][0].as_py() // self.n_copies * self.shards_per_part
            )
            shard_ids = range(self.n_shards)[
                first_shard : first_shard + self.shards_per_part
            ]
            counts = NgramCounts.gather(part.to_pylist(), shard_ids, self.n_shards)
            levels = []
            word_counts = []
            for batch in slice_batches(requests.to_batches(), column="keys"):
                request_keys = [unpack_keys(packed) for packed in batch["keys"]]
                ends = np.cumsum([len(keys) for keys in request_keys])
                levels += map(
                    pack,
                    np.split(counts.levels(np.concatenate(request_keys)), ends[:-1]),
                )
                word_counts += (
                    pack(counts.exact(keys[is_unigram(keys)])) for keys in request_keys
                )
            return pa.table(
                [requests["block"], requests["task"], levels, word_counts],
                schema=_RESPONSE_SCHEMA,
            )

        first_task = expr(f"int(shard div {self.shards_per_part} * {self.n_copies})")
        replicas_df = shards.withColumn(
            "task", explode(sequence(first_task, first_task + self.n_copies - 1))
        )
        n_tasks = math.ceil(self.n_shards / self.shards_per_part) * self.n_copies
        probe_groups, shard_groups = (
            df.repartitionById(n_tasks, "task").groupBy("task")
            for df in (probes, replicas_df)
        )
        schema = "block bigint, task int, levels binary, word_counts binary"
        return probe_groups.cogroup(shard_groups).applyInArrow(serve_requests, schema)

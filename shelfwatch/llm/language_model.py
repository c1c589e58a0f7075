"""Language-model scoring with n-gram counts stored in a log-frequency Bloom filter.

Each task counts its n-grams by hash, and :mod:`shelfwatch.llm.key_counts` aggregates the counts. Each hash range
becomes a *shard*: a Bloom filter of its higher-order n-grams, plus exact counts of its unigrams.

The shards are broadcast if both the filter and the vocabulary fit in executor memory. A larger model stays
distributed and the lookups (*probes*) are shuffled to it instead, which gives the same scores.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, xxhash64

from shelfwatch.llm.batches import segment_sums, rebatch_by_bytes, slice_batches
from shelfwatch.llm.bloom import LEVEL_COUNTS, build_filter_words, quantise
from shelfwatch.llm.compression import pack, unpack
from shelfwatch.llm.documents import schema_with_doc_id
from shelfwatch.llm.key_counts import (
    PACKET_SCHEMA,
    merge_counts,
    shuffle_to_shards,
    build_packets,
)
from shelfwatch.llm.model_shards import (
    PROBE_SCHEMA,
    ProbedCounts,
    Exchange,
    PartitionedCounts,
    BroadcastPart,
    broadcast_parts,
)
from shelfwatch.llm.ngrams import START, Tokens, is_unigram
from shelfwatch.sources.workspace import (
    materialize_with_count,
    materialize_with_metrics,
)

# Counting more text at once combines more duplicate n-grams, and the remaining keys compress better.
TEXT_BYTES_PER_SHARD = 4 * 2**20
TEXT_BYTES_PER_BLOCK = 8 * 2**20
TEXT_BYTES_PER_SCORE_BATCH = 2**20
BLOCKS_PER_TASK = 8
MIN_SHARDS, SHARDS_PER_TASK = 32, 4
# The filter is held once per executor, and the vocabulary once per Python worker at about twelve bytes per word.
MAX_BROADCAST_BYTES = 384 * 2**20
MAX_BROADCAST_WORDS = 8_000_000
# Higher-order n-gram keys keep this many bits beyond the bit length of the corpus size in bytes. Hash collisions are
# then far rarer than the filter's false positives, and the keys take less than half the space in the shuffle.
SPARE_KEY_BITS = 10

_SHARD_SCHEMA = "shard bigint, filter binary, words binary, word_counts binary, n_tokens bigint, n_distinct bigint"
_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"


class SmoothingConfig(NamedTuple):
    """Settings for an interpolated model of n-grams up to ``order``.

    When its context is known, each higher-order n-gram's relative frequency is weighted by ``weight``, and the next
    lower-order model by ``1 - weight``. All n-grams are stored by default; a ``min_count`` above 1 prunes the
    higher-order n-grams that occur fewer times than that.
    """

    order: int = 3
    weight: float = 0.15
    min_count: int = 1

    @property
    def implied_levels(self) -> int:
        """The number of quantisation levels below that of ``min_count``. Higher-order n-grams needn't store these."""
        return max(int(quantise(self.min_count)) - 1, 0)


class CorpusTotals(NamedTuple):
    smoothing: SmoothingConfig
    key_bits: int
    n_tokens: int
    n_distinct: int

    @property
    def n_outcomes(self) -> int:
        """The add-one smoothing denominator: token count plus vocabulary size, plus one for unknown words."""
        return self.n_tokens + self.n_distinct + 1


class LanguageModel(NamedTuple):
    """A trained model: the shard table on shared storage, the shard count, the filter size and the corpus totals."""

    shards: DataFrame
    n_shards: int
    filter_bytes: int
    totals: CorpusTotals

    @property
    def n_bytes(self) -> int:
        return self.filter_bytes + 16 * self.totals.n_distinct


def _count_ngrams(
    order: int, key_bits: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, TEXT_BYTES_PER_BLOCK):
        tokens = Tokens.of(batch["text"])
        # Arrow would otherwise retain its tokenization buffers while NumPy allocates as much memory again.
        pa.default_memory_pool().release_unused()
        yield build_packets(*tokens.tally(order, key_bits), n_shards)


def _total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(
        expr("coalesce(sum(coalesce(octet_length(text), 0) + 1), 1)")
    ).first()[0]


def train_language_model(
    docs: DataFrame, smoothing: SmoothingConfig = SmoothingConfig()
) -> LanguageModel:
    """Count n-grams over the full texts. Tokens are words, with A to Z lowercased, plus one end token per text.

    Null text is treated as empty, duplicate rows are each counted, and only the ``text`` column is read.
    """
    if smoothing.order < 1 or not 0 <= smoothing.weight < 1:
        raise ValueError(
            "The order must be at least 1, and the weight from 0 to below 1."
        )
    n_bytes = _total_text_bytes(docs)
    n_shards = max(math.ceil(n_bytes / TEXT_BYTES_PER_SHARD), MIN_SHARDS)
    key_bits = min(n_bytes.bit_length() + SPARE_KEY_BITS, 63)

    def build_shard(
        group_key: tuple[pa.Scalar, ...], packets: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, counts = merge_counts(packets)
        unigram_mask = is_unigram(keys)
        filter_mask = ~unigram_mask & (counts >= smoothing.min_count)
        token_mask = unigram_mask & (keys != START)
        row = {
            "shard": group_key[-1].as_py(),
            "filter": build_filter_words(
                keys[filter_mask],
                quantise(counts[filter_mask]) - smoothing.implied_levels,
            ).tobytes(),
            "words": keys[unigram_mask].tobytes(),
            "word_counts": counts[unigram_mask].tobytes(),
            "n_tokens": counts[token_mask].sum(),
            "n_distinct": token_mask.sum(),
        }
        yield pa.RecordBatch.from_pylist([row])

    count_partition = partial(_count_ngrams, smoothing.order, key_bits, n_shards)
    packets = shuffle_to_shards(
        docs.select("text").mapInArrow(count_partition, PACKET_SCHEMA), n_shards
    )
    n_tasks = min(
        max(
            n_shards // SHARDS_PER_TASK,
            docs.sparkSession.sparkContext.defaultParallelism,
        ),
        n_shards,
    )
    # Write adjacent shards to the same file, so part of the model can be read without scanning the rest.
    with_task_id = packets.selectExpr(
        "*", f"int(shard * {n_tasks}L div {n_shards}) AS task"
    )
    by_shard = with_task_id.repartitionById(n_tasks, "task").groupBy("task", "shard")
    shards, metrics = materialize_with_metrics(
        by_shard.applyInArrow(build_shard, _SHARD_SCHEMA),
        n_bytes="coalesce(sum(length(filter)), 0)",
        n_tokens="coalesce(sum(n_tokens), 0)",
        n_distinct="coalesce(sum(n_distinct), 0)",
    )
    totals = CorpusTotals(
        smoothing, key_bits, metrics["n_tokens"], metrics["n_distinct"]
    )
    return LanguageModel(shards, n_shards, metrics["n_bytes"], totals)


def _compute_probabilities(
    tokens: Tokens,
    word_levels: np.ndarray,
    totals: CorpusTotals,
    counts: PartitionedCounts | ProbedCounts,
) -> np.ndarray:
    """Return the smoothed probability of each token given the preceding tokens."""
    level = word_levels[tokens.codes]
    weight = totals.smoothing.weight
    probability = (LEVEL_COUNTS[level] + 1) / totals.n_outcomes
    for keys, in_bounds in tokens.longer_grams(totals.smoothing.order, totals.key_bits):
        context_level = np.roll(level, 1) * in_bounds
        # An n-gram can't be more frequent than its prefix or suffix. This bound saves probes and most false positives.
        level = np.minimum(context_level, level)
        probe_indices = np.flatnonzero(level)
        unique_keys, inverse = np.unique(keys[probe_indices], return_inverse=True)
        stored_levels = counts.levels(unique_keys)
        level[probe_indices] = np.minimum(
            level[probe_indices],
            (stored_levels + totals.smoothing.implied_levels * (stored_levels > 0))[
                inverse
            ],
        )
        frequency = LEVEL_COUNTS[level] / np.maximum(LEVEL_COUNTS, 1)[context_level]
        probability += weight * (context_level > 0) * (frequency - probability)
    return np.minimum(probability, 1)


def _score_tokens(
    doc_ids: pa.Array,
    tokens: Tokens,
    totals: CorpusTotals,
    counts: PartitionedCounts | ProbedCounts,
) -> Iterator[pa.RecordBatch]:
    word_keys, inverse = np.unique(tokens.keys, return_inverse=True)
    word_counts = counts.exact(word_keys)[inverse].astype(np.int64)
    word_levels = quantise(word_counts).astype(np.uint8)
    is_known = np.sign(word_counts).astype(np.int64)
    base_scores = np.log10((word_counts + 1.0) / totals.n_outcomes)
    for doc_range, chunk in tokens.steps():
        per_token = {
            "n_known": is_known[chunk.codes],
            "base_score": base_scores[chunk.codes],
            "score": np.log10(
                _compute_probabilities(chunk, word_levels, totals, counts)
            ),
        }
        sums = {
            name: segment_sums(values[~chunk.is_start()], chunk.counts - 1)
            for name, values in per_token.items()
        }
        yield pa.record_batch(
            {"doc_id": doc_ids[doc_range], "n_tokens": chunk.counts - 1, **sums}
        )


def _score_with_broadcast(
    parts: list[BroadcastPart], totals: CorpusTotals, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = PartitionedCounts([part.open() for part in parts])
    for batch in slice_batches(batches, TEXT_BYTES_PER_SCORE_BATCH):
        yield from _score_tokens(
            batch["doc_id"], Tokens.of(batch["text"]), totals, counts
        )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, TEXT_BYTES_PER_BLOCK):
        packed = {
            name: [pack(values)]
            for name, values in Tokens.of(batch["text"])._asdict().items()
        }
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                **packed,
            }
        )


def _unpack_block_tokens(block: pa.RecordBatch | pa.Table) -> Tokens:
    keys, codes, counts = (unpack(block[name][0]) for name in Tokens._fields)
    return Tokens(keys, codes, counts.astype(np.int64))


def _score_with_shuffle(
    docs: DataFrame, model: LanguageModel, schema: str
) -> DataFrame:
    """Score blocks of documents by shuffling their distinct n-grams to the shards and cogrouping the responses.

    Raw text is never shuffled: each task packs its own documents into blocks of tokens. The blocks are materialized
    to shared storage, so a block that is re-read after executor loss has the same id and keys that its probes used.
    """
    totals = model.totals
    cores = docs.sparkSession.sparkContext.defaultParallelism
    exchange = Exchange.plan(
        model.n_shards, model.n_bytes, _total_text_bytes(docs), cores
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    packed = docs.mapInArrow(
        _pack_blocks,
        f"doc_ids array<{id_type}>, keys binary, codes binary, counts binary",
    )
    # Hashing a single bigint is collision-free, and distributes the blocks evenly across the model replicas.
    blocks, n_blocks = materialize_with_count(
        packed.withColumn("block", xxhash64(monotonically_increasing_id()))
    )

    def get_distinct_keys(tokens: Tokens) -> np.ndarray:
        return tokens.tally(totals.smoothing.order, totals.key_bits)[0]

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            yield exchange.probes(
                block["block"][0].as_py(),
                get_distinct_keys(_unpack_block_tokens(block)),
            )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        tokens = _unpack_block_tokens(block)
        doc_ids = block["doc_ids"][0].values
        return pa.Table.from_batches(
            _score_tokens(
                doc_ids,
                tokens,
                totals,
                ProbedCounts(get_distinct_keys(tokens), responses),
            )
        )

    responses = exchange.answer(
        blocks.drop("doc_ids").mapInArrow(build_probes, PROBE_SCHEMA), model.shards
    )
    n_tasks = max(n_blocks // BLOCKS_PER_TASK, cores)
    grouped_blocks, grouped_responses = (
        df.repartition(n_tasks, "block").groupBy("block") for df in (blocks, responses)
    )
    return grouped_blocks.cogroup(grouped_responses).applyInArrow(score_block, schema)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``n_known`` counts the in-vocabulary tokens. Both scores are log10 probabilities of the full, untruncated text:
    ``base_score`` uses exact unigram counts with add-one smoothing, and ``score`` uses the smoothed n-grams in the
    filter. A null or empty text has only its end token. A model trained on no texts scores every text 0. Duplicate
    rows and rows with null ids each get an output row, other columns are ignored, and empty input returns no rows.
    """
    docs, schema = docs.select("doc_id", "text"), schema_with_doc_id(
        docs, _SCORE_SCHEMA
    )
    if (
        model.filter_bytes > max_broadcast_bytes
        or model.totals.n_distinct > MAX_BROADCAST_WORDS
    ):
        return _score_with_shuffle(docs, model, schema)
    parts = list(broadcast_parts(model.shards, model.n_shards, model.n_bytes))
    return docs.mapInArrow(partial(_score_with_broadcast, parts, model.totals), schema)

"""Cross-tokenizer alignment: find and count the token pairs from two vocabularies that cover the same bytes.

A *link* is an A token and a B token in the same alignment group. There are too many links to shuffle as rows, so they
are counted with an external merge sort:

1. Each block of texts spills its (pair, document) records to shared storage as sorted, zstd-compressed runs,
   radix-partitioned by the low bits of the A id.
2. A heap-based k-way merge combines up to about ``FAN_IN`` runs of a partition and counts the documents per pair.
3. Spark sums the partial counts, and a window over each A id finds its highest count.
4. The totals are joined back to each merge group, which scans its runs again to compute per-document statistics.

Task memory therefore depends on the fan-in rather than the corpus size, even if a pair occurs in every document.
"""

import heapq
import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from shelfwatch.llm.batches import broadcast, run_starts, rebatch_by_bytes
from shelfwatch.llm.compression import pack, pack_keys, unpack, unpack_keys
from shelfwatch.llm.documents import schema_with_doc_id
from shelfwatch.llm.token_pairs import (
    AlignedTokens,
    ByteLevelTokenizer,
    SentencePieceTokenizer,
    build_number_strings,
)
from shelfwatch.sources.workspace import materialize, materialize_with_count

# Alignment uses about 100 bytes of memory per byte of text.
TEXT_BYTES_PER_SPILL = 2**20
RADIX_BITS, FAN_IN = 3, 128
# A pair is packed into one integer with the A id in the high bits. The rest of the 63 bits index a block's documents.
ID_BITS = 21
_TEXT_BITS = 63 - 2 * ID_BITS

_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_MERGE = ["radix", "bundle"]
_PACKED = ["pairs", "n_records", "texts", "repeats"]
_RUN = pa.struct({"radix": pa.int32()} | dict.fromkeys(_PACKED, pa.binary()))
_SPILL_COLUMNS = f"""
    doc_no bigint, {", ".join(f"{name} bigint" for name in _COUNTS)}, groups string,
    runs array<struct<radix: int, {", ".join(f"{name}: binary" for name in _PACKED)}>>"""


class Alignment(NamedTuple):
    """Per-document results, plus one row per linked (``id_a``, ``id_b``) pair with ``n_documents`` and ``is_best``."""

    documents: DataFrame
    pairs: DataFrame


def _build_sorted_runs(aligned: AlignedTokens) -> Iterator[dict]:
    """Yield one run per radix: sorted pairs, records per pair, and each record's document index and link count."""
    doc_indices, ids_a, ids_b, link_counts = aligned.links()
    keys = (ids_a << ID_BITS | ids_b) << _TEXT_BITS | doc_indices
    radixes = (ids_a & 2**RADIX_BITS - 1).astype(np.uint8)
    radix_order = np.argsort(radixes, kind="stable")
    for start, end in pairwise([*run_starts(radixes[radix_order]), len(keys)]):
        indices = radix_order[start:end]
        indices = indices[np.argsort(keys[indices])]
        record_starts = run_starts(keys[indices])
        pairs, record_doc_indices = np.divmod(
            keys[indices[record_starts]], 2**_TEXT_BITS
        )
        pair_starts = run_starts(pairs)
        yield {
            "radix": int(radixes[indices[0]]),
            "pairs": pack_keys(pairs[pair_starts].astype(np.uint64)),
            "n_records": pack(np.diff(pair_starts, append=len(pairs))),
            "texts": pack(record_doc_indices),
            "repeats": pack(np.add.reduceat(link_counts[indices], record_starts)),
        }


def _spill_runs(
    sides: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Align each block of texts and emit one row per document.

    The first row of a block stores the block's runs, whose document indices are offsets from that row's ``doc_no``.
    """
    vocab_size = max(len(tokenizer.spellings) for tokenizer in sides.value)
    if vocab_size > 2**ID_BITS:
        raise ValueError(f"A vocabulary may have at most {2**ID_BITS} entries.")
    id_strings = build_number_strings(vocab_size)
    for block in rebatch_by_bytes(batches, TEXT_BYTES_PER_SPILL):
        aligned = AlignedTokens.of(block["text"], sides.value)
        counts = (
            aligned.a.per_text,
            aligned.b.per_text,
            aligned.n_groups,
            aligned.n_links(),
        )
        columns = {
            **{name: block[name] for name in ("doc_id", "doc_no")},
            **{
                name: values.astype(np.int64)
                for name, values in zip(_COUNTS, counts, strict=True)
            },
            "groups": aligned.written(id_strings).cast(pa.string()),
            "runs": pa.array(
                [list(_build_sorted_runs(aligned))] + [None] * (len(block) - 1),
                pa.list_(_RUN),
            ),
        }
        yield pa.record_batch(columns)


def _merge_runs(merge: tuple[pa.Scalar, ...], runs: pa.Table) -> pa.Table:
    """Merge sorted runs and count documents per pair. Runs never share a document, so their counts can be summed."""
    cursors = (
        zip(memoryview(unpack_keys(pairs)), memoryview(unpack(n_records)), strict=True)
        for pairs, n_records in zip(runs["pairs"], runs["n_records"], strict=True)
    )
    by_pair = groupby(heapq.merge(*cursors), itemgetter(0))
    pair_counts = np.fromiter(
        ((pair, sum(map(itemgetter(1), entries))) for pair, entries in by_pair),
        (np.int64, 2),
    )
    key_columns = {
        name: pa.repeat(value, len(pair_counts))
        for name, value in zip(_MERGE, merge, strict=True)
    }
    return pa.table(
        key_columns | {"pair": pair_counts[:, 0], "n_documents": pair_counts[:, 1]}
    )


def _aggregate_pair_totals(partial_counts: DataFrame) -> DataFrame:
    """Sum the counts per pair and flag each A id's most frequent pairs.

    Window partitions are bounded: each A id has at most one row per B id.
    """
    return (
        partial_counts.groupBy("pair")
        .agg(expr("sum(n_documents) AS n_documents"))
        .selectExpr(
            "*",
            f"int(shiftright(pair, {ID_BITS})) AS id_a",
            f"int(pair % {2**ID_BITS}) AS id_b",
        )
        .selectExpr(
            "*", "n_documents = max(n_documents) OVER (PARTITION BY id_a) AS is_best"
        )
    )


def _compute_document_stats(runs: pa.Table, totals: pa.Table) -> pa.Table:
    """Compute partial ``n_best`` and ``count_sum`` values per document, processing one run at a time."""
    sorted_totals = totals.sort_by("pair")
    run_stats = []
    sorted_pairs = sorted_totals["pair"].to_numpy().astype(np.uint64)
    weights = {
        "n_best": sorted_totals["is_best"].to_numpy(),
        "count_sum": sorted_totals["n_documents"].to_numpy(),
    }
    for first_doc_no, pairs, n_records, texts, repeats in zip(
        *runs.select(["doc_no", *_PACKED]).columns, strict=True
    ):
        pair_indices = np.repeat(
            np.searchsorted(sorted_pairs, unpack_keys(pairs)), unpack(n_records)
        )
        doc_indices, n_links = (
            unpack(packed).astype(np.int64) for packed in (texts, repeats)
        )
        sums = {name: np.zeros(doc_indices.max() + 1, np.int64) for name in weights}
        for name, values in weights.items():
            np.add.at(sums[name], doc_indices, values[pair_indices] * n_links)
        run_stats.append(
            pa.table(
                {
                    "doc_no": first_doc_no.as_py() + np.arange(doc_indices.max() + 1),
                    **sums,
                }
            )
        )
    return pa.concat_tables(run_stats)


def align_tokenizers(
    docs: DataFrame,
    byte_level_path: str | Path,
    sentence_piece_path: str | Path,
    store_as: Callable[[Column], Column] | None = None,
) -> Alignment:
    """Encode each space-prefixed text with a byte-level tokenizer (A) and a SentencePiece model (B), and align them.

    Each document row has ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best``,
    ``count_sum`` and ``groups``, the aligned token ids formatted as ``a1,a2|b1;a3|b2,b3``. A pair's count is its
    document frequency. ``count_sum`` sums these counts over a document's links, and ``n_best`` is the number of links
    with the highest count for their A id, including ties. ``groups`` is four times the size of the text, so
    ``store_as`` can convert it to a smaller representation before it is materialized.

    Special token strings are treated as plain text. Texts that are null, empty, or not reproduced byte for byte by both
    tokenizers get zero counts and no groups. Texts are never split, so each must fit in one task's memory. Duplicate
    rows and rows with null or duplicate ids count as separate documents. Other columns are ignored, and empty input
    produces no rows.
    """
    sides = ByteLevelTokenizer(
        Path(byte_level_path).read_bytes()
    ), SentencePieceTokenizer(Path(sentence_piece_path).read_bytes())
    texts = docs.selectExpr(
        "doc_id",
        "monotonically_increasing_id() AS doc_no",
        "coalesce(' ' || nullif(try_validate_utf8(text), ''), '') AS text",
    )
    # The same task writes both doc_no and the runs, so they stay consistent if the task is retried.
    aligned = texts.mapInArrow(
        partial(_spill_runs, broadcast(docs.sparkSession, sides)),
        schema_with_doc_id(docs, _SPILL_COLUMNS),
    )
    to_spill = (
        aligned.withColumn("groups", store_as(col("groups"))) if store_as else aligned
    )
    spilled, n_blocks = materialize_with_count(to_spill, "runs IS NOT NULL")

    bucket_expr = (
        f"int(pmod(xxhash64(doc_no), {max(math.ceil(n_blocks / FAN_IN), 1)})) AS bundle"
    )
    runs = spilled.selectExpr("doc_no", bucket_expr, "inline(runs)")
    grouped_runs = runs.select(*_MERGE, "pairs", "n_records").groupBy(*_MERGE)
    partial_counts = materialize(
        grouped_runs.applyInArrow(
            _merge_runs, "radix int, bundle int, pair bigint, n_documents bigint"
        )
    )
    totals = materialize(_aggregate_pair_totals(partial_counts))
    totals_by_merge_group = partial_counts.drop("n_documents").join(
        totals.drop("id_a", "id_b"), "pair"
    )
    doc_stats = (
        runs.groupBy(*_MERGE)
        .cogroup(totals_by_merge_group.groupBy(*_MERGE))
        .applyInArrow(
            _compute_document_stats, "doc_no bigint, n_best bigint, count_sum bigint"
        )
        .groupBy("doc_no")
        .agg(expr("sum(n_best) AS n_best"), expr("sum(count_sum) AS count_sum"))
    )
    documents = spilled.join(doc_stats, "doc_no", "left").selectExpr(
        "doc_id",
        *_COUNTS,
        "coalesce(n_best, 0) AS n_best",
        "coalesce(count_sum, 0) AS count_sum",
        "groups",
    )
    return Alignment(documents, totals.select("id_a", "id_b", "n_documents", "is_best"))

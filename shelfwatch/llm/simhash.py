"""Near-duplicate detection with SimHash: group documents whose fingerprints are within a small Hamming distance.

Fingerprints are deduplicated before the search, so any number of exact copies counts as a single point.
:mod:`shelfwatch.llm.vantage` builds the exact edges between the distinct fingerprints.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, min_by, struct, to_json, xxhash64

from shelfwatch.llm.batches import slice_batches
from shelfwatch.llm.documents import (
    ROW_KEY,
    wrap_in_struct,
    row_key,
    schema_with_doc_id,
)
from shelfwatch.llm.vantage import build_fingerprint_edges
from shelfwatch.operators.components import connected_components
from shelfwatch.operators.skew import size_aware_join
from shelfwatch.sources.workspace import materialize, materialize_with_count

SHINGLE_WORDS, MAX_DISTANCE = 3, 3
HASH_SEED = 42
SHINGLES_PER_STEP = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the text's SimHash as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. Text shorter than a shingle forms a single shingle; text with no words gives 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(b" ".join, zip(*shifted_words)),
            repeat(HASH_SEED),
        ),
        "<u8",
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _add_fingerprints(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts = (
            batch["text"]
            .fill_null("")
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        fingerprints = pa.array(
            [fingerprint(text, shingle_words) for text in texts], pa.int64()
        )
        yield batch.drop_columns("text").append_column("fingerprint", fingerprints)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    keyed_df = docs.select("doc_id", *row_key("text"), "text")
    schema = schema_with_doc_id(
        docs, "id_hash bigint, content_hash bigint, fingerprint bigint"
    )
    return materialize(
        keyed_df.mapInArrow(partial(_add_fingerprints, shingle_words), schema)
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each document's id, ``ROW_KEY``, fingerprint and group representative ``first`` (null for singletons)."""
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "Shingles need at least one word, and the distance must be from 0 to 63 bits."
        )
    fingerprints_df = _compute_fingerprints(docs, shingle_words)
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", *ROW_KEY)
    distinct_df, n_distinct = materialize_with_count(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("n_rows")
        )
    )
    edges_df, n_edges = materialize_with_count(
        build_fingerprint_edges(distinct_df, n_distinct, max_distance)
    )
    components_df = connected_components(edges_df, n_edges).toDF(
        "fingerprint", "component"
    )
    members_df = materialize(
        distinct_df.join(components_df, "fingerprint", "left")
        .filter("n_rows > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    representatives_df = members_df.groupBy("component").agg(
        F.min("first").alias("first")
    )
    lookup_df = size_aware_join(
        members_df.drop("first"),
        representatives_df,
        ["component"],
        row_id="fingerprint",
    ).drop("component")
    return size_aware_join(
        fingerprints_df, lookup_df, ["fingerprint"], "left", "id_hash"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document with its ``doc_id``, :func:`fingerprint` and group's ``component_id``.

    Fingerprints are linked if they differ in at most ``max_distance`` bits, and each group is a connected component.
    Its id is its smallest ``doc_id``, or null if all its ids are null. Null texts and texts with no words have
    fingerprint 0 and are linked like any others. Texts are never truncated. Duplicate input rows each produce an
    output row, other columns are ignored, and empty input produces no rows.
    """
    groups_df = _assign_groups(docs, shingle_words, max_distance)
    return groups_df.selectExpr(
        "doc_id", "fingerprint", "coalesce(first.doc_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row from each group of :func:`near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the row.
    """
    is_first = expr(
        "id_hash = first.id_hash AND content_hash = first.content_hash"
    ).alias("is_first")
    duplicates_df = _assign_groups(docs, shingle_words, max_distance).filter(
        "first IS NOT NULL"
    )
    key_counts_df = duplicates_df.groupBy(*ROW_KEY, is_first).count()
    drop_keys_df, n_tied_keys = materialize_with_count(
        key_counts_df.filter("NOT is_first OR count > 1"), "is_first"
    )
    keyed_df = wrap_in_struct(docs, *row_key("text"))
    deduplicated_df = size_aware_join(
        keyed_df, drop_keys_df.select(*ROW_KEY), ROW_KEY, "anti"
    )
    if n_tied_keys:
        tied_df = size_aware_join(
            keyed_df, drop_keys_df.filter("is_first").select(*ROW_KEY), ROW_KEY, "semi"
        )
        representatives_df = tied_df.groupBy(*ROW_KEY).agg(
            min_by("doc", xxhash64(to_json("doc"))).alias("doc")
        )
        deduplicated_df = deduplicated_df.unionByName(representatives_df)
    return deduplicated_df.select("doc.*")

"""Topic clustering for unlabelled corpora, using per-language spherical k-means on hashed word features.

Clustering across languages would only separate the languages, so each one is clustered independently. Topics are
numbered by size: topic 0 is the largest in every language. Centroids are initialised from a bounded sample and then
refined over all documents. Vectors and their sums are integers, so the result doesn't depend on partitioning.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from shelfwatch.functions import ColumnOrName
from shelfwatch.llm.batches import split_by_size, text_bytes
from shelfwatch.llm.bloom import mix64
from shelfwatch.operators.skew import top_n_per_group
from shelfwatch.sources.tables import collect_settings

N_TOPICS, DIMENSIONS = 8, 256
# Words below the minimum length are mostly stop words and are dropped. Long words are truncated to a stem.
SHORTEST_WORD_BYTES, STEM_BYTES = 4, 8
SEED_DOCUMENTS = 1_000
SEED_ATTEMPTS = 4
SEED_STEPS = 10
PASSES = 2
TEXT_BYTES_PER_STEP = 2**20

# Centroid matrices keyed by language hash.
Centroids = dict[int, np.ndarray]

_LETTERS = np.array(
    [
        byte if byte > 127 else byte | 32 if chr(byte).isalpha() else 0
        for byte in range(256)
    ],
    np.uint8,
)


def _hash_stem_counts(texts: pa.Array) -> np.ndarray:
    """Return a vector of stem counts for each text, using signed feature hashing."""
    data, offsets = text_bytes(
        pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
        )
    )
    letters = np.append(_LETTERS[data], np.zeros(STEM_BYTES, np.uint8))
    starts, ends = np.flatnonzero(np.diff(letters > 0, prepend=False)).reshape(-1, 2).T
    starts, lengths = (
        values[ends - starts >= SHORTEST_WORD_BYTES]
        for values in (starts, ends - starts)
    )
    excess_bits = (8 * np.maximum(STEM_BYTES - lengths, 0)).astype(np.uint64)
    stems = (
        np.lib.stride_tricks.sliding_window_view(letters, STEM_BYTES)[starts]
        .view("<u8")
        .ravel()
        << excess_bits
    )
    row_offsets = np.repeat(
        np.arange(len(texts)) * 2 * DIMENSIONS,
        np.diff(np.searchsorted(starts, offsets)),
    )
    buckets = row_offsets + (mix64(stems) % (2 * DIMENSIONS)).astype(np.int64)
    return np.diff(
        np.bincount(buckets, minlength=len(texts) * 2 * DIMENSIONS).reshape(
            -1, DIMENSIONS, 2
        )
    )[..., 0]


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _vectorise(texts: pa.Array) -> pa.Array:
    filled_texts, vectors = texts.fill_null(""), []
    for chunk in split_by_size(
        pc.binary_length(filled_texts).to_numpy(), TEXT_BYTES_PER_STEP
    ):
        counts = _hash_stem_counts(filled_texts[chunk])
        vectors += map(
            bytes,
            np.rint(
                127 * _l2_normalise(np.sign(counts) * np.sqrt(np.abs(counts)))
            ).astype(np.int8),
        )
    return pa.array(vectors, pa.binary())


def vectorise_text(text: ColumnOrName) -> Column:
    """Encode the full text as ``DIMENSIONS`` int8 values, all zero if it is null or has only short words."""
    return arrow_udf(_vectorise, "binary")(text)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return text_bytes(vectors)[0].view(np.int8).reshape(-1, DIMENSIONS).astype(float)


def _nearest_centroid(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ np.rint(2**20 * _l2_normalise(centres)).T).argmax(axis=1)


def _sum_by_cluster(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Sum the points nearest to each centroid, appending the point count as the last column."""
    membership = np.arange(len(centres))[:, None] == _nearest_centroid(points, centres)
    return np.column_stack([membership @ points, membership.sum(axis=1)])


def _init_centroids(n_topics: int, points: np.ndarray) -> np.ndarray:
    """Run k-means on a sample several times with k-means++ initialisation and return the best centroids."""
    rng = np.random.default_rng(0)
    unit_vectors = _l2_normalise(points)
    candidates = []
    for _ in range(SEED_ATTEMPTS):
        centres = np.zeros((1, DIMENSIONS))
        for _ in range(n_topics):
            distances = (
                1 - (unit_vectors @ _l2_normalise(centres).T).max(axis=1)
            ) ** 2 + 1e-12
            centres = np.vstack(
                [
                    centres,
                    points[rng.choice(len(points), p=distances / distances.sum())],
                ]
            )
        centres = centres[1:]
        for _ in range(SEED_STEPS):
            centres = _sum_by_cluster(points, centres)[:, :-1]
        candidates.append(centres)
    return max(candidates, key=lambda sums: np.linalg.norm(sums, axis=1).sum())


def _group_by_language(
    langs: pa.Array, vectors: pa.Array
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    hashes = langs.to_numpy()
    points = _to_matrix(vectors)
    return (
        (lang, hashes == lang, points[hashes == lang])
        for lang in np.unique(hashes).tolist()
    )


def _partial_sums(
    centres: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, _, points in _group_by_language(*batch.columns):
            sums = _sum_by_cluster(points, centres.value[lang]).ravel().astype(np.int64)
            yield pa.record_batch(
                {
                    "lang": np.full(len(sums), lang),
                    "at": np.arange(len(sums)),
                    "total": sums,
                }
            )


def fit_topics(
    df: DataFrame, lang: ColumnOrName, vector: ColumnOrName, n_topics: int = N_TOPICS
) -> Centroids:
    """Fit ``n_topics`` centroids per language on materialized :func:`vectorise_text` output. Null is its own language."""

    def init_language_centroids(sample: pa.Table) -> pa.Table:
        centres = _init_centroids(
            n_topics, _to_matrix(sample.sort_by("place")["vector"].combine_chunks())
        )
        return pa.table({"lang": sample["lang"][:1], "centres": [centres.tobytes()]})

    points = df.select(xxhash64(lang), vector).toDF("lang", "vector")
    sample = top_n_per_group(points, ["lang"], [xxhash64("vector")], SEED_DOCUMENTS)
    initial_centres = collect_settings(
        sample.groupBy("lang").applyInArrow(
            init_language_centroids, "lang bigint, centres binary"
        ),
        "languages",
    )
    centres = {
        lang: np.frombuffer(packed).reshape(n_topics, -1)
        for lang, packed in initial_centres
    }
    for _ in range(PASSES):
        sum_partition = partial(
            _partial_sums, df.sparkSession.sparkContext.broadcast(centres)
        )
        sums = (
            points.mapInArrow(sum_partition, "lang bigint, at bigint, total bigint")
            .groupBy("lang", "at")
            .sum("total")
        )
        sorted_sums = sums.toArrow().sort_by(
            [("lang", "ascending"), ("at", "ascending")]
        )
        langs, _, totals = (column.to_numpy() for column in sorted_sums.columns)
        by_lang = zip(
            np.unique(langs).tolist(),
            totals.reshape(-1, n_topics, DIMENSIONS + 1),
            strict=True,
        )
        centres = {
            lang: lang_sums[np.argsort(-lang_sums[:, -1], kind="stable"), :-1].astype(
                float
            )
            for lang, lang_sums in by_lang
        }
    return centres


def assign_topic(
    centres: Broadcast, lang: ColumnOrName, vector: ColumnOrName
) -> Column:
    """Return the nearest centroid's index (the lowest on ties), or null if the language wasn't fitted."""

    def assign(langs: pa.Array, vectors: pa.Array) -> pa.Array:
        topics = np.full(len(langs), -1, np.int32)
        for lang_hash, row_mask, points in _group_by_language(langs, vectors):
            if lang_hash in centres.value:
                topics[row_mask] = _nearest_centroid(points, centres.value[lang_hash])
        return pa.array(topics, mask=topics < 0)

    return arrow_udf(assign, "int")(xxhash64(lang), vector)

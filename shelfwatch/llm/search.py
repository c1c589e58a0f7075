"""Exact top-k search by distributed histogram selection.

Queries are broadcast in bounded blocks, so the candidates are never shuffled. In each pass, every task
scores its candidates and builds a 256-bin histogram per query. Spark merges the histograms, and the bin
containing a query's k-th score becomes the range for its next pass. Once few enough scores remain above a
query's threshold, or the threshold equals the k-th score, a final scan selects and ranks those scores.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    expr,
    floor,
    forall,
    lit,
    pmod,
    size,
    transform,
    when,
    xxhash64,
)

from shelfwatch.functions import ColumnOrName
from shelfwatch.llm.batches import broadcast
from shelfwatch.operators.skew import top_n_per_group
from shelfwatch.sources.workspace import materialize_with_count, new_scratch_path

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"
BIN_BITS = 8
N_BINS = 2**BIN_BITS
# Size limits for one broadcast block, and the dimensions of one score matrix tile.
MAX_BLOCK_QUERIES = 16_384
MAX_BLOCK_COMPONENTS = 4_000_000
TILE_QUERIES, TILE_CANDIDATES = 256, 2_048
# Stop refining once at most this many times k scores meet the threshold.
FINALISTS_PER_RESULT = 2

_LONG = np.iinfo(np.int64)


class Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray


class ScoreRanges(NamedTuple):
    """Lower bounds on the k-th score for selected ``rows`` of a query block, with a bin width of ``2**shift``."""

    rows: np.ndarray
    floors: np.ndarray
    shift: int


def quantise_vector(vector: ColumnOrName, scale: int) -> Column:
    """Scale and floor each component. Return null if the vector is null or has a null or non-finite component."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def _to_vectors(rows: pa.RecordBatch, n_dims: int) -> Vectors:
    matrix = np.zeros((len(rows), n_dims), np.int64)
    matrix[np.arange(n_dims) < rows["vector"].value_lengths().to_numpy()[:, None]] = (
        rows["vector"].flatten().to_numpy()
    )
    return Vectors(rows["vec_id"].to_numpy(), matrix)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, clamped to the bigint range. Use doubles where every partial sum is exact."""
    left_float = left.astype(float)
    right_float = right.astype(float)
    left_norms = np.linalg.norm(left_float, axis=1)
    right_norms = np.linalg.norm(right_float, axis=1)
    products = left_float @ right_float.T
    if left_norms.max() * right_norms.max() < 2**52:
        return products.astype(np.int64)
    needs_bigint = np.outer(left_norms, right_norms) >= 2**52
    scores = np.where(needs_bigint, 0, products).astype(np.int64)
    for row in np.flatnonzero(needs_bigint.any(axis=1)):
        exact_scores = right[needs_bigint[row]].astype(object) @ left[row].astype(
            object
        )
        scores[row, needs_bigint[row]] = exact_scores.clip(_LONG.min, _LONG.max)
    return scores


def _score_tiles(
    batches: Iterator[pa.RecordBatch], queries: Vectors, ranges: ScoreRanges
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tile's slice of ``ranges``, sorted candidate ids, scores, and mask of scores meeting the threshold."""
    for batch in batches:
        for candidate_start in range(0, len(batch), TILE_CANDIDATES):
            candidates = _to_vectors(
                batch.slice(candidate_start, TILE_CANDIDATES).sort_by("vec_id"),
                queries.matrix.shape[1],
            )
            for query_start in range(0, len(ranges.rows), TILE_QUERIES):
                tile = slice(query_start, query_start + TILE_QUERIES)
                scores = _inner_products(
                    queries.matrix[ranges.rows[tile]], candidates.matrix
                )
                is_not_self = queries.ids[ranges.rows[tile], None] != candidates.ids
                yield tile, candidates.ids, scores, is_not_self & (
                    scores >= ranges.floors[tile, None]
                )


def _compute_histograms(
    queries: Broadcast, ranges: ScoreRanges, k: int, batches: Iterator[pa.RecordBatch]
):
    """Yield a partition's score counts per query and bin. An overflow bin holds all scores above the range."""
    counts = np.zeros((len(ranges.rows), N_BINS + 1), np.int64)
    for tile, _, scores, meets_threshold in _score_tiles(
        batches, queries.value, ranges
    ):
        offsets = (scores - ranges.floors[tile, None]).view(np.uint64)
        bins = np.minimum(offsets >> np.uint64(ranges.shift), N_BINS).astype(np.int64)
        flat_indices = (bins + np.arange(len(scores))[:, None] * (N_BINS + 1))[
            meets_threshold
        ]
        counts[tile] += np.bincount(flat_indices, minlength=counts[tile].size).reshape(
            -1, N_BINS + 1
        )
    # Bins below this partition's k-th score can't contain the global k-th score.
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, bins = np.nonzero((counts > 0) & (counts_above < k))
    yield pa.record_batch(
        {"row": ranges.rows[rows], "bin": bins, "n": counts[rows, bins]}
    )


def _select_top_candidates(
    queries: Broadcast, ranges: ScoreRanges, k: int, batches: Iterator[pa.RecordBatch]
):
    """Yield scores that meet their threshold. Among ties at the threshold, only a tile's first k ids can qualify."""
    for tile, candidate_ids, scores, meets_threshold in _score_tiles(
        batches, queries.value, ranges
    ):
        is_tied = meets_threshold & (scores == ranges.floors[tile, None])
        rows, columns = np.nonzero(
            meets_threshold & ~(is_tied & (is_tied.cumsum(axis=1) > k))
        )
        query_ids = queries.value.ids[ranges.rows[tile]][rows]
        yield pa.record_batch(
            {
                "query_id": query_ids,
                "vec_id": candidate_ids[columns],
                "score": scores[rows, columns],
            }
        )


def _find_score_thresholds(
    candidates: DataFrame, queries: Broadcast, n_queries: int, score_bits: int, k: int
) -> np.ndarray:
    thresholds = np.full(n_queries, -(2**score_bits), np.int64)
    pending_rows = np.arange(n_queries)
    shift = score_bits + 1
    bin_desc_window = Window.partitionBy("row").orderBy(desc("bin"))
    while len(pending_rows) and shift:
        shift = max(shift - BIN_BITS, 0)
        histogram_fn = partial(
            _compute_histograms,
            queries,
            ScoreRanges(pending_rows, thresholds[pending_rows], shift),
            k,
        )
        grouped = candidates.mapInArrow(
            histogram_fn, "row bigint, bin bigint, n bigint"
        ).groupBy("row", "bin")
        cumulative_df = grouped.agg(F.sum("n").alias("n")).withColumn(
            "reached", F.sum("n").over(bin_desc_window)
        )
        kth_bins = cumulative_df.filter(
            f"reached >= {k} AND reached - n < {k}"
        ).toArrow()
        rows = kth_bins["row"].to_numpy()
        thresholds[rows] = (
            (thresholds[rows] >> shift) + kth_bins["bin"].to_numpy()
        ) << shift
        pending_rows = rows[kth_bins["reached"].to_numpy() > FINALISTS_PER_RESULT * k]
    return thresholds


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # The stack() generator blocks predicate pushdown, which would make Spark compute each vector twice.
    typed_df = vectors.selectExpr(
        "stack(1, bigint(vec_id), CAST(vector AS array<bigint>)) AS (vec_id, vector)"
    )
    return typed_df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def top_k_search(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``, such as the output of :func:`quantise_vector`; other
    columns are ignored. Candidates with the query's own id are excluded, and ties are broken by the smaller id.
    A query with fewer than ``k`` candidates returns all of them, so empty input produces no rows.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and scores are clamped
    to the bigint range. Queries are deduplicated by id, keeping the smallest vector, whereas duplicate
    candidates are ranked separately. Each block's results are written to shared storage.
    Vectors are never truncated, but a task needs about 32 KB of memory per component of the longest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = candidates.sparkSession
    candidates = _filter_valid_vectors(candidates)
    queries, n_queries = materialize_with_count(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    if not n_queries:
        return spark.createDataFrame([], RESULT_SCHEMA)
    squared_norm = expr("aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)")
    n_dims, max_squared_norm = (
        candidates.union(queries)
        .agg(F.max(size("vector")), F.max(squared_norm))
        .first()
    )
    score_bits = min(int(max_squared_norm * (1 + 1e-9)).bit_length(), 63)

    n_blocks = math.ceil(
        max(n_queries / MAX_BLOCK_QUERIES, n_queries * n_dims / MAX_BLOCK_COMPONENTS)
    )
    scratch_path = new_scratch_path(spark, "neighbours")
    for block_index in range(n_blocks):
        block = queries.filter(
            pmod(xxhash64("vec_id"), lit(n_blocks)) == block_index
        ).toArrow()
        if not len(block):
            continue
        broadcast_queries = broadcast(
            spark, _to_vectors(pa.concat_batches(block.to_batches()), n_dims)
        )
        ranges = ScoreRanges(
            np.arange(len(block)),
            _find_score_thresholds(
                candidates, broadcast_queries, len(block), score_bits, k
            ),
            0,
        )
        shortlist_df = candidates.mapInArrow(
            partial(_select_top_candidates, broadcast_queries, ranges, k),
            "query_id bigint, vec_id bigint, score bigint",
        )
        top_k_df = top_n_per_group(
            shortlist_df, ["query_id"], [desc("score"), "vec_id"], k
        )
        top_k_df.selectExpr("query_id", "place AS rank", "vec_id", "score").write.mode(
            "append"
        ).parquet(scratch_path)
        broadcast_queries.unpersist()
    return spark.read.schema(RESULT_SCHEMA).parquet(scratch_path)

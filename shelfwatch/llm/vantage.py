"""Link all 64-bit fingerprints within a given Hamming distance of each other, using vantage-point trees.

Each node splits fingerprints by their distance to its vantage point. By the triangle inequality, that distance
differs by at most the radius for two matching fingerprints, so the two branches overlap by the radius and no
cross-branch pairs need to be compared. The top levels of the tree partition the fingerprints into overlapping
shards, and each task builds the remaining levels over its own shard.

Distances between fingerprints concentrate around their mean, so a wide overlap would replicate much of every node.
The bits are therefore divided among several trees: two fingerprints within 3 bits are within 1 bit on one of two
halves. Each tree measures its own bits with that smaller radius, and leaves compare all 64 bits.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from shelfwatch.llm.batches import broadcast
from shelfwatch.operators.components import compute_component_labels

MIN_SHARD_POINTS, SHARD_POINTS = 1_024, 250_000
# The partition trees are fitted on a bounded sample, which affects shard balance but never the result.
SAMPLE_PER_SHARD, MAX_SAMPLE = 64, 1_000_000
LEAF_POINTS = 160
VANTAGE_TRIALS = 6
# Accept a split only if it leaves at most this fraction of the pairwise comparisons.
MAX_WORK_LEFT = 0.9
MAX_PENDING_PAIRS = 500_000
_BATCHES_PER_DESCENT = 50

ALL_BITS = 2**64 - 1


class HammingMetric(NamedTuple):
    """The bit mask that a tree compares on, and the maximum Hamming distance for a match on those bits."""

    mask: int
    radius: int


class VantageSplit(NamedTuple):
    metric: HammingMetric
    vantage: int
    edge: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split points into overlapping near and far branches. Any two points within the radius share a branch."""
        distance = np.bitwise_count(
            (points ^ np.uint64(self.vantage)) & np.uint64(self.metric.mask)
        )
        return (
            points[distance < self.edge + self.metric.radius],
            points[distance >= self.edge],
        )


class Node(NamedTuple):
    """An internal tree node. An integer child is a shard id."""

    split: VantageSplit
    near: "Node | int"
    far: "Node | int"


def build_tree_metrics(max_distance: int) -> list[HammingMetric]:
    """Build disjoint bit masks such that fingerprints within ``max_distance`` are within one bit on at least one."""
    n_trees = max_distance // 2 + 1
    masks = (
        sum(1 << bit for bit in range(tree, 64, n_trees)) for tree in range(n_trees)
    )
    return [HammingMetric(mask, max_distance // n_trees) for mask in masks]


def _find_best_split(
    points: np.ndarray, metric: HammingMetric, rng: np.random.Generator
) -> VantageSplit | None:
    """Return the cheapest split among a few candidate vantage points, or None if none saves enough comparisons.

    Candidates are a mix of sampled points and random values, as the latter separate tight clusters better.
    """
    candidates = rng.integers(0, ALL_BITS, VANTAGE_TRIALS, np.uint64)
    candidates[::2] = rng.choice(points, len(candidates[::2]))
    distances = np.bitwise_count(
        (points ^ candidates[:, None]) & np.uint64(metric.mask)
    )
    n_closer = np.cumsum(
        [np.bincount(row + 1, minlength=66 + metric.radius) for row in distances],
        axis=1,
    )
    cost = n_closer[:, metric.radius :] ** 2.0 + (len(points) - n_closer[:, :66]) ** 2.0
    best_index, threshold = np.unravel_index(cost.argmin(), cost.shape)
    return (
        VantageSplit(metric, int(candidates[best_index]), int(threshold))
        if cost.min() <= MAX_WORK_LEFT * len(points) ** 2
        else None
    )


def _choose_split(
    points: np.ndarray,
    metric: HammingMetric,
    max_distance: int,
    rng: np.random.Generator,
) -> VantageSplit | None:
    """Split on the tree's own bits, falling back to all bits and the full radius if they don't separate the points."""
    return _find_best_split(points, metric, rng) or _find_best_split(
        points, HammingMetric(ALL_BITS, max_distance), rng
    )


def _fit_partition_trees(
    sample: np.ndarray, points_per_shard: int, max_distance: int
) -> list[Node | int]:
    rng, n_shards = np.random.default_rng(0), 0

    def build_subtree(points: np.ndarray, metric: HammingMetric) -> Node | int:
        nonlocal n_shards
        if len(points) > points_per_shard and (
            split := _choose_split(points, metric, max_distance, rng)
        ):
            return Node(
                split,
                *(build_subtree(branch, metric) for branch in split.branches(points)),
            )
        n_shards += 1
        return n_shards

    return [
        build_subtree(sample, metric) for metric in build_tree_metrics(max_distance)
    ]


def _traverse_tree(
    node: Node | int, points: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    if isinstance(node, int):
        yield node, points
    elif len(points):
        near, far = node.split.branches(points)
        yield from _traverse_tree(node.near, near)
        yield from _traverse_tree(node.far, far)


def _route_to_shards(
    tops: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(filter(len, batches), _BATCHES_PER_DESCENT):
        points = np.concatenate(
            [batch["fingerprint"].to_numpy() for batch in batch_group]
        ).view(np.uint64)
        for tree_index, root in enumerate(tops.value):
            shard_ids, shard_points = zip(*_traverse_tree(root, points), strict=True)
            shard = np.repeat(shard_ids, list(map(len, shard_points)))
            fingerprint = np.concatenate(shard_points).view(np.int64)
            yield pa.record_batch(
                {
                    "tree": np.full(len(shard), tree_index),
                    "shard": shard,
                    "fingerprint": fingerprint,
                }
            )


def find_close_pairs(
    points: np.ndarray, metric: HammingMetric, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield pairs within ``max_distance``, including all that are also within the metric's radius. Pairs may repeat."""
    rng, stack = np.random.default_rng(0), [points]
    while stack:
        points = stack.pop()
        if len(points) > LEAF_POINTS and (
            split := _choose_split(points, metric, max_distance, rng)
        ):
            stack += split.branches(points)
            continue
        for start in range(0, len(points), LEAF_POINTS):
            remaining = points[start:]
            left, right = np.nonzero(
                np.bitwise_count(remaining[:LEAF_POINTS, None] ^ remaining)
                <= max_distance
            )
            yield np.column_stack([remaining[left], remaining[right]])[left < right]


def _build_spanning_forest(pairs: list[np.ndarray]) -> np.ndarray:
    """Return an edge from each fingerprint to the smallest one in its connected component, omitting self-loops."""
    nodes, endpoints = np.unique(np.concatenate(pairs), return_inverse=True)
    roots = nodes[compute_component_labels(*endpoints.reshape(-1, 2).T, len(nodes))]
    return np.column_stack([nodes, roots])[nodes != roots]


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, n_distinct: int, max_distance: int
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the graph of all close ``fingerprint`` pairs.

    Each task returns a spanning forest of its pairs, so a dense cluster yields no more edges than it has members.
    """
    spark = distinct_fingerprints.sparkSession
    metrics = build_tree_metrics(max_distance)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_shards = math.ceil(
        max(
            n_distinct / SHARD_POINTS,
            min(n_distinct / MIN_SHARD_POINTS, shuffle_partitions),
            1,
        )
    )
    sample = np.zeros(0, np.uint64)
    if n_shards > 1:
        stride = math.ceil(n_distinct / min(n_shards * SAMPLE_PER_SHARD, MAX_SAMPLE))
        sample_df = distinct_fingerprints.filter(
            pmod(xxhash64("fingerprint"), lit(stride)) == 0
        ).select("fingerprint")
        sample = np.sort(sample_df.toArrow()["fingerprint"].to_numpy().view(np.uint64))
    partition_trees = broadcast(
        spark,
        _fit_partition_trees(sample, math.ceil(len(sample) / n_shards), max_distance),
    )

    def build_shard_edges(shard: pa.Table) -> pa.Table:
        points = np.sort(shard["fingerprint"].to_numpy().view(np.uint64))
        pending, n_pending = [], 0
        for pairs in find_close_pairs(
            points, metrics[shard["tree"][0].as_py()], max_distance
        ):
            pending.append(pairs)
            if (n_pending := n_pending + len(pairs)) > MAX_PENDING_PAIRS:
                pending = [_build_spanning_forest(pending)]
                n_pending = 0
        return pa.table(
            list(_build_spanning_forest(pending).view(np.int64).T), names=["a", "b"]
        )

    routed = distinct_fingerprints.select("fingerprint").mapInArrow(
        partial(_route_to_shards, partition_trees),
        "tree bigint, shard bigint, fingerprint bigint",
    )
    shards = routed.repartition(n_shards * len(metrics), "shard").groupBy("shard")
    return shards.applyInArrow(build_shard_edges, "a bigint, b bigint").distinct()

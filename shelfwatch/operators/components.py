"""Compute the connected components of a graph from its edge list.

Each iteration partitions the edges into blocks of bounded size, and each task runs union-find on its own block.
A node that appears in several blocks links their local roots, and those links form the next, smaller graph.
A node emits at most one row per block, so even a hub with a third of all edges never overloads a task.
The result of each iteration is materialized to shared storage.
"""

import math
import sys
from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfwatch.sources.workspace import materialize_with_count

# Larger blocks need fewer iterations, so smaller partitions are used only to keep all cores busy.
MIN_EDGES_PER_TASK = 20_000
EDGES_PER_TASK = 250_000
_ARROW_BATCHES_PER_BLOCK = 100


def compute_component_labels(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node, indexed from 0, with the smallest node index in its component."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parent


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in batched(batches, _ARROW_BATCHES_PER_BLOCK):
        endpoints = pa.chunked_array(
            [batch[column] for column in ("a", "b") for batch in block]
        )
        nodes = pc.unique(endpoints).sort()
        src, dst = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes.take(compute_component_labels(src, dst, len(nodes))),
            }
        )


def connected_components(edges: DataFrame, n_edges: int) -> DataFrame:
    """Label every ``node`` of the ``n_edges`` edges ``(a, b)`` with a ``component`` id, which is one of its members."""
    # Pickle this module by value so that executors don't need this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    node_type = edges.schema["a"].dataType.simpleString()
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    parent_mappings = []
    for iteration in count():
        # Hash whole edges first to spread out hubs, then colocate edges by min-hash endpoint to contract chains.
        partition_key = (
            f"least(xxhash64(a, {iteration}), xxhash64(b, {iteration}))"
            if iteration
            else "xxhash64(a, b)"
        )
        n_partitions = max(
            math.ceil(n_edges / EDGES_PER_TASK),
            min(n_edges // MIN_EDGES_PER_TASK, parallelism),
            1,
        )
        local_roots = edges.repartition(n_partitions, expr(partition_key)).mapInArrow(
            _find_local_roots, f"node {node_type}, root {node_type}"
        )
        roots_by_node = local_roots.groupBy("node").agg(
            expr("sort_array(collect_set(root)) AS roots")
        )
        parents, n_edges = materialize_with_count(
            roots_by_node.selectExpr(
                "node", "roots[0] AS parent", "explode(roots) AS root"
            ),
            "root <> parent",
        )
        parent_mappings.append(parents.filter("root = parent").select("node", "parent"))
        if not n_edges:
            break
        edges = (
            parents.filter("root <> parent")
            .selectExpr("root AS a", "parent AS b")
            .distinct()
        )

    labels = parent_mappings.pop().toDF("node", "component")
    for parents in reversed(parent_mappings):
        labels = parents.join(
            labels.toDF("parent", "component"), "parent", "left"
        ).selectExpr("node", "coalesce(component, parent) AS component")
    return labels

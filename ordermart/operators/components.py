"""Connected components by iterative graph contraction.

Each task finds the components within its own partition of the edges. When a node appears in
several partitions, its local labels are linked by new edges, which form a much smaller graph for
the next level. Edges are hash-partitioned on both endpoints, so even a node with a third of all
edges causes no skew. Each component is labelled with a pseudo-random member, which shrinks
long chains by a constant factor per level (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import skew_join
from ordermart.sources.scratch import materialize_to_parquet

# Each task holds about this many edges in memory, which takes tens of megabytes.
EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by one representative node.

    ``edges`` has two non-null columns, both string or both integer. A self-loop only declares
    the node.
    """
    levels = []
    remaining_edges = materialize_to_parquet(edges.toDF("a", "b").distinct())
    while True:
        num_partitions = 1 + remaining_edges.count() // edges_per_task
        local_labels = _label_local_components(
            remaining_edges.repartition(num_partitions, "a", "b"), seed=len(levels)
        )
        if num_partitions == 1:
            break
        # A node has at most one label per partition, so the collected set is bounded.
        labelled = materialize_to_parquet(
            local_labels.groupBy("node")
            .agg(F.collect_set("component").alias("labels"))
            .withColumn("component", _min_hash_node("labels", seed=len(levels)))
        )
        levels.append(labelled.select("node", "component"))
        label_edges = labelled.select(
            F.explode("labels").alias("a"), F.col("component").alias("b")
        )
        remaining_edges = materialize_to_parquet(label_edges.where("a <> b").distinct())

    components = materialize_to_parquet(local_labels)
    for level in reversed(levels):
        parent_labels = components.toDF("component", "merged_into")
        components = materialize_to_parquet(
            skew_join(level, parent_labels, "component").select(
                "node", F.coalesce("merged_into", "component").alias("component")
            )
        )
    return components


def label_components(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given zero-based edges ``left``-``right``."""
    root = np.arange(node_count)
    # Union-find: link each edge's larger root to the smaller and compress paths until convergence.
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
        left, right = root[left], root[right]
    return root


def _min_hash_node(nodes_column: str, seed: int) -> Column:
    hashed_nodes = f"transform({nodes_column}, node -> struct(xxhash64(node, {seed}), node AS node))"
    return F.expr(f"array_min({hashed_nodes}).node")


def _label_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node it is connected to within its partition."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        partition = pa.Table.from_batches(batches)
        endpoints = pa.concat_arrays(
            partition["a"].chunks + partition["b"].chunks
        ).dictionary_encode()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[endpoints.indices] = np.concatenate(
            [partition["hash_a"], partition["hash_b"]]
        )
        hash_order = np.argsort(hashes)
        nodes = endpoints.dictionary.take(hash_order)
        left, right = np.argsort(hash_order)[endpoints.indices].reshape(2, -1)
        roots = label_components(len(nodes), left, right)
        yield pa.record_batch({"node": nodes, "component": nodes.take(roots)})

    hashed = edges.withColumns(
        {f"hash_{endpoint}": F.xxhash64(endpoint, F.lit(seed)) for endpoint in "ab"}
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return hashed.mapInArrow(
        label_partition, f"node {node_type}, component {node_type}"
    )

"""Connected components of a graph given as a DataFrame of edges.

The graph is contracted iteratively: every node merges into its minimum-hash neighbour, which removes a
constant fraction of the nodes regardless of the graph's diameter (Boegeholz, Brand and Todor,
"In-database connected component analysis", 2020). Once the remaining edges fit in a single task, that
task labels them in memory, which avoids a long tail of tiny jobs.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.operators.joins import lookup_join
from stormledger.sources.scratch import materialize, materialize_and_count

# 16 MB per task, at two 8-byte ids per edge.
EDGES_PER_TASK = 1_000_000

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint in the bigint edge columns ``a`` and ``b``.

    A component id is one of its node ids, so an isolated node can use its own id as its component.
    """
    edges = materialize(edges.select("a", "b"), "edges")
    node_mappings = []
    while True:
        node_mapping = materialize(
            _find_min_hash_neighbours(edges, seed=len(node_mappings)), "merges"
        )
        node_mappings.append(node_mapping)
        edges, edge_count = materialize_and_count(
            _contract_edges(edges, node_mapping), "edges"
        )
        if edge_count <= edges_per_task:
            break

    labels = edges.repartition(1).mapInArrow(
        _label_components_in_memory, "node bigint, component bigint"
    )
    for node_mapping in reversed(node_mappings):
        final_labels = labels.select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        labels = lookup_join(node_mapping, final_labels, ["component"]).select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    min_endpoint = F.when(
        F.xxhash64("a", F.lit(seed)) < F.xxhash64("b", F.lit(seed)), F.col("a")
    ).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("component")
    )
    return candidates.groupBy("node").agg(
        F.min_by("component", F.xxhash64("component", F.lit(seed))).alias("component")
    )


def _contract_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    """Relabel the endpoints using ``node_mapping``, then drop self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        edges = edges.join(node_mapping.toDF(endpoint, f"merged_{endpoint}"), endpoint)
    return (
        edges.filter(F.col("merged_a") != F.col("merged_b"))
        .select(
            F.least("merged_a", "merged_b").alias("a"),
            F.greatest("merged_a", "merged_b").alias("b"),
        )
        .distinct()
    )


def _label_components_in_memory(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label the components of an in-memory graph using vectorized union-find with path compression."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, node_indices = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    a, b = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})

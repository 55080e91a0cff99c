"""Build near-duplicate clusters from verified similarity edges."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.support.batches import as_numpy, map_groups
from nightledger.operators.graphs.components import connected_components
from nightledger.operators.lookups import lookup
from nightledger.storage.scratch import materialize

EDGES_PER_CHUNK = 500_000


def label_components(
    edges: DataFrame, links_per_lot: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` in the materialized ``edges (node, other)`` with its ``component``.

    The label is one of the component's nodes. Bounded chunks of edges are first contracted within
    tasks, like a combiner. Distributed contraction then merges components that span chunks.
    """
    n_chunks = edges.count() // links_per_lot + 1
    chunked = edges.select(
        "node", "other", F.pmod(F.xxhash64("node"), n_chunks).alias("lot")
    )
    local_roots = map_groups(chunked, ["lot"], _contract_edges, "node long, root long")
    roots = local_roots.groupBy("node").agg(F.collect_set("root").alias("roots"))
    roots = materialize(roots.withColumn("component", F.array_min("roots")), "roots")
    cross_chunk_edges = roots.selectExpr("explode(roots) AS node", "component AS other")
    cross_chunk_edges = cross_chunk_edges.filter("node != other")
    if cross_chunk_edges.isEmpty():
        return roots.drop("roots")
    merged = connected_components(cross_chunk_edges.distinct()).toDF(
        "component", "merged"
    )
    return lookup(roots, merged, "component").select(
        "node", F.coalesce("merged", "component").alias("component")
    )


def min_connected_nodes(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given edges ``(left[i], right[i])``."""
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return parent


def _contract_edges(batch: pa.RecordBatch) -> list:
    nodes, endpoints = np.unique(
        np.concatenate(as_numpy(batch, "node", "other")), return_inverse=True
    )
    return [nodes, nodes[min_connected_nodes(len(nodes), *endpoints.reshape(2, -1))]]

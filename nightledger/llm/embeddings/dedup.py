"""Cluster near-duplicate embeddings by cosine similarity."""

from itertools import pairwise
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.embeddings.polytopes import CrossPolytopeLSH
from nightledger.llm.support.arrays import (
    list_offsets,
    lengths_to_parent_indices,
    run_offsets,
    splitmix64,
)
from nightledger.llm.support.batches import as_numpy, map_groups
from nightledger.llm.support.links import label_components, min_connected_nodes
from nightledger.llm.support.shared_keys import Records, find_shared_keys
from nightledger.llm.support.steps import stepwise
from nightledger.llm.support.tiles import TILE_KEYS, assign_join_sides, assign_tiles
from nightledger.operators.lookups import lookup
from nightledger.storage.scratch import materialize

_IS_COMPARABLE = """label IS NOT NULL
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))
    AND exists(vector, x -> x != 0)"""
# The range of squared norms safe from overflow and underflow, and a cosine rounding tolerance.
_PRECISE_SQUARES = (1e-200, 1e200)
_ROUNDING = 1e-9


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float,
    lsh: CrossPolytopeLSH | None = None,
    tile_vectors: int = 1024,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for every input row.

    Vectors with the same ``label`` and dimension are linked if LSH makes them candidates and their
    double-precision cosine similarity is at least ``threshold``. The default LSH has over 99%
    recall at a similarity of 0.93, and higher recall for closer pairs. ``component_id`` is the
    smallest id in the connected component. ``tile_vectors`` sets the tile size for comparing
    candidates and never affects the result.

    A row has no links if its label is null, or if its vector is null, empty, zero or has a null or
    non-finite element. Duplicate rows count as separate vectors and link to each other.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored,
    and empty input yields an empty result.
    """
    df = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        "label",
        "cast(embedding AS array<double>) AS vector",
    )
    fingerprint = (
        "concat_ws(' ', xxhash64(label, vector), xxhash64(size(vector), vector, label))"
    )
    df = df.withColumn("name", F.expr(f"if({_IS_COMPARABLE}, {fingerprint}, NULL)"))
    with stepwise(embeddings.sparkSession) as scope:
        grouped = df.filter("name IS NOT NULL").groupBy("name", "label", "vector")
        nodes = grouped.agg(
            F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
        )
        nodes = nodes.withColumn("space", F.xxhash64("label", F.size("vector")))
        nodes = materialize(
            nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
        )
        candidates = materialize(
            _build_candidate_groups(nodes, lsh or CrossPolytopeLSH()), "near"
        )
        details = materialize(_assign_cliques(candidates, nodes, threshold), "details")
        verified = _verify_candidates(candidates, details, threshold, tile_vectors)
        edges = materialize(
            verified.unionByName(_link_within_cliques(details)), "links"
        )

        link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        components = label_components(edges.select("node", "other")).join(
            link_counts, "node"
        )
        clustered = nodes.join(components, "node", "left").selectExpr(
            "name",
            "first_id",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "coalesce(component, node) AS component",
        )
        representatives = clustered.groupBy("component").agg(
            F.min("first_id").alias("leader")
        )
        results = lookup(
            df, lookup(clustered, representatives, "component"), "name"
        ).selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(leader, vec_id) AS component_id",
            "coalesce(leader, vec_id) <=> vec_id AS kept",
        )
        return scope.outlive(results, "embeddings")


def _build_candidate_groups(nodes: DataFrame, lsh: CrossPolytopeLSH) -> DataFrame:
    """Return ``(anchor, node)`` memberships, merging LSH buckets that have the same anchor.

    A bucket's anchor is the smallest node id that hashes to it or probes it.
    """

    def compute_bucket_keys(batch: pa.RecordBatch) -> Records:
        node_ids, spaces = as_numpy(batch, "owner", "space")
        dimensions = batch["vector"].value_lengths().to_numpy()
        order = np.argsort(dimensions, kind="stable")
        dim_groups = np.split(order, run_offsets(dimensions[order])[1:-1])
        keys = np.concatenate(
            [
                lsh.buckets(_to_scaled_matrix(batch["vector"].take(idx)))
                for idx in dim_groups
            ]
        )
        return {
            "key": splitmix64(
                keys + spaces[order].view(np.uint64)[:, None, None]
            ).ravel(),
            "owner": np.repeat(node_ids[order], keys[0].size),
            "is_probe": np.arange(keys.size) % keys.shape[2] > 0,
        }

    expected_keys = nodes.count() * lsh.tables * lsh.probes
    vectors = nodes.selectExpr("node AS owner", "space", "vector")
    collisions = find_shared_keys(
        vectors, compute_bucket_keys, expected_keys, {"is_probe": "boolean"}, "is_probe"
    )
    collisions = materialize(collisions.withColumnRenamed("owner", "node"), "visits")
    buckets = collisions.groupBy("key").agg(F.min("node"), F.every("is_probe"))
    non_empty_buckets = buckets.toDF("key", "anchor", "is_empty").filter("NOT is_empty")
    return (
        lookup(collisions, non_empty_buckets, "key", "inner")
        .select("anchor", "node")
        .distinct()
    )


def _assign_cliques(
    candidates: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Return each candidate node with all of its ``anchors`` and its clique id (``family``).

    Vectors within half the threshold angle of their smallest anchor are pairwise linked by the
    triangle inequality, and form that anchor's clique. Any other vector gets a unique negative id.
    """

    def dot(left: str, right: str) -> Column:
        return F.expr(
            f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (s, x) -> s + x)"
        )

    squared_norms = [dot(name, name) for name in ("vector", "centre")]
    norms = [
        F.when(square.between(*_PRECISE_SQUARES), F.sqrt(square))
        for square in squared_norms
    ]
    half_angle_cosine = sqrt((1 + threshold) / 2) + _ROUNDING
    is_close = dot("vector", "centre") >= half_angle_cosine * norms[0] * norms[1]
    clique_id = F.when(F.expr("space = centre_space") & is_close, F.col("anchor"))

    node_anchors = candidates.groupBy("node").agg(
        F.collect_list("anchor").alias("anchors"), F.min("anchor").alias("anchor")
    )
    anchor_vectors = nodes.selectExpr(
        "node AS anchor", "vector AS centre", "space AS centre_space"
    )
    return (
        lookup(nodes.join(node_anchors, "node"), anchor_vectors, "anchor")
        .withColumn("family", clique_id.otherwise(-1 - F.col("node")))
        .select("node", "space", "copies", "vector", "anchors", "family")
    )


def _link_within_cliques(details: DataFrame) -> DataFrame:
    """Return the links ``_verify_candidates`` would find within cliques, in linear time."""
    members = details.filter("family >= 0")
    clique_sizes = members.groupBy("family").agg(F.sum("copies").alias("size"))
    members_with_size = lookup(members, clique_sizes, "family")
    return members_with_size.selectExpr(
        "node", "family AS other", "size - copies AS n_links"
    )


def _verify_candidates(
    candidates: DataFrame, details: DataFrame, threshold: float, tile_vectors: int
) -> DataFrame:
    """Compare candidates by cosine similarity and return one row per linked ``node`` and tile.

    ``n_links`` counts the node's links in that tile, and ``other`` is a node in the same component.
    """

    def verify_batch(batch: pa.RecordBatch) -> list:
        labels = np.full(len(batch), -1)
        n_links = np.zeros(len(batch), np.int64)
        node_ids, copies = as_numpy(batch, "node", "copies")
        for start, end in pairwise(run_offsets(*as_numpy(batch, *TILE_KEYS, "space"))):
            left, right = _find_similar_pairs(
                batch.slice(start, end - start), threshold
            )
            n_links[start:end] = np.bincount(left, copies[start + right], end - start)
            linked = np.union1d(left, right)
            labels[start + linked] = (
                start + min_connected_nodes(end - start, left, right)[linked]
            )
        linked = labels >= 0
        return [node_ids[linked], node_ids[labels[linked]], n_links[linked]]

    members = details.selectExpr("node", "family", "1 AS weight", "true AS probes")
    join_sides = materialize(
        assign_join_sides(candidates.join(members, "node")), "sides"
    )
    tiles = assign_tiles(join_sides, tile_vectors).join(details, "node")
    return map_groups(
        tiles,
        [*TILE_KEYS, "space"],
        verify_batch,
        "node long, other long, n_links long",
    )


def _find_similar_pairs(
    tile: pa.RecordBatch, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of similar pairs from different cliques.

    To avoid double counting, a pair is emitted only for its smallest common anchor.
    """
    vectors = _to_scaled_matrix(tile["vector"])
    left, right = map(np.flatnonzero, as_numpy(tile, "on_left", "on_right"))
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
    adjacency = np.zeros((len(tile), len(tile)), bool)
    clique = tile["family"].to_numpy()
    adjacency[np.ix_(left, right)] = (cosines >= threshold) & (
        clique[left, None] != clique[right]
    )
    if adjacency.any():
        anchors = tile["anchors"].flatten().to_numpy()
        rows = lengths_to_parent_indices(np.diff(list_offsets(tile["anchors"])))
        lower_idx = np.flatnonzero(anchors < tile["group"][0].as_py() // 2)
        lower_idx = lower_idx[np.argsort(anchors[lower_idx])]
        for start, end in pairwise(run_offsets(anchors[lower_idx])):
            if end - start > 1:
                adjacency[
                    np.ix_(rows[lower_idx[start:end]], rows[lower_idx[start:end]])
                ] = False
    return np.nonzero(adjacency)


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack same-dimension vectors as rows, scaled by powers of two so squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)

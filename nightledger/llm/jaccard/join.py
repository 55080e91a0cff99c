"""Cluster documents by exact Jaccard similarity, with no false positives or false negatives."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.corpus import fetch_texts, min_locator
from nightledger.llm.jaccard.candidates import (
    compute_set_stats,
    build_candidate_groups,
    screen,
)
from nightledger.llm.jaccard.segments import SizeBands
from nightledger.llm.jaccard.shingles import exact_shingles
from nightledger.llm.support.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from nightledger.llm.support.batches import as_numpy, map_groups
from nightledger.llm.support.links import label_components
from nightledger.llm.support.steps import stepwise
from nightledger.llm.support.tiles import TILE_KEYS, assign_join_sides, assign_tiles
from nightledger.operators.lookups import lookup
from nightledger.storage.scratch import materialize


def cluster_by_jaccard(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = 100_000,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``locator`` per row.

    Two documents are connected if their sets of ``width``-word shingles have a Jaccard similarity
    of at least ``threshold``, verified on the words rather than their hashes. Each component is
    identified by its smallest id, and that document is kept. ``tile_shingles`` sets the tile size
    for candidate comparison and does not affect the result.

    Texts that are null or contain no words match nothing. Rows that share an id are separate
    documents, and identical rows get the same result. ``component_id`` is null only if all ids in
    the component are null. Other columns are ignored. Empty input produces empty output.
    """
    bands = SizeBands(threshold)
    with stepwise(docs.sparkSession) as scope:
        set_stats = materialize(compute_set_stats(docs, width, bands), "sets")
        candidate_docs = materialize(screen(docs, set_stats, width, bands), "suspects")
        nodes = fetch_texts(docs, candidate_docs).withColumns(
            {"node": F.monotonically_increasing_id(), "text": F.make_valid_utf8("text")}
        )
        nodes = materialize(nodes, "nodes")
        weights = nodes.selectExpr("node", "n_shingles AS weight")
        candidate_groups = materialize(
            build_candidate_groups(nodes, width, bands).join(weights, "node"), "near"
        )

        def find_edges(members: DataFrame) -> DataFrame:
            tiles = assign_tiles(members, tile_shingles).join(
                nodes.select("node", "text"), "node"
            )
            return materialize(_verify_candidates(tiles, width, bands), "links")

        # Comparing each member with its anchor connects a group of near-duplicates in linear time.
        edges = find_edges(_plan_anchor_comparisons(candidate_groups, weights))
        components = label_components(edges)
        remaining = materialize(
            _plan_cross_group_comparisons(candidate_groups, components), "undecided"
        )
        if not remaining.isEmpty():
            components = label_components(edges.unionByName(find_edges(remaining)))
        return scope.outlive(
            _assign_components(set_stats, nodes.join(components, "node")), "jaccard"
        )


def _plan_anchor_comparisons(
    candidate_groups: DataFrame, weights: DataFrame
) -> DataFrame:
    """Assign each group's anchor to the left side of the join and other members to the right."""
    anchors = weights.join(
        candidate_groups.selectExpr("anchor AS node").distinct(), "node"
    )
    return (
        anchors.withColumn("anchor", F.col("node"))
        .unionByName(candidate_groups.filter("node != anchor").drop("probes"))
        .withColumns(
            {"on_left": F.expr("node = anchor"), "on_right": F.expr("node != anchor")}
        )
        .withColumnRenamed("anchor", "group")
    )


def _plan_cross_group_comparisons(
    candidate_groups: DataFrame, components: DataFrame
) -> DataFrame:
    """Plan the remaining comparisons that could merge two components."""
    members = candidate_groups.filter("node != anchor").join(components, "node", "left")
    members = members.withColumn("family", F.coalesce("component", "node"))
    return assign_join_sides(materialize(members, "near"))


def _verify_candidates(tiles: DataFrame, width: int, bands: SizeBands) -> DataFrame:
    """Return edges ``(node, other)`` spanning all similar pairs between each tile's two sides."""

    def verify_batch(batch: pa.RecordBatch) -> list:
        shingles, offsets = exact_shingles(batch["text"], width)
        nodes, on_left, on_right = as_numpy(batch, "node", "on_left", "on_right")
        sizes = np.diff(offsets)
        labels = np.arange(len(batch))
        in_left_set = np.zeros(len(shingles), bool)
        for start, end in pairwise(run_offsets(*as_numpy(batch, *TILE_KEYS))):
            right_rows = start + np.flatnonzero(on_right[start:end])
            tile_labels = labels[start:end]
            for left_row in start + np.flatnonzero(on_left[start:end]):
                candidates = right_rows[labels[right_rows] != labels[left_row]]
                if not len(candidates):
                    continue
                left_shingles = shingles[offsets[left_row] : offsets[left_row + 1]]
                in_left_set[left_shingles] = True
                right_shingles = shingles[
                    concat_ranges(offsets[candidates], sizes[candidates])
                ]
                overlaps = segment_sums(
                    in_left_set[right_shingles], lengths_to_offsets(sizes[candidates])
                )
                in_left_set[left_shingles] = False
                matches = candidates[
                    bands.is_similar(
                        overlaps, len(left_shingles) + sizes[candidates] - overlaps
                    )
                ]
                tile_labels[np.isin(tile_labels, labels[matches])] = labels[left_row]
        is_merged = labels != np.arange(len(batch))
        return [nodes[is_merged], nodes[labels[is_merged]]]

    return map_groups(tiles, TILE_KEYS, verify_batch, "node long, other long")


def _assign_components(set_stats: DataFrame, components: DataFrame) -> DataFrame:
    """Label each row with the smallest id in its component, grouping unmatched rows by digest."""
    rows = lookup(set_stats, components.select("digest", "component"), "digest").select(
        "locator",
        "n_shingles",
        F.coalesce(F.col("component").cast("string"), F.base64("digest")).alias(
            "family"
        ),
    )
    canonical_docs = rows.groupBy("family").agg(min_locator().alias("leader"))
    canonical_locator = F.when(F.col("n_shingles") > 0, F.col("leader")).otherwise(
        F.col("locator")
    )
    return lookup(rows, canonical_docs, "family").select(
        "locator.doc_id",
        "n_shingles",
        canonical_locator["doc_id"].alias("component_id"),
        (canonical_locator == F.col("locator")).alias("kept"),
        "locator",
    )

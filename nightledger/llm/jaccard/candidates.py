"""Candidate generation: build groups of documents that together cover every similar pair."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.corpus import doc_locator, text_digest
from nightledger.llm.jaccard.segments import SizeBands, allocate_probes
from nightledger.llm.jaccard.shingles import hashed_shingles
from nightledger.llm.support.arrays import lengths_to_parent_indices, run_starts
from nightledger.llm.support.batches import as_numpy, map_column, map_groups
from nightledger.llm.support.shared_keys import Records, find_shared_keys
from nightledger.operators.rows import scalar
from nightledger.storage.scratch import materialize


def compute_set_stats(docs: DataFrame, width: int, bands: SizeBands) -> DataFrame:
    """Return each row's ``locator``, ``digest``, ``n_shingles`` and count of non-empty ``subsets``.

    ``home_need`` is the minimum number of subsets a text must share with other texts to have a
    match in its own size band. ``guest_need`` is the same bound for the next band.
    """

    def compute_stats(texts: pa.Array) -> list:
        shingles, offsets = hashed_shingles(texts, width)
        segmented = bands.place(shingles, offsets)
        subset_counts = np.bincount(
            segmented.placements[segmented.filled > 0], minlength=len(segmented.sets)
        )
        min_shared = np.full((2, len(texts)), np.iinfo(np.int64).max)
        min_shared[segmented.is_guest.astype(int), segmented.sets] = (
            subset_counts - segmented.differences
        )
        return [
            np.diff(offsets),
            np.bincount(segmented.sets, subset_counts, len(texts)),
            *min_shared,
        ]

    keyed_texts = docs.select(doc_locator(), text_digest(), "text")
    schema = "n_shingles long, subsets long, home_need long, guest_need long"
    return map_column(keyed_texts, "text", ["locator", "digest"], compute_stats, schema)


def screen(
    docs: DataFrame, set_stats: DataFrame, width: int, bands: SizeBands
) -> DataFrame:
    """Return one ``locator`` per ``digest`` whose text shares enough subsets to be a candidate.

    This filters out most texts before generating deletion variants, which cost one per shingle.
    """

    def extract_subset_keys(batch: pa.RecordBatch) -> Records:
        segmented = bands.place(*hashed_shingles(batch["text"], width))
        placement_ids = segmented.placements[segmented.filled > 0]
        return {
            "key": segmented.keys[segmented.filled > 0],
            "owner": batch["owner"].to_numpy()[segmented.sets][placement_ids],
            "is_guest": segmented.is_guest[placement_ids],
        }

    texts = docs.select(
        F.xxhash64("text").alias("owner"), F.make_valid_utf8("text").alias("text")
    )
    expected_keys = scalar(set_stats, F.sum("subsets")) or 0
    shared_counts = (
        find_shared_keys(
            texts, extract_subset_keys, expected_keys, {"is_guest": "boolean"}
        )
        .groupBy("owner")
        .agg(
            F.expr("count_if(NOT is_guest) AS at_home"),
            F.expr("count_if(is_guest) AS as_guest"),
        )
    )
    distinct_docs = set_stats.groupBy(
        "digest", "n_shingles", "home_need", "guest_need"
    ).agg(F.min("locator").alias("locator"))
    return (
        distinct_docs.join(
            shared_counts, F.col("locator.text_hash") == F.col("owner"), "left"
        )
        .where(
            "coalesce(at_home, 0) >= home_need OR coalesce(as_guest, 0) >= guest_need"
        )
        .select("locator", "digest", "n_shingles")
    )


def build_candidate_groups(nodes: DataFrame, width: int, bands: SizeBands) -> DataFrame:
    """Return candidate group memberships as ``(anchor, node, probes)``.

    ``nodes`` must be materialized and have the columns ``(node, text, n_shingles)``.

    Every similar pair shares a group in which at least one of the two has ``probes`` set. Probed
    posting lists with the same minimum node (the anchor) are merged into one group, so two long
    near-duplicates are compared once rather than once per shared list.
    """
    postings = materialize(_build_inverted_index(nodes, width, bands), "entries")
    key_stats = postings.groupBy("key").agg(
        F.expr("count_if(NOT is_deletion) AS subsets"),
        F.expr("count_if(is_deletion) AS deletions"),
        F.expr("min(node) AS anchor"),
    )
    postings_with_stats = postings.join(
        materialize(key_stats.where("subsets > 0"), "lists"), "key"
    )
    probes = materialize(
        _choose_probes(postings_with_stats.where("NOT is_guest"), bands), "probes"
    )
    probed_lists = probes.select("key", "is_deletion", "anchor").distinct()
    members = postings.join(probed_lists, ["key", "is_deletion"])
    return (
        probes.selectExpr("anchor", "node", "true AS probes")
        .unionByName(members.selectExpr("anchor", "node", "false AS probes"))
        .groupBy("anchor", "node")
        .agg(F.max("probes").alias("probes"))
    )


def _build_inverted_index(nodes: DataFrame, width: int, bands: SizeBands) -> DataFrame:
    """Return postings for the subsets and single-deletion variants that match another node's."""

    def build_postings(batch: pa.RecordBatch) -> Records:
        shingles, offsets = hashed_shingles(batch["text"], width)
        segmented = bands.place(shingles, offsets)
        deletion_slots = lengths_to_parent_indices(segmented.filled)
        slots = np.concatenate([np.arange(len(segmented.keys)), deletion_slots])
        placement_ids = segmented.placements[slots]
        return {
            "key": np.concatenate(
                [segmented.keys, segmented.keys[deletion_slots] - segmented.shingles]
            ),
            "owner": batch["owner"].to_numpy()[segmented.sets][placement_ids],
            "size": np.diff(offsets)[segmented.sets][placement_ids],
            "segment": segmented.segments[slots],
            "is_guest": segmented.is_guest[placement_ids],
            "is_deletion": np.arange(len(slots)) >= len(segmented.keys),
        }

    payload_schema = {
        "size": "int",
        "segment": "int",
        "is_guest": "boolean",
        "is_deletion": "boolean",
    }
    expected_keys = 2 * (scalar(nodes, F.sum("n_shingles")) or 0)
    texts = nodes.selectExpr("node AS owner", "text")
    shared_postings = find_shared_keys(
        texts, build_postings, expected_keys, payload_schema, "is_deletion"
    )
    return shared_postings.withColumnRenamed("owner", "node")


def _choose_probes(postings: DataFrame, bands: SizeBands) -> DataFrame:
    """Select the lowest-cost posting lists ``(key, is_deletion)`` for each node to probe."""

    def select_probes(batch: pa.RecordBatch) -> list:
        node, size, segment, is_deletion, subset_counts, deletion_counts = as_numpy(
            batch, "node", "size", "segment", "is_deletion", "subsets", "deletions"
        )
        set_ids = np.cumsum(run_starts(node))
        slots, _ = pd.factorize(set_ids << 32 | segment)
        _, first_rows = np.unique(slots, return_index=True)
        set_ids = set_ids[first_rows]
        size = size[first_rows].astype(np.int64)
        # Segments without postings have no matches, so each uses two probe units at no cost.
        free_units = 2 * (bands.segment_counts(size) - np.bincount(set_ids)[set_ids])
        units = allocate_probes(
            set_ids,
            bands.difference(size, size) + 1 - free_units,
            np.bincount(slots, np.where(is_deletion, 0, subset_counts - 1)),
            np.bincount(slots, np.where(is_deletion, subset_counts, deletion_counts)),
        )[slots]
        subset_probes = np.flatnonzero(
            np.where(is_deletion, units == 2, (units > 0) & (subset_counts > 1))
        )
        deletion_probes = np.flatnonzero(
            ~is_deletion & (units == 2) & (deletion_counts > 0)
        )
        selected = batch.select(["node", "key", "anchor"]).take(
            np.append(subset_probes, deletion_probes)
        )
        return [*selected.columns, np.arange(len(selected)) >= len(subset_probes)]

    schema = "node long, key long, anchor long, is_deletion boolean"
    return map_groups(postings.drop("is_guest"), ["node"], select_probes, schema)

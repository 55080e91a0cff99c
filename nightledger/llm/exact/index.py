"""Index of the distinct texts in a historical corpus, with one minimal perfect hash per row."""

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.corpus import doc_locator
from nightledger.llm.exact.perfect_hash import PerfectHash
from nightledger.llm.support.arrays import (
    as_list,
    to_binary_array,
    to_list_array,
    run_offsets,
    text_buffer,
)
from nightledger.llm.support.batches import map_column, map_groups
from nightledger.llm.support.steps import stepwise
from nightledger.operators.rows import scalar
from nightledger.session import get_parallelism
from nightledger.storage.scratch import materialize

DigestFunction = Callable[[bytes], bytes]

_DIGESTS_PER_SHARD = 16_384
_SHARDS_PER_TASK = 4
_LOCATOR_TYPE = "struct<doc_id: long, text_hash: long>"


def sha256(text: bytes) -> bytes:
    return hashlib.sha256(text).digest()


def digest_texts(docs: DataFrame, digest_fn: DigestFunction = sha256) -> DataFrame:
    """Return each row's ``locator`` and the 32-byte ``digest`` of its ASCII-lowercased text."""

    def compute_digests(texts: pa.Array) -> list:
        return [[digest_fn(text.lower()) for text in as_list(texts.fill_null(b""))]]

    keyed_texts = docs.select(doc_locator(), F.col("text").cast("binary"))
    return map_column(
        keyed_texts, "text", ["locator"], compute_digests, "digest binary"
    )


def build_index(history: DataFrame, digest_fn: DigestFunction = sha256) -> DataFrame:
    """Build a digest index of ``history`` as a table that can be saved and reused across batches.

    Each slot stores a full digest and the locator of its canonical document (the largest id).
    """
    spark = history.sparkSession

    def build_shards(batch: pa.RecordBatch) -> list:
        offsets = run_offsets(batch["shard"].to_numpy())
        keys = _digests_to_uint64(batch["digest"])
        keys_by_shard = np.split(keys, offsets[1:-1])
        perfect_hashes = [PerfectHash.build(shard_keys) for shard_keys in keys_by_shard]
        slots = np.concatenate(
            list(map(PerfectHash.slots, perfect_hashes, keys_by_shard))
        )
        slot_order = np.argsort(slots + np.repeat(offsets[:-1], np.diff(offsets)))
        return [
            batch["shard"].take(offsets[:-1]),
            *map(list, zip(*perfect_hashes, strict=True)),
            to_binary_array(keys[slot_order].ravel().view(np.uint8), 32 * offsets),
            to_list_array(batch["winner"].take(slot_order), offsets),
        ]

    schema = f"""shard long, level_sizes array<int>, bits binary,
        digests binary, winners array<{_LOCATOR_TYPE}>"""
    with stepwise(spark) as scope:
        canonical_docs = (
            digest_texts(history, digest_fn).groupBy("digest").agg(F.max("locator"))
        )
        canonical_docs = materialize(canonical_docs.toDF("digest", "winner"), "winners")
        num_shards = (
            canonical_docs.count() // _DIGESTS_PER_SHARD
            + _SHARDS_PER_TASK * get_parallelism(spark)
        )
        index = map_groups(
            canonical_docs.withColumn("shard", _shard_id(num_shards)),
            ["shard"],
            build_shards,
            schema,
        )
        return scope.outlive(index.withColumn("shards", F.lit(num_shards)), "index")


def lookup_canonical_docs(
    digests: DataFrame, index: DataFrame, expected: int
) -> DataFrame:
    """Return the canonical locator (``winner``) for each ``digest`` found in the index.

    ``expected`` is the approximate number of distinct digests to look up. Shards are replicated in
    proportion to it, so a small index does not concentrate the lookups in a few tasks.
    """
    num_shards = scalar(index, F.max("shards")) or 1
    num_replicas = expected // (num_shards * _DIGESTS_PER_SHARD) + 1

    def probe_shard(query_batch: pa.Table, shard: pa.Table) -> pa.Table:
        query_digests = query_batch["digest"].combine_chunks()
        locators = shard["winners"].combine_chunks().flatten()
        if not len(shard):
            return pa.table({"digest": query_digests[:0], "winner": locators})
        keys = _digests_to_uint64(query_digests)
        stored_keys = _digests_to_uint64(shard["digests"].combine_chunks())
        slots = PerfectHash(
            shard["level_sizes"][0].as_py(), shard["bits"][0].as_py()
        ).slots(keys)
        matches = np.flatnonzero((stored_keys[slots] == keys).all(axis=1))
        return pa.table(
            {
                "digest": query_digests.take(matches),
                "winner": locators.take(slots[matches]),
            }
        )

    queries = digests.select(
        "digest", _shard_id(num_shards * num_replicas).alias("lot")
    )
    replicated_index = index.withColumn(
        "lot",
        F.explode(
            F.sequence(
                "shard",
                F.lit(num_shards * num_replicas - 1),
                F.lit(num_shards).cast("long"),
            )
        ),
    )
    cogrouped = queries.groupBy("lot").cogroup(replicated_index.groupBy("lot"))
    return cogrouped.applyInArrow(probe_shard, f"digest binary, winner {_LOCATOR_TYPE}")


def _shard_id(num_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), num_shards)


def _digests_to_uint64(digests: pa.Array) -> np.ndarray:
    return text_buffer(digests)[0].view(np.uint64).reshape(-1, 4)

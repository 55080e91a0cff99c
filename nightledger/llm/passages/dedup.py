"""Deduplicate passages across documents, keeping the first occurrence.

A corpus-wide suffix array is unnecessary because only matches of at least ``length`` bytes count.
Suffixes are partitioned by a key derived from their first ``length`` bytes, and each task sorts its
own partition. Suffixes whose key appears in no other text are not shuffled.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.corpus import text_digest
from nightledger.llm.passages.anchors import expected_run_length, split_window_runs
from nightledger.llm.passages.suffixes import longest_previous_factors
from nightledger.llm.support.arrays import (
    to_binary_array,
    to_list_array,
    list_offsets,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
    text_buffer,
)
from nightledger.llm.support.batches import map_batches, map_groups
from nightledger.llm.support.shared_keys import Records, find_shared_keys
from nightledger.llm.support.steps import stepwise
from nightledger.operators.lookups import lookup
from nightledger.operators.rows import scalar
from nightledger.storage.scratch import materialize, scratch_scope

_MAX_POSITION = 2**63 - 1
_BYTES_PER_SORT = 1 << 20
# A document is identified by its position in the corpus (its id) and a hash of its text.
_DOCUMENT_KEYS = ["position", "owner"]


class _Chunks(NamedTuple):
    """Byte ranges of a batch's texts, each with its partition key."""

    keys: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    # True for a chunk already known to be a duplicate, which is shuffled without its bytes.
    is_settled: np.ndarray


def remove_repeated_passages(
    docs: DataFrame, length: int = 50, bytes_per_key: int = 256 << 10
) -> DataFrame:
    """Remove every window of ``length`` bytes that also occurs in a document with a smaller id.

    Returns each row's ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as byte
    offsets, and the ``remaining`` bytes, which may end mid-character. Matching uses the original
    texts, and passages repeated only within one document are kept. A skewed key with more than
    ``bytes_per_key`` bytes is split across tasks, which never changes the result.

    Null text is treated as empty, and null ids sort last. Rows with the same id are not
    deduplicated against each other. Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_POSITION)).alias(
            "position"
        ),
        F.xxhash64("text").alias("owner"),
        F.col("text").cast("binary"),
        text_digest(),
    )
    with stepwise(docs.sparkSession) as scope:
        doc_sizes = texts.select(
            *_DOCUMENT_KEYS, "digest", F.length("text").alias("end")
        )
        doc_sizes = materialize(doc_sizes.where(F.col("end") >= length), "sizes")
        originals = doc_sizes.groupBy("digest", "owner").agg(
            F.min("position").alias("position")
        )
        # Exact duplicates are removed in full, so only the first occurrence needs to be searched.
        duplicates = lookup(
            doc_sizes, originals.selectExpr("digest", "position AS first"), "digest"
        )
        duplicates = duplicates.where("position > first").selectExpr(
            *_DOCUMENT_KEYS, "0 AS start", "end"
        )

        expected_runs = int(
            (scalar(doc_sizes, F.sum("end")) or 0) / expected_run_length(length)
        )
        with scratch_scope() as key_scope:
            shared_keys = _find_shared_runs(
                texts.select("owner", "text"), length, expected_runs, bytes_per_key
            )
            shared_keys = key_scope.outlive(
                originals.drop("digest").join(shared_keys, "owner"), "marks"
            )
        candidates = texts.select(*_DOCUMENT_KEYS, "text").join(
            shared_keys, _DOCUMENT_KEYS
        )
        matches = _find_duplicate_spans(
            _extract_chunks(candidates.dropDuplicates(_DOCUMENT_KEYS), length), length
        )
        spans = matches.unionByName(duplicates).groupBy(*_DOCUMENT_KEYS)
        spans = spans.agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        spans = scope.outlive(spans, "spans")
    texts_with_spans = texts.join(spans, _DOCUMENT_KEYS, "left").select(
        "doc_id", "text", "spans"
    )
    schema = """doc_id long, n_bytes long, n_removed long,
        spans array<struct<start: int, end: int>>, remaining binary"""
    return map_batches(texts_with_spans, _remove_spans, schema)


def _find_shared_runs(
    texts: DataFrame, length: int, expected_runs: int, bytes_per_key: int
) -> DataFrame:
    """Return the keys each text shares with others, as ``plain`` and skewed (``crowded``) lists."""

    def extract_keys(batch: pa.RecordBatch) -> Records:
        runs = split_window_runs(*text_buffer(batch["text"]), length)
        text_hashes = batch["owner"].to_numpy()[runs.texts]
        return {"key": runs.keys, "owner": text_hashes, "windows": runs.windows}

    shared_keys = materialize(
        find_shared_keys(texts, extract_keys, expected_runs, {"windows": "int"}), "keys"
    )
    skewed_keys = shared_keys.groupBy("key").agg(
        F.sum(F.col("windows") + length).alias("crowd")
    )
    skewed_keys = materialize(
        skewed_keys.where(F.col("crowd") > bytes_per_key), "crowds"
    )
    return (
        shared_keys.join(skewed_keys, "key", "left")
        .groupBy("owner")
        .agg(
            F.expr("collect_list(if(crowd IS NULL, key, NULL)) AS plain"),
            F.expr("collect_list(if(crowd IS NULL, NULL, key)) AS crowded"),
        )
    )


def _extract_chunks(candidates: DataFrame, length: int) -> DataFrame:
    """Extract runs with shared keys: one row per document and distinct chunk, with ``starts``."""

    def extract_batch(batch: pa.RecordBatch) -> list:
        data, offsets = text_buffer(batch["text"])
        runs = split_window_runs(data, offsets, length)

        def select_chunks(column: str) -> _Chunks:
            idx = np.flatnonzero(
                pd.Index(runs.keys).isin(batch[column].flatten().to_numpy())
            )
            lengths = runs.windows[idx] + length - 1
            is_known_duplicate = np.zeros(len(idx), bool)
            return _Chunks(
                runs.keys[idx],
                runs.texts[idx],
                runs.starts[idx],
                lengths,
                is_known_duplicate,
            )

        split_chunks = _split_skewed_chunks(
            select_chunks("crowded"), data, batch["position"].to_numpy(), length
        )
        chunks = _Chunks(*map(np.append, select_chunks("plain"), split_chunks))
        payload_sizes = np.where(chunks.is_settled, 0, chunks.lengths)
        table = pa.table(
            {
                "key": chunks.keys,
                **{name: batch[name].take(chunks.texts) for name in _DOCUMENT_KEYS},
                "length": chunks.lengths,
                "piece": to_binary_array(
                    data[concat_ranges(chunks.starts, payload_sizes)],
                    lengths_to_offsets(payload_sizes),
                ),
                "start": chunks.starts - offsets[chunks.texts],
            }
        )
        group_keys = table.column_names[:-1]
        grouped = table.group_by(group_keys, use_threads=False).aggregate(
            [("start", "list")]
        )
        return [grouped[name].combine_chunks() for name in [*group_keys, "start_list"]]

    schema = "key long, position long, owner long, length int, piece binary, starts array<int>"
    # Map-side deduplication depends on the batch, so sort to give a retried task the same batches.
    return map_batches(
        candidates.sortWithinPartitions(*_DOCUMENT_KEYS), extract_batch, schema
    )


def _split_skewed_chunks(
    chunks: _Chunks, data: np.ndarray, positions: np.ndarray, length: int
) -> _Chunks:
    """Flag duplicates among a batch's skewed chunks, then rekey the remaining windows by hash."""
    chunk_idx, shifts, is_duplicate = _flag_duplicate_windows(
        data, chunks.starts, chunks.lengths, positions[chunks.texts], length
    )
    runs = run_offsets(chunk_idx, np.where(is_duplicate, -1, shifts))
    chunk_idx, is_duplicate = chunk_idx[runs[:-1]], is_duplicate[runs[:-1]]
    starts = chunks.starts[chunk_idx] + shifts[runs[:-1]]
    window_bytes = [
        data[start : start + length].tobytes()
        for start in starts[~is_duplicate].tolist()
    ]
    keys = positions[chunks.texts[chunk_idx]]
    keys[~is_duplicate] = pd.util.hash_array(np.array(window_bytes, object)).view(
        np.int64
    )
    return _Chunks(
        keys, chunks.texts[chunk_idx], starts, np.diff(runs) + length - 1, is_duplicate
    )


def _find_duplicate_spans(chunks: DataFrame, length: int) -> DataFrame:
    """Return the spans ``(position, owner, start, end)`` duplicated from earlier documents."""

    def find_spans(batch: pa.RecordBatch) -> list:
        data, offsets = text_buffer(batch["piece"])
        positions = batch["position"].to_numpy()
        payload_sizes = np.diff(offsets)
        chunk_idx, shifts, is_duplicate = _flag_duplicate_windows(
            data, offsets[:-1], payload_sizes, positions, length
        )
        runs = run_offsets(chunk_idx, is_duplicate)
        run_starts = runs[:-1][is_duplicate[runs[:-1]]]
        run_lengths = np.diff(runs)[is_duplicate[runs[:-1]]]
        known_duplicates = np.flatnonzero(payload_sizes == 0)
        matches = batch.select([*_DOCUMENT_KEYS, "starts"]).take(
            np.append(chunk_idx[run_starts], known_duplicates)
        )
        return [
            *matches.columns,
            np.append(shifts[run_starts], np.zeros_like(known_duplicates)),
            np.append(
                run_lengths + length - 1, batch["length"].to_numpy()[known_duplicates]
            ),
        ]

    schema = "position long, owner long, starts array<int>, shift int, length int"
    matches = map_groups(chunks, ["key"], find_spans, schema, _BYTES_PER_SORT)
    return matches.withColumn("start", F.explode("starts")).selectExpr(
        *_DOCUMENT_KEYS, "start + shift AS start", "start + shift + length AS end"
    )


def _flag_duplicate_windows(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    positions: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's chunk index, offset within that chunk, and duplicate flag."""
    # Randomise the order: pointer jumping is slow when positions ascend among equal suffixes.
    permutation = np.random.default_rng(0).permutation(len(starts))
    window_counts = np.maximum(lengths[permutation] - length + 1, 0)
    chunk_idx = np.repeat(permutation, window_counts)
    shifts = concat_ranges(0, window_counts)
    factors = longest_previous_factors(
        data, starts[chunk_idx] + shifts, positions[chunk_idx], length, length
    )
    return chunk_idx, shifts, factors > 0


def _remove_spans(batch: pa.RecordBatch) -> list:
    data, offsets = text_buffer(batch["text"])
    text_idx = lengths_to_parent_indices(np.diff(list_offsets(batch["spans"])))
    starts, ends = (
        offsets[text_idx] + field.to_numpy()
        for field in batch["spans"].flatten().flatten()
    )
    starts, ends = np.sort(starts), np.sort(ends)
    merge_offsets = run_offsets(text_idx, np.cumsum(starts > np.roll(ends, 1)))
    text_idx, starts, ends = (
        text_idx[merge_offsets[:-1]],
        starts[merge_offsets[:-1]],
        ends[merge_offsets[1:] - 1],
    )

    span_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
    num_removed = segment_sums(ends - starts, span_offsets)
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    bounds = [
        (endpoints - offsets[text_idx]).astype(np.int32) for endpoints in (starts, ends)
    ]
    return [
        batch["doc_id"],
        np.diff(offsets),
        num_removed,
        to_list_array(
            pa.StructArray.from_arrays(bounds, ["start", "end"]), span_offsets
        ),
        to_binary_array(data[keep_mask], offsets - lengths_to_offsets(num_removed)),
    ]

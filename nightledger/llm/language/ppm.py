"""Byte-level prediction by partial matching with escape method C and exclusion (Moffat, 1990).

Each n-gram packs a byte and its ``order`` preceding bytes into one integer, with the predicted byte
in the least significant position.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from nightledger.llm.support.arrays import (
    sliding_uint64,
    run_offsets,
    segment_sums,
    text_buffer,
)

MAX_ORDER = 6

# Pads the context at the start of a text. This byte never occurs in valid UTF-8.
_START_BYTE = 0xFF
_NGRAMS_PER_CHUNK = 2 << 20


class _TreeLevel(NamedTuple):
    """Context nodes at one depth of the tree, with edges to the bytes observed after them."""

    contexts: np.ndarray
    totals: np.ndarray
    branches: np.ndarray
    # Total count of each context's symbols in the next shorter context, excluded after an escape.
    covered: np.ndarray
    grams: np.ndarray
    counts: np.ndarray


class ContextTree:
    """Static n-gram statistics for one language, for all context lengths up to ``order``."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.bytes_seen = int(counts.sum())
        self._levels: list[_TreeLevel] = []
        for length in range(order + 1):
            edges, inverse = np.unique(
                _truncate_context(ngrams, length), return_inverse=True
            )
            edge_counts = np.bincount(inverse, counts).astype(np.int64)
            node_offsets = run_offsets(edges >> 8)
            parent_counts = np.zeros_like(edge_counts)
            if length:
                parent = self._levels[-1]
                parent_counts = parent.counts[
                    np.searchsorted(parent.grams, _truncate_context(edges, length - 1))
                ]
            totals = segment_sums(edge_counts, node_offsets)
            excluded = segment_sums(parent_counts, node_offsets)
            contexts = edges[node_offsets[:-1]] >> 8
            self._levels.append(
                _TreeLevel(
                    contexts,
                    totals,
                    np.diff(node_offsets),
                    excluded,
                    edges,
                    edge_counts,
                )
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escape costs."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded = 0
        for length, level in reversed(list(enumerate(self._levels))):
            suffixes = _truncate_context(ngrams[pending], length)
            node, has_context = _lookup_keys(level.contexts, suffixes >> 8)
            edge, has_ngram = _lookup_keys(level.grams, suffixes)
            weight = np.where(has_ngram, level.counts[edge], level.branches[node])
            total_weight = level.totals[node] - excluded + level.branches[node]
            bits[pending] += has_context * np.log2(total_weight / weight)
            pending = pending[~has_ngram]
            excluded = (has_context * level.covered[node])[~has_ngram]
        bits[pending] += np.log2(256 - len(self._levels[0].grams))
        return bits


def count_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return n-grams and their counts. Counts are per chunk, so an n-gram may be repeated."""
    chunk_counts = [
        np.unique(ngrams, return_counts=True)
        for ngrams, _ in _iter_ngram_chunks(texts, order)
    ]
    ngrams, counts = (
        np.concatenate(column) for column in zip(*chunk_counts, strict=True)
    )
    is_text = ngrams & 0xFF != _START_BYTE
    return ngrams[is_text], counts[is_text]


def compute_code_lengths(
    texts: pa.Array, trees: Sequence[ContextTree], order: int
) -> np.ndarray:
    """Return total code lengths in bits, with one row per text and one column per tree."""
    code_lengths = np.zeros((len(texts), len(trees)))
    for ngrams, offsets in _iter_ngram_chunks(texts, order):
        ngram_ids, unique_ngrams = pd.factorize(ngrams, sort=True)
        chunk_rows = np.flatnonzero(np.diff(offsets))
        for tree_index, tree in enumerate(trees):
            bits = tree.bits(unique_ngrams) * (unique_ngrams & 0xFF != _START_BYTE)
            code_lengths[chunk_rows, tree_index] += np.add.reduceat(
                bits[ngram_ids], offsets[chunk_rows]
            )
    return code_lengths


def _iter_ngram_chunks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-grams of the lowercased texts in chunks, with the text offsets within each chunk."""
    data, offsets = text_buffer(pc.utf8_lower(texts))
    data = np.insert(data, np.repeat(offsets, order + 1), _START_BYTE)
    windows = sliding_uint64(data)
    offsets = offsets + (order + 1) * np.arange(len(offsets))
    for start in range(0, offsets[-1], _NGRAMS_PER_CHUNK):
        end = min(start + _NGRAMS_PER_CHUNK, offsets[-1])
        ngrams = (windows[start:end] >> 8 * (7 - order)).view(np.int64)
        yield ngrams, np.clip(offsets, start, end) - start


def _truncate_context(ngrams: np.ndarray, context_length: int) -> np.ndarray:
    return ngrams & (1 << 8 * (context_length + 1)) - 1


def _lookup_keys(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == keys

"""Vectorised BPE merging of many words stored in one flat array of symbols."""

from collections.abc import Mapping

import numpy as np
import pandas as pd

from nightledger.llm.support.arrays import run_starts

# Sentinel ranks for pairs that form no piece. A longer piece may span the first, never the second.
_UNMERGEABLE, _WORD_END = 2**30, 2**30 + 1
_NO_PAIR = -1


class PairTable:
    """Lookup table of all piece pairs that merge into a piece or are adjacent within one."""

    def __init__(self, ids: Mapping[str, int], scores: Mapping[str, float]):
        rank_by_score = {
            score: i
            for i, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        substrings = {
            piece[start:end]
            for piece in ids
            for end in range(2, len(piece) + 1)
            for start in range(end - 1)
        }
        pairs = {
            ids[substring[:split]] << 32 | ids[substring[split:]]: substring
            for substring in substrings
            for split in range(1, len(substring))
            if substring[:split] in ids and substring[split:] in ids
        }
        ranks = [
            rank_by_score.get(scores.get(substring), _UNMERGEABLE)
            for substring in pairs.values()
        ]
        self._keys = pd.Index(list(pairs), np.int64)
        self.ranks = np.array([*ranks, _WORD_END], np.int32)
        self.pieces = np.array(
            [ids.get(substring, -1) for substring in pairs.values()], np.int32
        )

    def find(
        self, left: np.ndarray, right: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        pair_idx = self._keys.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(is_boundary, _NO_PAIR, pair_idx).astype(np.int32)


def merge_words(
    symbols: np.ndarray, is_word_end: np.ndarray, table: PairTable
) -> np.ndarray:
    """Apply BPE merges and return the piece id starting at each input position, or -1 if none.

    Each pass merges the best-ranked pairs of every word from left to right, then compacts the
    arrays to drop merged symbols and finished words. Words are also split wherever no piece can
    span two adjacent symbols, so long words quickly break into short ones.
    """
    pieces = np.full(len(symbols), -1, np.int32)
    positions = np.arange(len(symbols))
    symbols = symbols.copy()
    pairs = table.find(symbols, np.roll(symbols, -1), is_word_end)
    while len(symbols):
        ranks = table.ranks[pairs]
        ends = np.flatnonzero(ranks == _WORD_END)
        lengths = np.diff(ends, prepend=-1)
        best_ranks = np.repeat(np.minimum.reduceat(ranks, ends - lengths + 1), lengths)
        is_active = best_ranks < _UNMERGEABLE
        finished = np.flatnonzero(~is_active)
        pieces[positions[finished]] = symbols[finished]

        merge_idx = _drop_overlapping_pairs(
            np.flatnonzero((ranks == best_ranks) & is_active)
        )
        merged = table.pieces[pairs[merge_idx]]
        is_word_start = pairs[merge_idx - 1] == _NO_PAIR
        follows_merge = (np.diff(merge_idx, prepend=-3) == 2) & ~is_word_start
        left_symbols = np.where(
            follows_merge, np.roll(merged, 1), symbols[merge_idx - 1]
        )
        left_pairs = table.find(left_symbols, merged, is_word_start)
        right_pairs = table.find(
            merged,
            symbols.take(merge_idx + 2, mode="clip"),
            pairs[merge_idx + 1] == _NO_PAIR,
        )

        # If a merge creates a pair of equal or better rank, defer the word's merges to its right.
        preempts = (
            np.minimum(table.ranks[left_pairs], table.ranks[right_pairs])
            <= best_ranks[merge_idx]
        )
        prior_preemptions = np.cumsum(preempts) - preempts
        is_leftmost = run_starts(np.searchsorted(ends, merge_idx))
        ready = np.flatnonzero(
            prior_preemptions == np.maximum.accumulate(prior_preemptions * is_leftmost)
        )

        merge_idx = merge_idx[ready]
        symbols[merge_idx], pairs[merge_idx] = merged[ready], right_pairs[ready]
        pairs[merge_idx - 1 - follows_merge[ready]] = left_pairs[ready]
        is_active[merge_idx + 1] = False
        remaining = np.flatnonzero(is_active)
        symbols = symbols[remaining]
        pairs = pairs[remaining]
        positions = positions[remaining]
    return pieces


def _drop_overlapping_pairs(indices: np.ndarray) -> np.ndarray:
    """Keep the first, third, etc. index of each consecutive run, as adjacent pairs overlap."""
    run_start = np.maximum.accumulate(indices * (np.diff(indices, prepend=-2) > 1))
    return indices[(indices - run_start) & 1 == 0]

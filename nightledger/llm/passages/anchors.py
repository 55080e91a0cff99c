"""Assign keys to byte windows so that equal windows always share one and adjacent ones usually do.

A window's key is its minimiser: the minimum hash of its k-grams, or anchors (Schleimer, Wilkerson
and Aiken, 2003). Consecutive windows with the same key form a *run*, shuffled as one chunk of text.
"""

from typing import NamedTuple

import numpy as np

from nightledger.llm.support.arrays import sliding_uint64, run_offsets

# Small enough to fit in the CPU cache.
_WINDOWS_PER_CHUNK = 1 << 15
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WindowRuns(NamedTuple):
    keys: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    windows: np.ndarray


def expected_run_length(window_size: int) -> float:
    """Return the expected number of windows per run."""
    return (window_size - _anchor_length(window_size) + 2) / 2


def split_window_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> WindowRuns:
    """Group windows of ``window_size`` bytes into runs, skipping any that cross a text boundary."""
    num_windows = len(data) - window_size + 1
    boundaries = np.union1d(offsets, offsets - window_size + 1)
    keys = [np.empty(0, np.uint64)]
    starts = [np.empty(0, np.int64)]
    for chunk_start in range(0, num_windows, _WINDOWS_PER_CHUNK):
        chunk_end = min(chunk_start + _WINDOWS_PER_CHUNK, num_windows)
        minimisers = _minimisers(
            data[chunk_start : chunk_end + window_size - 1], window_size
        )
        forced_splits = (
            boundaries[slice(*np.searchsorted(boundaries, [chunk_start, chunk_end]))]
            - chunk_start
        )
        splits = np.sort(np.concatenate([run_offsets(minimisers)[:-1], forced_splits]))
        keys.append(minimisers[splits])
        starts.append(chunk_start + splits)
    keys = np.concatenate(keys).view(np.int64)
    starts = np.concatenate(starts)
    run_lengths = np.diff(starts, append=num_windows)
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    is_valid = (run_lengths > 0) & (starts + window_size <= offsets[text_idx + 1])
    return WindowRuns(
        keys[is_valid], text_idx[is_valid], starts[is_valid], run_lengths[is_valid]
    )


def _anchor_length(window_size: int) -> int:
    """Return the anchor length. Shorter anchors give longer runs but more chance matches."""
    return max(window_size * 2 // 5, 1)


def _minimisers(data: np.ndarray, window_size: int) -> np.ndarray:
    anchor_length = _anchor_length(window_size)
    words = sliding_uint64(data) >> 8 * max(8 - anchor_length, 0)
    hashes = np.zeros(len(data) - anchor_length + 1, np.uint64)
    for shift in [*range(0, anchor_length - 8, 8), max(anchor_length - 8, 0)]:
        hashes ^= hashes >> 32
        hashes += words[shift : shift + len(hashes)]
        hashes *= _ODD_MULTIPLIER
    covered = 1
    anchors_per_window = window_size - anchor_length + 1
    while covered < anchors_per_window:
        step = min(covered, anchors_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes

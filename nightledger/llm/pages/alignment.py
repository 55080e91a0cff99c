"""The longest common subsequence of two sequences, in linear memory (Hirschberg, 1975)."""

import numpy as np


def longest_common_subsequence(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sorted indices in ``left`` of a longest common subsequence with ``right``."""
    matched = [np.empty(0, np.int64)]
    stack = [(np.arange(len(left)), right)]
    while stack:
        indices, segment = stack.pop()
        indices, segment = (
            indices[np.isin(left[indices], segment)],
            segment[np.isin(segment, left[indices])],
        )
        prefix_len = _common_prefix_length(left[indices], segment)
        suffix_len = _common_prefix_length(
            left[indices[prefix_len:]][::-1], segment[prefix_len:][::-1]
        )
        matched += [indices[:prefix_len], indices[len(indices) - suffix_len :]]
        indices = indices[prefix_len : len(indices) - suffix_len]
        segment = segment[prefix_len : len(segment) - suffix_len]
        if len(indices) == 1:
            matched.append(indices[np.isin(left[indices], segment)])
        elif len(indices) and len(segment):
            upper, lower = np.array_split(indices, 2)
            split_scores = (
                _lengths(left[upper], segment)
                + _lengths(left[lower][::-1], segment[::-1])[::-1]
            )
            stack += zip(
                (upper, lower), np.split(segment, [split_scores.argmax()]), strict=True
            )
    return np.sort(np.concatenate(matched))


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.append(left[:min_length] != right[:min_length], True).argmax())


def _lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the longest common subsequence length of ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for item in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == item)))
    return row

"""Fixed-depth suffix arrays and their longest previous factors (Crochemore, Ilie, 2008)."""

import numpy as np

from nightledger.llm.support.arrays import sliding_uint64

_BYTE_PLACE_VALUES = np.array([1 << 8 * i for i in range(8)], np.uint64)


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long. Returns the sort order and each suffix's
    longest common prefix (LCP) length with its predecessor, capped at ``depth``. Each pass compares
    eight bytes and re-sorts only the tie groups that differ in those bytes.
    """
    words = sliding_uint64(data).astype(np.uint64)
    order = np.arange(len(starts))
    lcp = np.full(len(starts), depth)
    lcp[:1] = 0
    tied = np.arange(len(starts))
    for offset in range(0, depth, 8):
        excess_bits = 8 * max(offset + 8 - depth, 0)
        keys = words[starts[order[tied]] + offset] >> excess_bits << excess_bits
        same_group = lcp[tied] == depth
        splits = np.flatnonzero(same_group[1:] & (keys[1:] != keys[:-1]))
        if not len(splits):
            continue
        group_ids = np.cumsum(~same_group)
        to_sort = np.flatnonzero(
            np.bincount(group_ids[splits], minlength=group_ids[-1] + 1)[group_ids]
        )
        sorted_idx = to_sort[np.argsort(keys[to_sort])]
        sorted_idx = sorted_idx[np.argsort(group_ids[sorted_idx], kind="stable")]
        order[tied[to_sort]], keys[to_sort] = order[tied[sorted_idx]], keys[sorted_idx]

        splits = np.flatnonzero(same_group[1:] & (keys[1:] != keys[:-1]))
        unmatched_bytes = np.searchsorted(
            _BYTE_PLACE_VALUES, keys[splits] ^ keys[splits + 1], side="right"
        )
        lcp[tied[splits + 1]], same_group[splits + 1] = (
            offset + 8 - unmatched_bytes,
            False,
        )
        tied = tied[same_group | np.append(same_group[1:], False)]
    return order, lcp


def longest_previous_factors(
    data: np.ndarray,
    starts: np.ndarray,
    positions: np.ndarray,
    depth: int,
    min_length: int = 1,
) -> np.ndarray:
    """Return each suffix's longest match length with any suffix at a strictly smaller position.

    The best match is the previous or next smaller position in suffix order. Lengths are capped at
    ``depth``, and those below ``min_length`` are returned as 0.
    """
    order, lcp = sort_suffixes(data, starts, depth)
    ordered_positions = positions[order]
    backward = _previous_smaller_match(ordered_positions, lcp, min_length)
    forward = _previous_smaller_match(
        ordered_positions[::-1], np.roll(lcp, -1)[::-1], min_length
    )[::-1]
    factors = np.empty_like(lcp)
    factors[order] = np.maximum(backward, forward)
    return factors


def _previous_smaller_match(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's match length with the nearest preceding suffix at a smaller position.

    Uses pointer jumping: each suffix follows its target's pointer and tracks the minimum LCP.
    """
    targets = np.arange(len(lcp)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active := active[positions[targets[active]] >= positions[active]]):
        skipped = targets[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        targets[active] = targets[skipped]
        active = active[match_lengths[active] >= min_length]
    return np.where(match_lengths >= min_length, match_lengths, 0)

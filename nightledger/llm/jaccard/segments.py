"""Pigeonhole filter for set similarity joins (Deng, Li, Wen and Feng, 2015).

Shingles are hash-partitioned into segments, and a set's shingles in one segment form a *subset*.
Suppose two sets differ in at most ``d`` shingles, and ``d + 1`` probe units are allocated across
the segments, at most two each. At least one segment then has fewer differences than units: with one
unit the subsets are equal, and with two they are equal after at most one deletion.
"""

from fractions import Fraction
from math import ceil
from typing import NamedTuple

import numpy as np

from nightledger.llm.support.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_offsets,
    splitmix64,
)

# Wider bands over-partition their small sets; narrower ones replicate more sets to the next band.
_BAND_RATIO = Fraction(8, 5)
# Fraction of extra segments above the minimum, which lets a set avoid probing frequent subsets.
_SPARE_SEGMENTS = Fraction(1, 4)
_MAX_SET_SIZE = 2**31


class SegmentedSets(NamedTuple):
    """Shingle sets partitioned into segments.

    Each set is placed in its own size band. Sets near the band's upper bound are also replicated
    to the next band, where they are marked ``is_guest``.
    """

    # One entry per placement, i.e. per (set, band) pair:
    sets: np.ndarray
    is_guest: np.ndarray
    differences: np.ndarray
    # One entry per segment of each placement:
    placements: np.ndarray
    segments: np.ndarray
    keys: np.ndarray
    filled: np.ndarray
    # One entry per shingle of each placement, ordered by segment:
    shingles: np.ndarray


class SizeBands:
    """Ranges of set sizes. All sets in a band are partitioned into the same segments.

    A pair is matched in the band of its larger set, which acts as the probe side.
    """

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        rational_threshold = Fraction(threshold).limit_denominator(10**6)
        self._shared = rational_threshold.numerator
        self._whole = rational_threshold.denominator
        upper_bounds = [1]
        while len(upper_bounds) < 2 or upper_bounds[-2] < _MAX_SET_SIZE:
            upper_bounds.append(
                ceil(upper_bounds[-1] * max(_BAND_RATIO, 1 / rational_threshold))
            )
        self._tops = np.array(upper_bounds)
        min_segments = [self.difference(bound, bound) + 1 for bound in upper_bounds]
        self._segments = np.array(
            [ceil(count * (1 + _SPARE_SEGMENTS)) for count in min_segments]
        )

    def is_similar(self, overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        return overlap * self._whole >= union * self._shared

    def difference(
        self, size: np.ndarray | int, other_size: np.ndarray | int
    ) -> np.ndarray | int:
        """Return the maximum symmetric difference between similar sets of these sizes."""
        return (
            (size + other_size)
            * (self._whole - self._shared)
            // (self._whole + self._shared)
        )

    def segment_counts(self, sizes: np.ndarray) -> np.ndarray:
        return self._segments[np.searchsorted(self._tops, sizes)]

    def place(self, shingles: np.ndarray, offsets: np.ndarray) -> SegmentedSets:
        """Assign sorted sets of shingle hashes to bands and partition them into segments.

        Subset keys are sums of hashes, so deleting a shingle takes a single subtraction.
        """
        sizes = np.diff(offsets)
        primary_bands = np.searchsorted(self._tops, sizes)
        max_match_sizes = sizes * self._whole // self._shared
        primaries = np.flatnonzero(sizes)
        replicas = np.flatnonzero(max_match_sizes > self._tops[primary_bands])
        set_ids = np.concatenate([primaries, replicas])
        is_replica = np.arange(len(set_ids)) >= len(primaries)
        bands = primary_bands[set_ids] + is_replica
        sizes = sizes[set_ids]
        max_diffs = self.difference(
            sizes, np.minimum(max_match_sizes[set_ids], self._tops[bands])
        )

        segment_counts = self._segments[bands]
        shingles = shingles[concat_ranges(offsets[set_ids], sizes)]
        slots = (
            (shingles >> 33).view(np.int64) * np.repeat(segment_counts, sizes)
        ) >> 31
        slots += np.repeat(lengths_to_offsets(segment_counts)[:-1], sizes)
        placement_ids = lengths_to_parent_indices(segment_counts)
        segment_ids = concat_ranges(0, segment_counts)
        keys = splitmix64(bands[placement_ids] << 40 | segment_ids)
        np.add.at(keys, slots, shingles)
        subset_sizes = np.bincount(slots, minlength=len(keys))
        return SegmentedSets(
            set_ids,
            is_replica,
            max_diffs,
            placement_ids,
            segment_ids,
            keys,
            subset_sizes,
            shingles,
        )


def allocate_probes(
    set_ids: np.ndarray,
    units: np.ndarray,
    first_cost: np.ndarray,
    second_cost: np.ndarray,
) -> np.ndarray:
    """Allocate 0, 1 or 2 of a set's probe ``units`` to each segment, minimising candidates.

    All arguments have one entry per segment. The second unit requires the first, so when the
    second is cheaper, both are ranked by their mean cost.
    """
    mean_cost = (first_cost + second_cost) / 2
    unit_costs = np.column_stack(
        [np.minimum(first_cost, mean_cost), np.maximum(second_cost, mean_cost)]
    )
    ranked_segments = np.lexsort((unit_costs.ravel(), np.repeat(set_ids, 2))) // 2
    ranks = concat_ranges(0, np.diff(run_offsets(set_ids[ranked_segments])))
    return np.bincount(
        ranked_segments[ranks < units[ranked_segments]], minlength=len(set_ids)
    )

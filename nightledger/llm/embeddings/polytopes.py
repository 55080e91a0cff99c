"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn, Schmidt, 2015)."""

from dataclasses import dataclass

import numpy as np

from nightledger.llm.support.arrays import splitmix64

# Pad vectors to at least this dimension; fewer allow too few sign flips for a random rotation.
_MIN_DIMENSIONS = 64
# Number of nearest vertices per rotation to consider when generating probes.
_PROBE_VERTICES = 3


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Locality-sensitive hash that buckets vectors by nearest signed axis after random rotations.

    Each of the ``tables`` combines ``rotations`` hashes into one bucket per vector. A vector probes
    its own bucket and the next most likely ones, ``probes`` in total. Each extra rotation reduces
    bucket occupancy by a factor of over 100; more tables or probes increase recall.
    """

    tables: int = 12
    rotations: int = 3
    probes: int = 6
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by (vector, table, probe). Probe 0 is the primary bucket."""
        count, dimensions = vectors.shape
        padded_dimensions = max(1 << (dimensions - 1).bit_length(), _MIN_DIMENSIONS)
        columns = np.zeros((padded_dimensions, count), np.float32)
        columns[:dimensions] = vectors.T
        shape = (self.tables, self.rotations, 3, padded_dimensions, 1)
        flips = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        return np.stack(
            [self._probe(columns, i, flips[i]) for i in range(self.tables)], axis=1
        )

    def _probe(self, columns: np.ndarray, table: int, flips: np.ndarray) -> np.ndarray:
        count = columns.shape[1]
        keys = splitmix64(np.full((count, 1), table))
        costs = np.zeros((count, 1), np.float32)
        for rotation in flips:
            vertices, gaps = _nearest_vertices(_rotate(columns, rotation))
            keys = splitmix64(keys[:, :, None] + vertices[:, None, :]).reshape(
                count, -1
            )
            costs = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(count, -1)
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys = np.take_along_axis(keys, best, 1)
            costs = np.take_along_axis(costs, best, 1)
        return keys


def _rotate(columns: np.ndarray, flips: np.ndarray) -> np.ndarray:
    """Apply three rounds of sign flips and fast Hadamard transforms. All norms scale equally."""
    for signs in flips:
        columns = columns * signs
        for level in range(len(columns).bit_length() - 1):
            upper, lower = columns.reshape(1 << level, 2, -1).swapaxes(0, 1)
            upper += lower
            lower *= -2
            lower += upper
    return columns


def _nearest_vertices(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest vertices (signed axes) and their score gaps to the best one."""
    magnitudes = np.ascontiguousarray(np.abs(columns).T)
    vector_idx = np.arange(columns.shape[1])
    vertices, scores = [], []
    for _ in range(_PROBE_VERTICES):
        axes = magnitudes.argmax(axis=1)
        vertices.append(2 * axes + (columns[axes, vector_idx] < 0))
        scores.append(magnitudes[vector_idx, axes])
        magnitudes[vector_idx, axes] = -1
    gaps = scores[0][:, None] - np.column_stack(scores)
    return np.column_stack(vertices).astype(np.uint64), gaps

"""Minimal perfect hashing of 32-byte digests (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Each level is a bit array. A digest sets the bit it hashes to unless it collides with another
digest, in which case it moves to the next level. Its slot is the rank of its bit, i.e. the number
of set bits before it.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from nightledger.llm.support.arrays import lengths_to_offsets, splitmix64

NO_SLOT = -1

_BITS_PER_DIGEST = 2


class PerfectHash(NamedTuple):
    """Maps ``n`` distinct digests, given as rows of four uint64 words, to slots 0 to ``n - 1``."""

    level_sizes: Sequence[int]
    bits: bytes

    @classmethod
    def build(cls, digests: np.ndarray) -> "PerfectHash":
        levels = []
        while len(digests):
            size = _BITS_PER_DIGEST * len(digests)
            positions = _hash_positions(digests, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            digests = digests[~levels[-1][positions]]
        bits = np.packbits(np.concatenate([np.empty(0, bool), *levels]))
        return cls([len(level) for level in levels], bits.tobytes())

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return the slot of each digest. Unknown digests get an arbitrary slot or ``NO_SLOT``."""
        is_set = np.unpackbits(np.frombuffer(self.bits, np.uint8)).view(bool)
        ranks = lengths_to_offsets(is_set)
        level_offsets = lengths_to_offsets(self.level_sizes)
        slots = np.full(len(digests), NO_SLOT)
        pending = np.arange(len(digests))
        for level, size in enumerate(self.level_sizes):
            positions = level_offsets[level] + _hash_positions(
                digests[pending], level, size
            )
            hits = is_set[positions]
            slots[pending[hits]], pending = ranks[positions[hits]], pending[~hits]
        return slots


def _hash_positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = splitmix64(np.full(len(digests), level))
    for words in digests.T:
        hashes = splitmix64(hashes ^ words)
    return (hashes % size).astype(np.int64)

"""A minimal perfect hash function, based on Limasset et al., "Fast and scalable minimal perfect
hashing for massive key sets" (2017).

Each level is a bitmap with a bit set at every position that exactly one remaining key hashes to;
colliding keys move on to the next level. A key's slot is the rank of its bit, i.e. the number of
set bits before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from storepulse.llm.arrays import lengths_to_offsets, mix64

BITS_PER_KEY = 2
MAX_LEVELS = 200


@dataclass(frozen=True)
class PerfectHash:
    """Maps n distinct keys, given as rows of 64-bit words, to the slots 0 to n - 1."""

    bitmap: bytes
    level_sizes: list[int]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            if len(levels) == MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            size = 64 + BITS_PER_KEY * len(keys)
            positions = _hash_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.concatenate(levels) if levels else np.zeros(0, bool)
        return cls(np.packbits(bits).tobytes(), [len(level) for level in levels])

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot. Keys outside the build set get -1 or another key's slot."""
        bits = np.unpackbits(np.frombuffer(self.bitmap, np.uint8)).view(bool)
        ranks = lengths_to_offsets(bits)
        slots = np.full(len(keys), -1)
        pending, level_offset = np.arange(len(keys)), 0
        for level, size in enumerate(self.level_sizes):
            positions = level_offset + _hash_positions(keys[pending], level, size)
            found = bits[positions]
            slots[pending[found]] = ranks[positions[found]]
            pending = pending[~found]
            level_offset = level_offset + size
        return slots


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = mix64(np.full(len(keys), level + 1, np.uint64))
    for word in keys.T:
        hashes = mix64(hashes ^ word)
    return (hashes % np.uint64(size)).astype(np.int64)

"""A minimal perfect hash function for the digests of one index shard.

Keys are hashed into a bit array with two bits per key. Keys without a collision set their bit, and
colliding keys are retried on a smaller level. A key's slot is the number of set bits before its own,
so n keys map exactly to slots 0 to n - 1, at about 3.3 bits per key (Limasset et al., "Fast and
scalable minimal perfect hashing for massive key sets", 2017).
"""

from dataclasses import dataclass

import numpy as np

NO_SLOT = -1

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash with one bit array per level. Keys are the rows of a uint64 matrix."""

    levels: list[bytes]

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for `keys`, which must be unique."""
        levels = []
        while len(keys):
            n_bits = 8 * (len(keys) // 4 + 1)
            positions = _places(keys, len(levels), n_bits)
            is_collision_free = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(is_collision_free).tobytes())
            keys = keys[~is_collision_free[positions]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to `NO_SLOT` or to another key's slot."""
        slots = np.full(len(keys), NO_SLOT)
        pending, slot_offset = np.arange(len(keys)), 0
        for level, packed in enumerate(self.levels):
            bits = np.unpackbits(np.frombuffer(packed, np.uint8)).astype(bool)
            positions = _places(keys[pending], level, len(bits))
            is_resolved = bits[positions]
            slots[pending[is_resolved]] = (
                slot_offset + np.cumsum(bits)[positions[is_resolved]] - 1
            )
            pending = pending[~is_resolved]
            slot_offset = slot_offset + bits.sum()
        return slots


def _places(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    hashes = np.full(len(keys), level + 1, np.uint64) * _ODD_MULTIPLIER
    for word in keys.T:
        hashes = (hashes ^ word) * _ODD_MULTIPLIER
        hashes ^= hashes >> 32
    return (hashes % n_bits).astype(np.int64)

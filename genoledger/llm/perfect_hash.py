"""A minimal perfect hash of 32-byte digests (Limasset et al., "Fast and scalable minimal perfect hashing", 2017).

Each level is a bit array in which every collision-free digest sets a bit; colliding digests move on to the next
level. A digest's slot is the number of set bits before its own, so n digests fill slots 0 to n - 1 using about three
bits each. An unknown digest maps to an arbitrary slot or to none, so callers must check the value stored in the slot.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from genoledger.llm.batches import byte_view, rehash

_BITS_PER_DIGEST = 2


def unpack_digests(digests: pa.Array) -> np.ndarray:
    """Unpack binary values of concatenated digests into rows of four 64-bit words."""
    return byte_view(digests)[0].view("<u8").reshape(-1, 4)


class PerfectHash(NamedTuple):
    """A minimal perfect hash, stored as the size of each level and the packed bit arrays of all levels."""

    levels: Sequence[int]
    marks: bytes

    @classmethod
    def of(cls, digests: np.ndarray) -> PerfectHash:
        """Build a perfect hash from distinct digests."""
        levels = []
        while len(digests):
            size = _BITS_PER_DIGEST * len(digests)
            positions = _hash_to_positions(digests, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            if not levels[-1].any() and len(np.unique(digests, axis=0)) < len(digests):
                raise ValueError("a perfect hash needs distinct digests")
            digests = digests[~levels[-1][positions]]
        return cls(
            list(map(len, levels)),
            np.packbits(np.concatenate([np.zeros(0, bool), *levels])).tobytes(),
        )

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return the slot of each digest, or -1 if it does not hash to a set bit at any level."""
        bits = np.unpackbits(np.frombuffer(self.marks, np.uint8)).astype(bool)
        ranks = np.cumsum(bits) - 1
        slots = np.full(len(digests), -1)
        pending = np.arange(len(digests))
        level_offset = 0
        for level, size in enumerate(self.levels):
            positions = level_offset + _hash_to_positions(digests[pending], level, size)
            found = bits[positions]
            slots[pending[found]] = ranks[positions[found]]
            pending = pending[~found]
            level_offset = level_offset + size
        return slots


def _hash_to_positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    return (rehash(digests[:, level % 4], np.array([level])) % size).astype(np.int64)

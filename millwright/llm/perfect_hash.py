"""A minimal perfect hash function for 128-bit keys, using about five bits per key.

Implements the method of Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets"
(SEA 2017). Each level is a bit array with a bit set wherever exactly one key hashes; colliding keys fall through
to the next level. A key's slot is the rank of its bit, i.e. the number of set bits before it.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from millwright.llm.words import lengths_to_offsets, mix64

SLOTS_PER_KEY = 2


class PerfectHash(NamedTuple):
    marks: np.ndarray
    marks_before: np.ndarray
    level_bounds: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function from distinct keys, each given as a row of two unsigned 64-bit halves."""
        levels = []
        while len(keys):
            size = -(-SLOTS_PER_KEY * len(keys) // 64) * 64
            positions = _hash_to_slots(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bitmap = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        ).view("<u8")
        ranks = lengths_to_offsets(np.bitwise_count(bitmap)).astype(np.uint32)
        return cls(bitmap, ranks, lengths_to_offsets(list(map(len, levels))))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Map each of the n indexed keys to a unique slot in [0, n). Unknown keys map to an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, end) in enumerate(pairwise(self.level_bounds.tolist())):
            word_indices, bit_offsets = np.divmod(
                start + _hash_to_slots(keys[pending], level, end - start), 64
            )
            words = self.marks[word_indices]
            bit_masks = np.uint64(1) << bit_offsets.astype(np.uint64)
            found = words & bit_masks != 0
            slots[pending[found]] = (
                self.marks_before[word_indices]
                + np.bitwise_count(words & (bit_masks - 1))
            )[found]
            pending = pending[~found]
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(mix64(keys[:, 0] + np.uint64(level)) + keys[:, 1]) % size).astype(
        np.int64
    )

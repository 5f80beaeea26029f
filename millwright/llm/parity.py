"""Parity sketches of hashed token sets, and similarity filters built on them that have no false negatives.

Each token is XORed into a bucket chosen by its hash. Tokens shared by two sets cancel out, so the Hamming distance
between their sketches is a lower bound on the size of their symmetric difference. One-bit buckets give a compact
filter for candidate pairs. 64-bit buckets, called blocks, give join keys: if there are more blocks than differing
tokens, some blocks must match by the pigeonhole principle.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from millwright.llm.words import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

BAND_MASK = 0x3F
BLOCKS_PER_KEY = 1.25
SPARE_BLOCK_RATIO = 0.3


@dataclass(frozen=True)
class Threshold:
    """Jaccard threshold as an exact fraction. Two sets are similar if ``whole * intersection >= part * union``."""

    part: int
    whole: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(*Fraction(str(similarity)).as_integer_ratio())

    def halfway(self) -> "Threshold":
        """Return the threshold that allows half the Jaccard distance.

        By the triangle inequality, sets that meet it against a common pivot are similar to each other.
        """
        return Threshold(self.part + self.whole, 2 * self.whole)

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        return bool(
            self.allows(
                len(np.setxor1d(left, right, assume_unique=True)),
                len(left) + len(right),
            )
        )

    def least_partner(self, size: int) -> int:
        return -(-size * self.part // self.whole)

    def most_different(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and any similar set."""
        return size * (self.whole - self.part) // self.part

    def allows(self, difference: np.ndarray, combined_sizes: np.ndarray) -> np.ndarray:
        return difference * (self.whole + self.part) <= combined_sizes * (
            self.whole - self.part
        )

    def spare_keys(self, size: int) -> int:
        """Return how many join keys a set emits beyond those required by the pigeonhole principle."""
        return math.ceil(SPARE_BLOCK_RATIO * self.most_different(size))

    def keys_to_post(self, size: int) -> int:
        return self.most_different(size) + 1 + self.spare_keys(size)


def compute_block_keys(tokens: np.ndarray, threshold: Threshold) -> np.ndarray:
    """Return the join keys of a non-empty set, with the size band encoded in the ``BAND_MASK`` bits.

    Sizes with the same bit length form a band, and a pair is joined in the band of its smaller set. In each band,
    a set emits the blocks that contain the most tokens. Equal blocks are ranked consistently across sets, so two
    similar sets share at least one more key than the smaller set's number of spare keys.
    """
    size, keys = len(tokens), []
    for band in range(
        threshold.least_partner(size).bit_length(), size.bit_length() + 1
    ):
        n_blocks = math.ceil(BLOCKS_PER_KEY * threshold.keys_to_post((1 << band) - 1))
        block_indices = (((tokens >> 32) * n_blocks) >> 32).astype(np.intp)
        sketch = np.zeros(n_blocks, np.uint64)
        np.bitwise_xor.at(sketch, block_indices, tokens)
        top_blocks = np.argsort(
            -np.bincount(block_indices, minlength=n_blocks), kind="stable"
        )[: threshold.keys_to_post(size)]
        keys.append(
            mix64(sketch[top_blocks] + top_blocks.astype(np.uint64) * GOLDEN_RATIO_64)
            & ~np.uint64(BAND_MASK)
            | band
        )
    return np.concatenate(keys).view(np.int64)


class SketchedSets:
    """A bounded collection of non-empty sets, with precomputed bit sketches for pairwise comparison."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray, threshold: Threshold):
        self._threshold = threshold
        self._sizes = sizes
        self._bounds = lengths_to_offsets(sizes)
        vocabulary, self._codes = np.unique(tokens, return_inverse=True)
        self._marked = np.zeros(len(vocabulary), np.int32)
        # Allocate eight bits per token that may differ, so that few differences collide and cancel out.
        n_words = threshold.most_different(int(sizes.max())) // 8 + 1
        self._sketches = np.zeros((len(sizes), n_words), np.uint64)
        sketch_indices = np.repeat(np.arange(len(sizes)), sizes), (
            (tokens >> 6) % n_words
        ).astype(np.intp)
        np.bitwise_xor.at(self._sketches, sketch_indices, np.uint64(1) << (tokens & 63))

    def similar(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates similar to the query set, prefiltered by Hamming distance and then verified exactly."""
        combined_sizes = self._sizes[query_idx] + self._sizes[candidates]
        hamming = np.bitwise_count(
            self._sketches[candidates] ^ self._sketches[query_idx]
        ).sum(axis=1, dtype=np.int64)
        passes_filter = self._threshold.allows(hamming, combined_sizes)
        candidates = candidates[passes_filter]
        combined_sizes = combined_sizes[passes_filter]
        if not len(candidates):
            return candidates
        query_codes = self._codes[self._bounds[query_idx] : self._bounds[query_idx + 1]]
        sizes = self._sizes[candidates]
        self._marked[query_codes] = 1
        intersection_sizes = np.add.reduceat(
            self._marked[self._codes[concat_ranges(self._bounds[candidates], sizes)]],
            lengths_to_offsets(sizes)[:-1],
        )
        self._marked[query_codes] = 0
        return candidates[
            self._threshold.allows(
                combined_sizes - 2 * intersection_sizes, combined_sizes
            )
        ]

"""Vectorized tokenization and hashing of text batches, using flat arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

NON_LETTER_PATTERN = r"[^\p{L}\p{M}]+"
NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text ``i`` consists of ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a flat array with a 64-bit hash for each word of each text."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def hashes_by_text(self) -> list[np.ndarray]:
        return np.split(self.hashes(), self.bounds[1:-1])


def split_on_whitespace(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace, dropping empty tokens. A null text yields no tokens."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.values.dictionary_encode()
    empty_indices = np.flatnonzero(pc.binary_length(tokens.values).to_numpy() == 0)
    offsets = tokens.offsets.to_numpy()
    return EncodedWords(
        encoded.dictionary,
        np.delete(encoded.indices.to_numpy(), empty_indices),
        offsets - empty_indices.searchsorted(offsets),
    )


def split_normalized_words(
    texts: pa.Array, separator_pattern: str = NON_ALPHANUMERIC_PATTERN
) -> EncodedWords:
    """Split texts into lowercase words without punctuation or symbols.

    The regex runs only once per distinct whitespace-delimited token.
    """
    tokens = split_on_whitespace(texts)
    subtokens = split_on_whitespace(
        pc.replace_substring_regex(
            pc.utf8_lower(tokens.vocabulary), separator_pattern, " "
        )
    )
    counts = np.diff(subtokens.bounds)[tokens.codes]
    codes = subtokens.codes[concat_ranges(subtokens.bounds[tokens.codes], counts)]
    return EncodedWords(
        subtokens.vocabulary, codes, lengths_to_offsets(counts)[tokens.bounds]
    )


def hash_ngrams(hashes: np.ndarray, offsets: tuple[int, ...] | range) -> np.ndarray:
    """Hash the words at ``offsets`` from each start position: (0, 1) gives bigrams, and (0, 2) skips one word."""
    count = max(len(hashes) - offsets[-1], 0)
    ngrams = np.full(count, offsets[-1], np.uint64)
    for offset in offsets:
        ngrams *= GOLDEN_RATIO_64
        ngrams += hashes[offset : offset + count]
    return mix64(ngrams)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate like ``np.unique``, but always by sorting, which is faster for the hashes of a single text."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])

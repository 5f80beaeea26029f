"""Tokenize full texts with a ``tokenizers`` library file, caching the token ids of each distinct word."""

import os
import sys
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from millwright.llm.words import utf8_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
CACHE_BYTES = 48 * 1024 * 1024
WORDS_PER_CALL = 64
# Synthetic text covering every kind of word boundary where a tokenizer might use context across whitespace.
PROBE_TEXT = "It's  one, 2 or 34.\n\nThen\tΟΔΟΣ é ́x ! \n (a)\r\n'll end "


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file, which must be the same on every node."""
    return os.path.join(tokenizer_dir or os.environ[TOKENIZER_DIR_ENV_VAR], filename)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Most tokenizers never merge across the start of a whitespace run, so texts are split there and each word's
    token ids are cached, up to ``CACHE_BYTES`` in total. Falls back to encoding whole texts if word-level
    encoding gives different ids for ``PROBE_TEXT``.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.dtype = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._separator = min(
            (
                (token_id, token.content)
                for token_id, token in added_tokens.items()
                if token.special
            ),
            default=None,
        )
        self._known = pa.array([], pa.string())
        self._known_ids = self._encode_each(self._known)
        probe = pa.array([PROBE_TEXT])
        self._by_word = (
            self._encode_words(_pretokenize(probe)[0]).values
            == self._encode_each(probe).values
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets delimiting the texts."""
        texts = texts.fill_null("").cast(pa.string())
        if self._by_word:
            words, word_bounds = _pretokenize(texts)
            dict_encoded = words.dictionary_encode()
            id_lists = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
            bounds = id_lists.offsets.to_numpy()[word_bounds]
        else:
            id_lists = self._encode_each(texts)
            bounds = id_lists.offsets.to_numpy()
        return np.insert(
            id_lists.values.to_numpy(), bounds[1:], end_id
        ), bounds + np.arange(len(bounds))

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words in the cache, encoding only the cache misses."""
        cache_to_input = (
            pc.index_in(self._known, value_set=words).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(cache_to_input >= 0)
        result_indices = np.full(len(words), -1)
        result_indices[cache_to_input[hit_indices]] = np.arange(len(hit_indices))
        miss_indices = np.flatnonzero(result_indices < 0)
        result_indices[miss_indices] = len(hit_indices) + np.arange(len(miss_indices))

        new_words = words.take(miss_indices)
        new_ids = self._encode_words(new_words)
        if self._known.nbytes + self._known_ids.nbytes < CACHE_BYTES:
            self._known = pa.concat_arrays([self._known, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return pa.concat_arrays([self._known_ids.take(hit_indices), new_ids]).take(
            result_indices
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches delimited by a special token. Equivalent to ``_encode_each`` at half the cost."""
        if self._separator is None or not len(words):
            return self._encode_each(words)
        separator_id, separator = self._separator
        batch_offsets = np.append(
            np.arange(0, len(words), WORDS_PER_CALL), len(words)
        ).astype(np.int32)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(batch_offsets, words), separator
        )
        ids = self._encode_each(
            pc.binary_join_element_wise(joined, "", separator)
        ).values.to_numpy()
        separator_positions = np.flatnonzero(ids == separator_id)
        if len(separator_positions) != len(words):
            return self._encode_each(words)
        bounds = np.append(
            0, separator_positions - np.arange(len(separator_positions))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(bounds, np.delete(ids, separator_positions))

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        def encode_text(text: bytes) -> np.ndarray:
            [encoding] = self._tokenizer.encode_batch_fast(
                [text.decode(errors="replace")], add_special_tokens=False
            )
            return np.array(encoding.ids, self.dtype)

        return pa.array(
            map(encode_text, texts.cast(pa.binary()).to_pylist()),
            pa.list_(pa.from_numpy_dtype(self.dtype)),
        )


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> Encoder:
    """Return this Python worker's single-threaded encoder, whose word cache is reused across tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each whitespace run that starts with an ASCII byte. Return the words and per-text word offsets."""
    data, text_bounds = utf8_bytes(texts)
    whitespace_positions = np.flatnonzero(
        (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        whitespace_positions[
            ~_whitespace_end_byte_mask()[data[whitespace_positions - 1]]
        ]
    ] = True
    is_boundary[text_bounds] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, word_offsets.searchsorted(text_bounds)


@cache
def _whitespace_end_byte_mask() -> np.ndarray:
    """Return a mask of the byte values that end the UTF-8 encoding of any whitespace character."""
    last_bytes = [
        char.encode()[-1]
        for char in filter(str.isspace, map(chr, range(sys.maxunicode)))
    ]
    return np.isin(np.arange(256), last_bytes)

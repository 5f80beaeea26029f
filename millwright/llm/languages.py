"""Language identification that models each document as a mixture of languages.

Each language is a distribution over hashed byte n-grams, and a word's likelihood is computed from its n-grams.
Expectation-maximisation estimates the language proportions of a document's words, and a language is added to
the document's set only if it improves the likelihood by more than a penalty. The approach follows Lui, Lau
and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (TACL 2014).
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.tasks import (
    Batches,
    split_batches,
    map_batches,
    with_computed_columns,
)
from millwright.llm.words import (
    NON_LETTER_PATTERN,
    hash_ngrams,
    split_normalized_words,
    utf8_bytes,
)
from millwright.operators.staging import stage

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3, 4)
SMOOTHING = 0.05
# The model stores one value per language and bucket. Larger models are rejected rather than broadcast.
MAX_MATRIX_CELLS = 1 << 25
MAX_BUFFERED_LANGUAGES = 32
TOLERANCE = 1e-3
MAX_ITERATIONS = 100
PREDICTION_COLUMNS = "lang_pred string, score double, languages array<struct<lang: string, proportion: double>>"


class LanguageModel(NamedTuple):
    languages: list[str]
    bits: int
    log_probabilities: np.ndarray

    def likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return a word-by-language matrix of likelihoods, relative to each word's most likely language.

        Every byte appears in n-grams of each order, so log-likelihoods are divided by the number of orders.
        """
        word_indices, buckets = _hash_ngrams(words, self.bits)
        log_likelihoods = np.empty((len(words), len(self.languages)), np.float32)
        for language_idx, log_probs in enumerate(self.log_probabilities):
            log_likelihoods[:, language_idx] = np.bincount(
                word_indices, log_probs[buckets], len(words)
            ) / len(NGRAM_ORDERS)
        return np.exp(
            np.maximum(
                log_likelihoods - log_likelihoods.max(axis=1, keepdims=True), -30
            )
        )


def train_language_model(docs: DataFrame, bits: int = 17) -> LanguageModel:
    """Train a model from n-gram counts over the full ``text`` of labelled rows, with 2^``bits`` buckets per language.

    Rows with a null ``lang`` or no letters are ignored. Duplicate rows are counted separately.
    """
    labelled = docs.select("text", F.col("lang").cast("string")).dropna()
    partial_counts = map_batches(
        labelled, partial(_count_ngrams, bits), "lang string, bucket long, count double"
    )
    counts = stage(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    )
    max_languages = MAX_MATRIX_CELLS >> bits
    languages = sorted(
        row.lang for row in counts.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"a model of {bits} bits holds {max_languages} languages; use fewer bits"
        )

    count_table = counts.toArrow()
    count_matrix = np.zeros((len(languages), 1 << bits), np.float32)
    language_indices = pc.index_in(
        count_table["lang"], value_set=pa.array(languages, pa.string())
    ).to_numpy()
    count_matrix[language_indices, count_table["bucket"].to_numpy()] = count_table[
        "count"
    ].to_numpy()
    # Unlike additive smoothing, interpolating with a uniform distribution is independent of a language's sample size.
    probabilities = (1 - SMOOTHING) * count_matrix / count_matrix.sum(
        axis=1, keepdims=True
    ) + SMOOTHING / (1 << bits)
    return LanguageModel(languages, bits, np.log(probabilities))


def with_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 4.0
) -> DataFrame:
    """Add ``languages`` (by descending proportion), ``lang_pred`` (the top language) and ``score`` (its proportion).

    Each additional language must improve the log-likelihood by ``penalty`` times the log of the word count.
    The prediction is ``und`` with a score of 0 if the text is null or has no letters, or if the model is empty.
    Ties are broken by language name. Only ``text`` is read, all rows are kept, and existing columns with the
    same names as the three outputs are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        lambda texts: _predict(broadcast_model.value, penalty, texts),
        PREDICTION_COLUMNS,
        "text",
    )


def fit_mixture(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit a mixture of languages (columns) to words (rows) with EM. Return the proportions and log-likelihood."""
    n_words, n_languages = likelihoods.shape
    proportions = np.full(n_languages, 1 / n_languages, np.float32)
    for _ in range(MAX_ITERATIONS):
        previous = proportions
        proportions = (
            proportions * ((1 / (likelihoods @ proportions)) @ likelihoods) / n_words
        )
        if np.abs(proportions - previous).max() < TOLERANCE:
            break
    return proportions, np.log(likelihoods @ proportions).sum(dtype=np.float64)


def select_languages(
    likelihoods: np.ndarray, penalty: float
) -> list[tuple[int, float]]:
    """Select languages greedily by penalised likelihood. Return (index, proportion) pairs, largest proportion first.

    The search starts from the most likely single language and tries the rest in order of weight in the full mixture.
    The full mixture's likelihood is an upper bound, so the search stops immediately for most documents.
    """
    min_gain = penalty * np.log(len(likelihoods) + 1)
    monolingual_scores = np.log(likelihoods).sum(axis=0, dtype=np.float64)
    selected = [int(monolingual_scores.argmax())]
    proportions = np.ones(1)
    best_score = monolingual_scores.max()
    full_proportions, upper_bound = fit_mixture(likelihoods)
    for language_idx in np.argsort(-full_proportions, kind="stable").tolist():
        if upper_bound - best_score <= min_gain:
            break
        if language_idx not in selected:
            candidate_proportions, score = fit_mixture(
                likelihoods[:, [*selected, language_idx]]
            )
            if score - best_score > min_gain:
                selected = [*selected, language_idx]
                proportions = candidate_proportions.astype(np.float64)
                best_score = score
    return sorted(
        zip(selected, (proportions / proportions.sum()).tolist(), strict=True),
        key=lambda pair: -pair[1],
    )


def _predict(model: LanguageModel, penalty: float, texts: pa.Array) -> dict:
    mixtures = [[] for _ in range(len(texts))]
    if model.languages:
        words = split_normalized_words(texts, NON_LETTER_PATTERN)
        likelihoods = model.likelihoods(words.vocabulary)
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_pylist()
        for doc_idx, (start, end) in enumerate(pairwise(words.bounds.tolist())):
            if has_letter[doc_idx] and end > start:
                selected = select_languages(
                    likelihoods.take(words.codes[start:end], axis=0), penalty
                )
                mixtures[doc_idx] = [
                    (model.languages[language_idx], proportion)
                    for language_idx, proportion in selected
                ]
    labels, scores = zip(
        *(mixture[0] if mixture else (UNDETERMINED, 0.0) for mixture in mixtures),
        strict=True,
    )
    return {"lang_pred": labels, "score": scores, "languages": mixtures}


def _hash_ngrams(words: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of every n-gram, after padding each word with a space on both sides."""
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    )
    byte_to_word = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))
    word_indices, buckets = [], []
    for order in NGRAM_ORDERS:
        hashes = hash_ngrams(data, range(order))
        within_word = byte_to_word[: len(hashes)] == byte_to_word[order - 1 :]
        word_indices.append(byte_to_word[: len(hashes)][within_word])
        buckets.append((hashes[within_word] >> (64 - bits)).astype(np.int32))
    return np.concatenate(word_indices), np.concatenate(buckets)


def _count_ngrams(bits: int, batches: Batches) -> Iterator[dict]:
    counts = defaultdict(lambda: np.zeros(1 << bits))

    def flush_counts() -> Iterator[dict]:
        while counts:
            language, bucket_counts = counts.popitem()
            buckets = np.flatnonzero(bucket_counts)
            yield {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "count": bucket_counts[buckets],
            }

    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            for chunk in split_batches(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                words = split_normalized_words(chunk["text"], NON_LETTER_PATTERN)
                word_indices, ngram_buckets = _hash_ngrams(words.vocabulary, bits)
                word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                counts[language] += np.bincount(
                    ngram_buckets, word_counts[word_indices], 1 << bits
                )
            if len(counts) > MAX_BUFFERED_LANGUAGES:
                yield from flush_counts()
    yield from flush_counts()

"""A sparse toxicity classifier: logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", KDD 2013),
which uses per-coordinate learning rates and keeps a weight at exactly zero until its accumulated gradient exceeds the
L1 penalty. Training runs in two passes. Each splits all labelled rows into shuffled blocks of bounded size, fits the
blocks independently, and averages their weights in Spark:

1. Feature selection: a fit on all features with a strong L1 penalty selects those that are predictive within a block.
   Global word counts add the indicator words that are too rare to be selected this way.
2. Refit: a fit on only the selected features with a weak L1 penalty produces the final weights. It removes the
   shrinkage of the first pass, and leaves a word at zero if it only co-occurs with stronger features. The bias is
   fixed, so rows without a selected feature have no effect and are excluded from the blocks.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import sum_columns, total
from millwright.llm.rows import text_or_empty
from millwright.llm.tasks import (
    Batches,
    split_batches,
    map_batches,
    chunk_slices,
    ship_package,
    with_computed_columns,
)
from millwright.llm.words import (
    lengths_to_offsets,
    hash_ngrams,
    split_normalized_words,
    sorted_distinct,
)
from millwright.operators.lookups import join_lookup
from millwright.operators.staging import stage, stage_with_metrics

# Unigrams, bigrams, and skip-grams that skip one or two words.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))
BLOCK_BYTES = 8 * 1024 * 1024
ROW_BYTES = 100
# Per-row overhead in the refit, excluding features. It also caps the number of optimiser steps per task.
SELECTED_ROW_BYTES = 512
FEATURE_BYTES = 8
# Assumed toxic rate of rows containing an indicator word, tested against the base rate of all rows.
INDICATOR_TOXIC_RATIO = 0.9
WEIGHT_COLUMNS = "feature long, weight double, uses long"


@dataclass(frozen=True)
class Ftrl:
    """The FTRL-Proximal optimiser and its hyperparameters.

    A coordinate's learning rate is ``alpha / (beta + sqrt(n))``, where n is the sum of its squared gradients. Its L1
    penalty is ``l1 + l1_growth * sqrt(rows with the feature)``, which scales with the gradient noise of a neutral word.
    The loss assumes that a ``label_noise`` fraction of the labels is wrong, to avoid overfitting to mislabelled rows.
    The bias is initialised to ``first_bias`` if set, and otherwise to the log-odds of the labels.
    """

    alpha: float = 4.0
    beta: float = 1.0
    bias_alpha: float = 0.3
    l1: float = 2.0
    l1_growth: float = 1.5
    label_noise: float = 0.12
    epochs: int = 8
    first_bias: float | None = None

    def relaxed(self, bias: float) -> "Ftrl":
        """Return refit settings: a fixed bias and weaker regularisation, as the selected features are too few to overfit."""
        return replace(
            self,
            first_bias=bias,
            bias_alpha=0.0,
            l1=self.l1 / 2,
            l1_growth=0.0,
            label_noise=1e-6,
        )

    def fit(
        self, rows: list[np.ndarray], labels: np.ndarray, feature_counts: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Fit the bias and weights, given each row's feature indices and label and each feature's row count."""
        z = np.zeros(len(feature_counts))
        n = np.zeros(len(feature_counts))
        l1 = self.l1 + self.l1_growth * np.sqrt(feature_counts)
        base_rate = (labels.sum() + 1) / (len(labels) + 2)
        noise = min(self.label_noise, base_rate, 1 - base_rate)
        bias = (
            math.log(base_rate / (1 - base_rate))
            if self.first_bias is None
            else self.first_bias
        )
        bias_n = 0.0
        for row, label in list(zip(rows, labels.tolist(), strict=True)) * self.epochs:
            sqrt_n = np.sqrt(n[row])
            weights = self._weights(z[row], sqrt_n, l1[row])
            prob = float(_sigmoid(bias + weights.sum()))
            likelihood = 1 - noise if label else noise
            gradient = prob - likelihood * prob / (
                likelihood * prob + (1 - likelihood) * (1 - prob)
            )
            n[row] += gradient**2
            z[row] += gradient - (np.sqrt(n[row]) - sqrt_n) / self.alpha * weights
            bias_n += gradient**2
            bias -= self.bias_alpha * gradient / (self.beta + math.sqrt(bias_n))
        return bias, self._weights(z, np.sqrt(n), l1)

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray, l1: np.ndarray) -> np.ndarray:
        return (
            np.copysign(np.maximum(np.abs(z) - l1, 0), -z)
            * self.alpha
            / (self.beta + sqrt_n)
        )


class ToxicityModel(NamedTuple):
    """A fitted model: the bias, and the non-zero weights with their 64-bit feature hashes."""

    bias: float
    features: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        indices, offsets = _find_feature_indices(self.features, extract_features(texts))
        row_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
        return _sigmoid(
            self.bias + np.bincount(row_ids, self.weights[indices], len(texts))
        )


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``text`` and ``toxic`` for each labelled document. A document is toxic if any of its labels is."""
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    return join_lookup(docs.select("doc_id", "text"), doc_labels, ["doc_id"]).select(
        "text", "toxic"
    )


def train_toxicity_model(
    examples: DataFrame,
    optimiser: Ftrl = Ftrl(),
    max_weights: int = 1 << 20,
    block_bytes: int = BLOCK_BYTES,
) -> ToxicityModel:
    """Train on every row with a ``toxic`` label. ``max_weights`` caps the model size, at 16 bytes per weight.

    Null texts are treated as empty. Texts are deduplicated by majority label, with ties resolved as toxic.
    If there are no labelled rows, the model scores every text 0.5.
    """
    labelled = examples.select(
        text_or_empty(), (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    deduped = stage_with_metrics(
        labelled.groupBy("text").agg((F.avg("toxic") >= 0.5).alias("toxic")),
        bytes=total(F.octet_length("text") + F.lit(ROW_BYTES).cast("long")),
    )
    hashed = deduped.frame.withColumn("mix", F.xxhash64("text"))
    ship_package(examples.sparkSession)
    initial_model = _fit_and_average(
        hashed,
        partial(_fit_text_block, optimiser),
        deduped.metrics["bytes"] // block_bytes + 1,
        max_weights,
    )
    selected = np.union1d(
        initial_model.features, _find_indicator_words(hashed, max_weights)
    )

    select_features = partial(
        _keep_selected_features, examples.sparkSession.sparkContext.broadcast(selected)
    )
    feature_rows = stage_with_metrics(
        with_computed_columns(hashed, select_features, "features array<long>", "text")
        .drop("text")
        .where(F.size("features") > 0),
        bytes=total(
            F.size("features").cast("long") * FEATURE_BYTES + SELECTED_ROW_BYTES
        ),
    )
    refit_block = partial(_fit_feature_block, optimiser.relaxed(initial_model.bias))
    refitted_model = _fit_and_average(
        feature_rows.frame,
        refit_block,
        feature_rows.metrics["bytes"] // block_bytes + 1,
        max_weights,
    )
    return refitted_model._replace(bias=initial_model.bias)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability that the full ``text`` is toxic.

    All rows are kept and no other column is read. A null or empty text is scored using only the bias.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        lambda texts: {"score": broadcast_model.value.scores(texts)},
        "score double",
        "text",
    )


def extract_features(texts: pa.Array) -> list[np.ndarray]:
    """Return the distinct feature hashes of each text."""
    return [
        sorted_distinct(
            np.concatenate(
                [hash_ngrams(word_hashes, offsets) for offsets in NGRAM_OFFSETS]
            ).view(np.int64)
        )
        for chunk in chunk_slices(texts)
        for word_hashes in split_normalized_words(texts[chunk]).hashes_by_text()
    ]


def _find_feature_indices(
    features: np.ndarray, rows: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Look up each row's hashes in ``features`` and return the flattened indices of the matches with row offsets."""
    indices = (
        pc.index_in(np.concatenate(rows), value_set=pa.array(features))
        .fill_null(-1)
        .to_numpy()
    )
    matched = np.flatnonzero(indices >= 0)
    return indices[matched].astype(np.intp), matched.searchsorted(
        lengths_to_offsets(list(map(len, rows)))
    )


def _fit_and_average(
    df: DataFrame,
    fit_block: Callable[[pa.Table], pa.Table],
    n_blocks: int,
    max_weights: int,
) -> ToxicityModel:
    """Fit each block, average the weights, and keep those with the largest magnitude.

    Each block's contribution is weighted by its number of rows containing the feature.
    """
    blocks = df.withColumn("block", F.pmod("mix", F.lit(n_blocks))).groupBy("block")
    block_weights = blocks.applyInArrow(
        lambda block: fit_block(block.sort_by("mix")), WEIGHT_COLUMNS
    )
    mean_weights = block_weights.groupBy("feature").agg(
        (F.sum(F.col("weight") * F.col("uses")) / F.sum("uses")).alias("weight")
    )
    ranked = mean_weights.where(F.col("weight") != 0).orderBy(
        F.col("feature").isNotNull(), -F.abs("weight"), "feature"
    )
    top_weights = ranked.limit(max_weights + 1).toArrow()
    bias = top_weights.filter(pc.is_null(top_weights["feature"]))
    weights = top_weights.drop_null()[:max_weights]
    return ToxicityModel(
        sum(bias["weight"].to_pylist()),
        weights["feature"].to_numpy(),
        weights["weight"].to_numpy(),
    )


def _fit_text_block(optimiser: Ftrl, block: pa.Table) -> pa.Table:
    """Fit a block of raw texts and return the non-zero weights. Features in fewer than two rows are ignored."""
    rows = extract_features(block["text"].combine_chunks())
    hashes = np.concatenate(rows)
    hashes.sort()
    features = sorted_distinct(hashes[1:][hashes[1:] == hashes[:-1]])
    del hashes
    return _fit_weights(
        optimiser, block, features, *_find_feature_indices(features, rows)
    ).filter(pc.field("weight") != 0)


def _fit_feature_block(optimiser: Ftrl, block: pa.Table) -> pa.Table:
    """Fit a block of selected features. Zero weights are kept so that they count in the average across blocks."""
    features, indices = np.unique(
        pc.list_flatten(block["features"]).to_numpy(), return_inverse=True
    )
    return _fit_weights(
        optimiser,
        block,
        features,
        indices,
        lengths_to_offsets(pc.list_value_length(block["features"])),
    )


def _fit_weights(
    optimiser: Ftrl,
    block: pa.Table,
    features: np.ndarray,
    indices: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    """Return the fitted ``weight`` and row count (``uses``) of each ``feature``. The bias row has a null feature."""
    feature_counts = np.bincount(indices, minlength=len(features))
    bias, weights = optimiser.fit(
        np.split(indices, offsets[1:-1]), block["toxic"].to_numpy(), feature_counts
    )
    weight_table = pa.table(
        {"feature": features, "weight": weights, "uses": feature_counts}
    )
    return pa.concat_tables(
        [
            pa.Table.from_pylist(
                [{"weight": bias, "uses": len(block)}], weight_table.schema
            ),
            weight_table,
        ]
    )


def _keep_selected_features(selected: Broadcast, texts: pa.Array) -> dict:
    indices, offsets = _find_feature_indices(selected.value, extract_features(texts))
    return {
        "features": pa.ListArray.from_arrays(
            offsets.astype(np.int32), selected.value[indices]
        )
    }


def _find_indicator_words(examples: DataFrame, max_words: int) -> np.ndarray:
    """Return the feature hashes of words that occur almost exclusively in toxic rows.

    To correct for multiple testing, the likelihood ratio of a word's labels must exceed the number of recurring
    words. This keeps the expected number of false positives below one for any vocabulary size.
    """
    partial_counts = map_batches(
        examples, _count_words, "word long, rows long, toxic long"
    )
    row_count = F.col("rows")
    toxic_count = F.col("toxic")
    is_total = F.col("word").isNull()
    counts = stage_with_metrics(
        partial_counts.groupBy("word")
        .agg(*sum_columns("rows", "toxic"))
        .where(is_total | (row_count > 1)),
        n_words=F.count("*"),
        n_rows=total(F.when(is_total, row_count)),
        n_toxic=total(F.when(is_total, toxic_count)),
    )
    base_rate = (counts.metrics["n_toxic"] + 1) / (counts.metrics["n_rows"] + 2)
    log_ratio = toxic_count * math.log(INDICATOR_TOXIC_RATIO / base_rate) + (
        row_count - toxic_count
    ) * math.log((1 - INDICATOR_TOXIC_RATIO) / (1 - base_rate))
    indicators = counts.frame.where(
        ~is_total & (log_ratio > math.log1p(counts.metrics["n_words"]))
    )
    return (
        indicators.orderBy(-log_ratio, "word")
        .limit(max_words)
        .toArrow()["word"]
        .to_numpy()
    )


def _count_words(batches: Batches) -> Iterator[dict]:
    """Count the rows and toxic rows containing each word. Batch totals are emitted with a null word."""
    for batch in split_batches(batches):
        hashes_by_text, labels = split_normalized_words(
            batch["text"]
        ).hashes_by_text(), batch["toxic"].to_numpy(zero_copy_only=False)
        rows = [
            sorted_distinct(hash_ngrams(word_hashes, NGRAM_OFFSETS[0]).view(np.int64))
            for word_hashes in hashes_by_text
        ]
        encoded = pa.array(np.concatenate(rows)).dictionary_encode()
        words = encoded.dictionary
        codes = encoded.indices.to_numpy()
        toxic_counts = np.bincount(
            codes[np.repeat(labels, list(map(len, rows)))], minlength=len(words)
        )
        yield {
            "word": words,
            "rows": np.bincount(codes, minlength=len(words)),
            "toxic": toxic_counts,
        }
        yield {"word": [None], "rows": [len(rows)], "toxic": [labels.sum()]}


def _sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)

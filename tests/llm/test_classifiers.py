"""Accuracy tests for the language identification and toxicity classifiers on held-out data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from millwright.llm import document_languages, toxicity_scores
from millwright.llm.languages import fit_mixture, train_language_model, with_languages
from millwright.llm.queries import read_table
from millwright.llm.toxicity import join_labels, train_toxicity_model, with_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)

# Three synthetic languages; the first two share an alphabet.
LANGUAGES = {
    "aa": "ka ri to mu ne sa".split(),
    "bb": "ak ir ot um en st".split(),
    "cc": "да не ко ви ло".split(),
}
# Placeholder words for insults.
INSULTS = ["blargh", "snork", "grumph"]


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (generate_text(seed, 80, LANGUAGES[lang]), lang)
        for lang in LANGUAGES
        for seed in range(10)
    ]
    edge_cases = [(None, "aa"), ("kari", None), ("12", "dd"), rows[0]]
    return train_language_model(
        spark.createDataFrame(rows + edge_cases, ["text", "lang"])
    )


def test_expectation_maximisation_recovers_mixture_proportions():
    likelihoods = np.array(
        [[1, 1e-6]] * 30 + [[1e-6, 1]] * 10 + [[1, 1]] * 20, np.float32
    )
    assert fit_mixture(likelihoods)[0] == pytest.approx([0.75, 0.25], abs=0.01)


def test_detects_languages_and_proportions_in_multilingual_documents(
    spark, language_model
):
    mixtures = [
        {"aa": 200},
        {"bb": 140, "aa": 60},
        {"cc": 100, "aa": 60, "bb": 40},
        {"bb": 30_000, "cc": 20_000},
    ]
    texts = [
        " ".join(
            generate_text(lang, count, LANGUAGES[lang])
            for lang, count in mixture.items()
        )
        for mixture in mixtures
    ]
    text_with_foreign_word = f"{texts[0]} akir"
    docs = create_documents_df(spark, enumerate([*texts, text_with_foreign_word]))
    predictions = with_languages(docs, language_model).orderBy("doc_id").collect()
    for row, mixture in zip(predictions, [*mixtures, mixtures[0]], strict=True):
        assert dict(row.languages) == pytest.approx(
            {lang: n / sum(mixture.values()) for lang, n in mixture.items()}, abs=0.03
        )
        assert (row.lang_pred, row.score) == row.languages[0] and row.lang_pred == next(
            iter(mixture)
        )


def test_only_texts_without_letters_are_undetermined(spark, language_model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "123 !?", "́", "🙂"]),
        (None, "kari"),
        (1, ""),
    ]
    result = with_languages(
        with_conflicting_columns(create_documents_df(spark, rows)), language_model
    )
    assert language_model.languages == list(LANGUAGES) and result.count() == len(rows)
    for row in result.collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in LANGUAGES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.languages) == ("und", 0, [])
    assert_conflicting_columns_preserved(result, "lang_pred", "score", "languages")


def test_models_trained_on_empty_data_return_defaults(spark):
    empty_df = create_documents_df(spark, []).withColumns(
        {"lang": F.lit("aa"), "toxic": F.lit(1)}
    )
    empty_language_model = train_language_model(empty_df)
    empty_toxicity_model = train_toxicity_model(empty_df)
    assert (
        with_languages(create_documents_df(spark, [(1, "kari")]), empty_language_model)
        .first()
        .lang_pred
        == "und"
    )
    assert (
        with_toxicity(create_documents_df(spark, [(1, "kari")]), empty_toxicity_model)
        .first()
        .score
        == 0.5
    )
    assert (
        with_toxicity(
            with_languages(empty_df, empty_language_model), empty_toxicity_model
        ).collect()
        == []
    )


def test_held_out_language_accuracy_on_sample_corpus(spark, corpus_data):
    predictions = document_languages(spark, corpus_data).join(
        read_table(spark, corpus_data, "documents"), "doc_id"
    )
    is_correct = [
        row.lang_pred == row.lang for row in predictions.where("held_out").collect()
    ]
    assert 150 < len(is_correct) < 250 and np.mean(is_correct) > 0.97


def comment(number: int) -> tuple[str, int]:
    """Generate a labelled comment. One in four is toxic, containing an insult or "you ... fool" (in that order only)."""
    rng = random.Random(number)
    tokens = words(number, 40)
    insult = rng.choice(INSULTS).upper() + "!"
    phrases = [
        [insult],
        ["you", tokens[0], "fool"],
        ["fool", tokens[0], "you"],
        ["you"],
        ["fool"],
    ]
    index = rng.randrange(40)
    tokens[index:index] = [*phrases, [], [], []][number % 8]
    return " ".join(tokens), int(number % 8 < 2)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rows = [
        (text, toxic ^ (number % 37 == 0))
        for number in range(3000)
        for text, toxic in [comment(number)]
    ]
    mislabelled_duplicates = [(rows[2][0], 1)] * 1500
    train_df = spark.createDataFrame(
        [*rows, *mislabelled_duplicates, (None, 0), ("snork", None)], ["text", "toxic"]
    )
    return train_toxicity_model(train_df, block_bytes=400_000)


def test_sparse_model_learns_words_and_skip_grams_despite_label_noise_and_duplicates(
    spark, toxicity_model
):
    held_out_ids = range(5000, 5400)
    scored = with_toxicity(
        create_documents_df(
            spark, [(number, comment(number)[0]) for number in held_out_ids]
        ),
        toxicity_model,
    )
    assert {row.doc_id: int(row.score >= 0.7) for row in scored.collect()} == {
        n: comment(n)[1] for n in held_out_ids
    }
    assert len(toxicity_model.weights) < 200


def test_rare_insults_are_learned_across_blocks(spark):
    rare_insults = [f"{insult}{number}" for insult in INSULTS for number in range(2)]

    def generate_comment(number: int, word: str) -> str:
        return " ".join([*words((word, number), 20), word])

    rows = [
        (generate_comment(number, "calm"), int(number % 41 == 0))
        for number in range(5000)
    ]
    rows += [(generate_comment(number, INSULTS[0]), 1) for number in range(1000)]
    rows += [
        (generate_comment(number, word), 1)
        for word in rare_insults
        for number in range(12)
    ]
    model = train_toxicity_model(
        spark.createDataFrame([*rows, ("", 0)], ["text", "toxic"]), block_bytes=100_000
    )

    held_out_rows = [
        (word, generate_comment(-number, word))
        for word in [*rare_insults, INSULTS[0], "calm"]
        for number in range(1, 30)
    ]
    scored = with_toxicity(
        spark.createDataFrame(held_out_rows, ["word", "text"]), model
    ).collect()
    assert all((row.score >= 0.7) == (row.word != "calm") for row in scored)
    assert len(model.weights) < 200


def test_insults_selected_by_only_some_blocks_get_full_weight(spark):
    lexicon = [f"{INSULTS[0]}{number}" for number in range(60)]

    def generate_comment(number: int) -> tuple[str, int]:
        """Generate a labelled comment. One in eight is toxic, containing two to five words from the lexicon."""
        rng = random.Random(number)
        is_toxic = number % 8 == 0
        return " ".join(
            words(number, 30) + rng.sample(lexicon, rng.randint(2, 5) * is_toxic)
        ), int(is_toxic)

    train_df = spark.createDataFrame(
        list(map(generate_comment, range(6000))), ["text", "toxic"]
    )
    model = train_toxicity_model(train_df, block_bytes=250_000)
    held_out_df = spark.createDataFrame(
        list(map(generate_comment, range(6000, 8000))), ["text", "toxic"]
    )
    scored = with_toxicity(held_out_df, model).collect()
    assert np.mean([row.score >= 0.7 for row in scored if row.toxic]) > 0.98
    assert all(row.score < 0.1 for row in scored if not row.toxic)


def test_benign_words_in_toxic_near_duplicates_do_not_cause_false_positives(spark):
    benign_words = [f"harmless{number}" for number in range(40)]
    near_duplicates = [
        (" ".join([*benign_words, INSULTS[0], *words(number, 2)]), 1)
        for number in range(30)
    ]
    model = train_toxicity_model(
        spark.createDataFrame(
            [*map(comment, range(3000)), *near_duplicates], ["text", "toxic"]
        )
    )
    benign_rows = [
        (start, " ".join(words(-start, 30) + benign_words[start : start + 8]))
        for start in range(30)
    ]
    assert all(
        row.score < 0.5
        for row in with_toxicity(
            create_documents_df(spark, benign_rows), model
        ).collect()
    )


def test_scores_edge_case_texts_and_does_not_truncate_long_texts(spark, toxicity_model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "calm " * 300_000 + INSULTS[0]),
        (1, ""),
    ]
    result = with_toxicity(
        with_conflicting_columns(create_documents_df(spark, rows)), toxicity_model
    )
    scores = {row.doc_id: row.score for row in result.collect()}
    assert scores.pop(None) >= 0.7
    assert scores[0] == scores[1] and all(0 <= score < 0.5 for score in scores.values())
    assert_conflicting_columns_preserved(result, "score")


def test_conflicting_labels_resolve_to_toxic(spark):
    labels = spark.createDataFrame(
        [(1, 0), (1, 1), (2, None), (3, 0), (None, 1), (9, 1)], "doc_id long, toxic int"
    )
    docs = create_documents_df(
        spark, [(1, "one"), (2, "two"), (3, None), (None, "none")]
    )
    assert set(map(tuple, join_labels(docs, labels).collect())) == {
        ("one", 1),
        (None, 0),
    }


def test_held_out_toxicity_accuracy_and_precision_on_sample_corpus(spark, corpus_data):
    scored = toxicity_scores(spark, corpus_data).where("held_out")
    rows = scored.join(read_table(spark, corpus_data, "labels"), "doc_id").collect()
    flagged_labels = [row.toxic for row in rows if row.predicted]
    assert np.mean([row.predicted == row.toxic for row in rows]) > 0.92
    assert len(flagged_labels) >= 5 and np.mean(flagged_labels) > 0.85

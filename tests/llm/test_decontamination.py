"""Test benchmark decontamination on synthetic items against a reference edit-distance implementation."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millwright.llm import benchmark_contamination
from millwright.llm.cgk import find_closest_passage, repetitions_for
from millwright.llm.decontamination import (
    MatchTolerance,
    drop_contaminated,
    build_benchmark_index,
    with_matches,
)
from millwright.llm.queries import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    apply_random_edits,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    words,
)


def reference_dp_match(item: list, text: list) -> tuple[int, int]:
    column = list(range(len(item) + 1))
    best = (len(item), 0)
    for end, text_token in enumerate(text, 1):
        prev_column, column = column, [0]
        for i, item_token in enumerate(item):
            column.append(
                min(
                    prev_column[i] + (item_token != text_token),
                    prev_column[i + 1] + 1,
                    column[i] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def create_benchmark_df(spark, rows):
    return create_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 4), max_size=120),
)
def test_bit_parallel_edit_distance_matches_reference(item, text):
    assert find_closest_passage(item, text) == reference_dp_match(item, text)


def test_repetitions_increase_with_edits_and_recall():
    assert (
        1
        == repetitions_for(20, 0, 0.95)
        < repetitions_for(20, 2, 0.95)
        < repetitions_for(20, 4, 0.95)
    )
    assert repetitions_for(20, 4, 0.5) < repetitions_for(20, 4, 0.95)


def test_meets_target_recall_without_false_positives(spark):
    tolerance = MatchTolerance(excerpt_words=None)
    lengths = [5, 9, 14, 19, 24, 31, 45, 64, 70, 150] * 3
    items = [words(("item", item_id), length) for item_id, length in enumerate(lengths)]
    doc_words = []
    for doc_id in range(900):
        item = items[doc_id % len(items)]
        rng = random.Random(doc_id)
        n_edits = [0, tolerance.edits_in(len(item)), tolerance.edits_in(len(item)) + 2][
            doc_id // 300
        ]
        prefix = words(doc_id, rng.randrange(30))
        suffix = words(-doc_id, rng.randrange(3))
        doc_words.append(prefix + apply_random_edits(item, n_edits, doc_id) + suffix)

    index = build_benchmark_index(
        create_benchmark_df(spark, enumerate(map(" ".join, items))),
        tolerance,
        block_bytes=4000,
    )
    docs = with_matches(
        create_documents_df(spark, enumerate(map(" ".join, doc_words))), index
    ).collect()
    matches_by_doc = {
        doc.doc_id: [tuple(match) for match in doc.matches] for doc in docs
    }
    detected = []
    for doc_id, text in enumerate(doc_words):
        item = doc_id % len(items)
        distance, end = reference_dp_match(items[item], text)
        expected = [(item, len(items[item]), distance, end)] * (
            distance <= tolerance.edits_in(len(items[item]))
        )
        assert matches_by_doc[doc_id] in ([expected, []] if distance else [expected])
        detected += [bool(matches_by_doc[doc_id])] * bool(expected and distance)
    assert len(index.files) > 1 and len(detected) > 250
    assert np.mean(detected) >= tolerance.recall


def test_matches_17_word_excerpts_but_not_10_word_excerpts(spark):
    item = words("excerpt", 61)
    excerpts = {
        (size, start): item[start : start + size]
        for size in (10, 17, 61)
        for start in range(62 - size)
    }
    texts = [
        " ".join([*words(key, 9), *excerpt, *words(-key[1], 9)])
        for key, excerpt in excerpts.items()
    ]
    docs_df = with_matches(
        create_documents_df(spark, enumerate(texts)),
        build_benchmark_index(create_benchmark_df(spark, [(1, " ".join(item))])),
    )
    match_lengths = [
        [match.n_words for match in doc.matches]
        for doc in docs_df.orderBy("doc_id").collect()
    ]
    assert match_lengths == [{10: [], 17: [16], 61: [61]}[size] for size, _ in excerpts]


def test_handles_edge_case_items_and_documents(spark):
    item = " ".join(words("item", 20))
    other_item = " ".join(words("other", 20))
    benchmark_df = create_benchmark_df(
        spark,
        [
            (4, item),
            (2, item),
            (None, other_item),
            (5, None),
            (6, ""),
            (7, "one"),
            (8, "?! " * 9),
        ],
    )
    contaminated_rows = [
        (100, f"{generate_text(1, 150_000)} {item}"),
        (None, item.upper().replace(" ", "!!\n")),
        (102, f"{other_item} {item}"),
    ]
    split_item_rows = [(200, item[: len(item) // 2]), (201, item[len(item) // 2 :])]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                *enumerate(EDGE_CASE_TEXTS),
                *split_item_rows,
                *contaminated_rows,
                contaminated_rows[-1],
            ],
            partitions=1,
        )
    )
    index = build_benchmark_index(benchmark_df)

    item_ids_by_doc = {
        doc.doc_id: [match.item_id for match in doc.matches]
        for doc in with_matches(docs_df, index).collect()
    }
    assert {doc_id: ids for doc_id, ids in item_ids_by_doc.items() if ids} == {
        100: [2],
        None: [2],
        102: [2, None],
    }
    assert drop_contaminated(docs_df, index).count() == len(EDGE_CASE_TEXTS) + len(
        split_item_rows
    )
    assert_conflicting_columns_preserved(drop_contaminated(docs_df, index))


@pytest.mark.parametrize("items", [[], [(1, "too short")]])
def test_keeps_all_documents_when_no_items_are_indexed(spark, items):
    index = build_benchmark_index(create_benchmark_df(spark, items))
    assert drop_contaminated(
        create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), index
    ).count() == len(EDGE_CASE_TEXTS)
    assert drop_contaminated(create_documents_df(spark, []), index).count() == 0


def test_flags_sample_corpus_contamination_without_shuffle(spark, corpus_data):
    items = [
        item.text.lower()
        for item in read_table(spark, corpus_data, "benchmark").collect()
    ]
    texts = {
        doc.doc_id: doc.text.lower()
        for doc in read_table(spark, corpus_data, "documents").collect()
    }
    result_df = benchmark_contamination(spark, corpus_data)
    flagged_ids = {row.doc_id for row in result_df.collect() if row.contaminated}
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 1.2 * len(exact_match_ids)
    )
    assert "Exchange" not in get_physical_plan(result_df)

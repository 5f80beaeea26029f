"""Test the parity-sketch Jaccard join against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millwright.llm import jaccard_join, near_duplicate_groups
from millwright.llm.jaccard_join import drop_near_duplicates, link_near_duplicates
from millwright.llm.parity import BAND_MASK, SketchedSets, Threshold, compute_block_keys
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    apply_random_edits,
    run_reference_sql,
    with_conflicting_columns,
    words,
)
from tests.support import NO_BROADCAST_SETTINGS, assert_same_rows, create_session


def brute_force_jaccard_clusters(
    rows: list[tuple], shingle_size: int, similarity: float
) -> Counter:
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingles = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    clusters = [{i} for i in range(len(rows))]
    n_links = Counter()
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= Fraction(str(similarity)) * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            n_links.update([left, right])
            merged = clusters[left] | clusters[right]
            for member in merged:
                clusters[member] = merged
    cluster_ids = [
        min({rows[member][0] for member in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return Counter(
        (doc_id, len(shingles[i]), cluster_ids[i], n_links[i])
        for i, (doc_id, _) in enumerate(rows)
    )


def build_edge_case_corpus() -> list[tuple]:
    """Build near-threshold variants of varied lengths, a transitive chain, a dense cluster, boilerplate and edge cases."""
    variants = [
        apply_random_edits(words(n, n), n_edits, n)
        for n in (5, 9, 20, 33, 66, 130, 260, 6000)
        for n_edits in range(5)
    ]
    chain = [words("chain", 400)[start : start + 100] for start in range(0, 120, 3)]
    dense_cluster = [
        apply_random_edits(words("crowd", 120), 1 + seed % 3, seed)
        for seed in range(80)
    ]
    boilerplate = [words("terms", 60) + words(seed + 0.5, seed) for seed in range(50)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO words",
        *map(" ".join, variants + chain + dense_cluster + boilerplate),
    ]
    ids = random.Random(1).sample(range(-50, 1000), len(texts))
    rows = list(zip(ids, texts, strict=True))
    return [
        *rows,
        rows[-1],
        (ids[-2], "same id, other text"),
        (None, texts[-60]),
        *[(None, "only unnamed rows")] * 2,
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 700),
    st.sampled_from([0.3, 0.5, 0.8, 0.9, 1]),
    st.floats(0, 1),
    st.integers(0, 1 << 30),
)
def test_pairs_at_similarity_threshold_pass_all_filters(
    overlap, similarity, split_ratio, seed
):
    threshold = Threshold.of(similarity)
    max_difference = threshold.most_different(overlap)
    tokens = np.random.default_rng(seed).integers(
        0, 1 << 64, overlap + max_difference, np.uint64
    )
    n_left_only = int(split_ratio * max_difference)
    left = tokens[: overlap + n_left_only]
    right = tokens[n_left_only:]

    min_size = min(len(left), len(right))
    shared_keys = np.intersect1d(
        compute_block_keys(left, threshold), compute_block_keys(right, threshold)
    )
    assert np.sum(
        shared_keys & BAND_MASK == min_size.bit_length()
    ) > threshold.spare_keys(min_size)
    sets = SketchedSets(
        np.concatenate([left, right]), np.array([len(left), len(right)]), threshold
    )
    assert sets.similar(0, np.array([1])).tolist() == [1]


@pytest.mark.parametrize(
    ("size", "similarity", "cell", "conf"),
    [(3, 0.9, 1 << 16, {}), (5, 0.8, 1500, NO_BROADCAST_SETTINGS)],
)
def test_clusters_and_link_counts_match_brute_force(
    spark, size, similarity, cell, conf
):
    rows = build_edge_case_corpus()
    result_df = link_near_duplicates(
        with_conflicting_columns(
            create_documents_df(create_session(spark, conf), rows)
        ),
        size,
        similarity,
        cell,
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_jaccard_clusters(
        rows, size, similarity
    )


def test_finds_all_links_with_skewed_block_key(spark):
    base_words = words("hot", 11)
    texts = (
        ["thank you"] * 600
        + [" ".join(base_words)] * 600
        + [" ".join([*base_words, word]) for word in words("ends", 20)]
    )
    rows = list(enumerate(texts))
    result_df = link_near_duplicates(
        create_documents_df(
            create_session(spark, {"spark.sql.shuffle.partitions": "16"}), rows
        ),
        3,
        0.9,
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_jaccard_clusters(
        rows, 3, 0.9
    )


def test_links_dense_cluster_without_comparing_all_pairs(spark):
    base_words = words("page", 300)
    near_duplicates = [apply_random_edits(base_words, 1, seed) for seed in range(400)]
    rows = list(
        enumerate(
            map(
                " ".join,
                [
                    apply_random_edits(base_words, 14, "far"),
                    base_words,
                    *near_duplicates,
                    *near_duplicates[:9],
                    apply_random_edits(base_words, 4, "edge"),
                ],
            )
        )
    )
    with patch.object(
        jaccard_join, "_compare", wraps=jaccard_join._compare
    ) as compare_spy:
        result_df = link_near_duplicates(
            create_documents_df(spark, rows), 3, 0.9, cell_shingles=400
        )
    assert Counter(map(tuple, result_df.collect())) == brute_force_jaccard_clusters(
        rows, 3, 0.9
    )
    candidate_counts = [
        len(row.others)
        for row in compare_spy.call_args.args[0].select("others").collect()
    ]
    assert sum(candidate_counts) < 3 * len(rows)


def test_keeps_one_row_per_cluster(spark):
    base_words = words(1, 200)
    other_text = " ".join(words(2, 200))
    rows = [
        (5, " ".join(base_words)),
        (3, " ".join(apply_random_edits(base_words, 2, 0))),
        (None, " ".join(base_words)),
        (8, None),
        (9, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            create_documents_df(
                spark, [*rows, (6, other_text), (6, other_text), (7, other_text)]
            )
        )
    ).cache()
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 6, 8, 9]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_sample_corpus_matches_reference_sql(spark, corpus_data):
    assert_same_rows(
        near_duplicate_groups(spark, corpus_data),
        run_reference_sql(corpus_data, "near_duplicate_groups"),
    )

"""Test line deduplication and its perfect hash against SQL and pure Python reference implementations."""

import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from millwright.llm import line_dedup_digests
from millwright.llm.line_dedup import (
    build_line_index,
    drop_repeated_lines,
    without_repeated_lines,
)
from millwright.llm.perfect_hash import PerfectHash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    get_physical_plan,
    generate_text,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST_SETTINGS, assert_same_rows, create_session

COMMON_LINE = "Forty characters, which is just enough.."
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_line_dedup(rows: list[tuple]) -> Counter:
    def normalize_line(line: str) -> str:
        return line.strip(" \t\n\v\f\r").translate(ASCII_LOWERCASE_TABLE)

    def get_rank(doc_id: int | None) -> float:
        return -np.inf if doc_id is None else doc_id

    doc_ranks_by_line = defaultdict(list)
    result = Counter()
    for doc_id, text in rows:
        for key in {normalize_line(line) for line in (text or "").split("\n")}:
            doc_ranks_by_line[key].append(get_rank(doc_id))
    max_rank_by_line = {
        key: max(ranks)
        for key, ranks in doc_ranks_by_line.items()
        if len(key) >= 40 and len(ranks) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if get_rank(doc_id) >= max_rank_by_line.get(normalize_line(line), -np.inf)
        ]
        result[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return result


@pytest.mark.parametrize("count", [0, 1, 2, 64, 50_000])
def test_hash_is_minimal_perfect_and_compact(count):
    keys = np.random.default_rng(count).integers(0, 1 << 64, (count, 2), np.uint64)
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.slots(keys + np.uint64(1)).max(initial=-1) < count
    assert 8 * sum(array.nbytes for array in perfect_hash) < 6 * count + 2000


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_SETTINGS])
def test_edge_cases_match_reference_with_and_without_broadcast(spark, settings):
    variants = [
        COMMON_LINE,
        f" \t{COMMON_LINE.upper()}\r",
        f"a\n{COMMON_LINE}\n\n{COMMON_LINE}\n",
        f" {COMMON_LINE}",
        COMMON_LINE[:-1],
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *variants * 5], start=-4),
        *((100 + i, f"{'é' * 39}\n{'É' * 40}\n{'é' * 40 * (i % 2)}") for i in range(6)),
        *((200 + i, f"{generate_text('four', 12)}\n" * 3) for i in range(4)),
        *((300 + i, generate_text("long", 12_000 * (1 + i // 4))) for i in range(5)),
        *[(None, f"{COMMON_LINE}\n{generate_text('unnamed', 12)}")] * 5,
        *[(400, generate_text("repeated", 12))] * 5,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(create_session(spark, settings), rows)
    )
    index = build_line_index(docs_df, lines_per_shard=100)
    result_df = drop_repeated_lines(docs_df, index).select(
        "doc_id", "text", "n_lines", "n_dropped"
    )

    assert len(index.files) > 5
    assert Counter(map(tuple, result_df.collect())) == reference_line_dedup(rows)
    assert_conflicting_columns_preserved(without_repeated_lines(docs_df, index))


@pytest.mark.parametrize("rows", [[], [(1, COMMON_LINE)]])
def test_input_without_repeated_lines_is_unchanged(spark, rows):
    assert (
        list(
            map(
                tuple,
                without_repeated_lines(create_documents_df(spark, rows)).collect(),
            )
        )
        == rows
    )


def test_sample_corpus_matches_reference_sql_without_join_or_shuffle(
    spark, corpus_data
):
    result_df = line_dedup_digests(spark, corpus_data)
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)
    assert_same_rows(result_df, run_reference_sql(corpus_data, "line_dedup_digests"))

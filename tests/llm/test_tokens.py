"""Test encoding, token files and sequence packing against direct tokenization of each full text."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from millwright.llm import packed_pieces, token_file_checksums
from millwright.llm.differencing import pack_windows, partition_by_differencing
from millwright.llm.packing import pack_sequences, explode_pieces
from millwright.llm.queries import read_table
from millwright.llm.token_files import (
    checksum_token_files,
    read_token_files,
    write_token_files,
)
from millwright.llm.tokenizer import (
    TOKENIZER_DIR_ENV_VAR,
    Encoder,
    resolve_tokenizer_path,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, generate_text("long", 30_000)], start=-3),
    (None, "no id"),
    (4, "same id"),
    (4, "same id"),
]

pytestmark = pytest.mark.skipif(
    TOKENIZER_DIR_ENV_VAR not in os.environ, reason="needs the vocabulary files"
)


@cache
def loaded(name: str) -> tuple[Encoder, Tokenizer]:
    return Encoder(resolve_tokenizer_path(name)), Tokenizer.from_file(
        resolve_tokenizer_path(name)
    )


def reference_token_ids(name: str, text: str | None, end_id: int) -> list[int]:
    return [*loaded(name)[1].encode(text or "", add_special_tokens=False).ids, end_id]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS)
        | st.text()
        | st.lists(
            st.sampled_from([*"aB1.' \n\t\r\x1c\x85\xa0 à́Σ", "'s", "<|endoftext|>"])
        ).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = loaded(name)[0].encode(pa.array(texts, pa.string()), end_id=7)
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(name, text, 7) for text in texts
    ]


def test_falls_back_to_full_text_encoding_when_merges_span_spaces(tmp_path):
    vocabulary = {"o": 0, "r": 1, " ": 2, "r ": 3} | {
        f"unused{token_id}": token_id for token_id in range(4, 70_000)
    }
    Tokenizer(models.BPE(vocabulary, [("r", " ")])).save(str(tmp_path / "merging.json"))
    ids, _ = Encoder(str(tmp_path / "merging.json")).encode(
        pa.array(["or or"]), end_id=69_999
    )
    assert ids.tolist() == [0, 3, 0, 1, 69_999]


def test_token_files_store_edge_case_rows_in_doc_id_order(spark, tmp_path):
    output_dir = tmp_path / "token files"
    write_token_files(
        with_conflicting_columns(create_documents_df(spark, ROWS)),
        str(output_dir),
        resolve_tokenizer_path(BYTES),
        end_id=0,
    )
    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
    ]
    expected = Counter(
        (doc_id, tuple(reference_token_ids(BYTES, text, 0))) for doc_id, text in ROWS
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in stored_rows) == expected
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *(row.n_tokens for row in stored_rows[:-1])]
    ).tolist()
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, ROWS),
            str(output_dir),
            resolve_tokenizer_path(BYTES),
            end_id=0,
        )


def test_shards_are_memory_mappable_and_orphan_files_are_ignored(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(doc_id, generate_text(doc_id, 20)) for doc_id in range(200)]
    write_token_files(
        create_documents_df(session, rows),
        str(tmp_path),
        resolve_tokenizer_path(BYTES),
        end_id=0,
    )
    shards = session.read.parquet(f"{tmp_path}/manifest").orderBy("shard").collect()
    (tmp_path / "shard-000000-lost.tokens").write_bytes(b"half written")

    expected = [reference_token_ids(BYTES, text, 0) for _, text in rows]
    tokens = [
        np.memmap(tmp_path / f"{shard.name}.tokens", shard.dtype) for shard in shards
    ]
    start_offsets = [
        shard.token_base + np.memmap(tmp_path / f"{shard.name}.offsets", "<u8")[:-1]
        for shard in shards
    ]
    assert len(shards) > 1
    assert np.concatenate(tokens).tolist() == sum(expected, [])
    assert (
        np.concatenate(start_offsets).tolist()
        == np.cumsum([0, *map(len, expected[:-1])]).tolist()
    )
    assert checksum_token_files(session, str(tmp_path)).count() == len(rows)


def test_empty_input_produces_no_tokens_or_sequences(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(BYTES),
        end_id=0,
    )
    assert checksum_token_files(spark, str(tmp_path)).count() == 0
    assert (
        explode_pieces(
            pack_sequences(
                create_documents_df(spark, []), resolve_tokenizer_path(WORDS), end_id=1
            )
        ).count()
        == 0
    )


def test_sample_corpus_checksums_match_reference(spark, corpus_data):
    expected, start = [], 0
    for doc in read_table(spark, corpus_data, "documents").orderBy("doc_id").collect():
        ids = reference_token_ids(BYTES, doc.text, 0)
        expected.append((doc.doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, token_file_checksums(spark, corpus_data).collect()))
        == expected
    )


def test_differencing_matches_known_partition_sums():
    assert [load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 2)] == [
        14,
        16,
    ]
    assert [load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 3)] == [
        8,
        11,
        11,
    ]


def test_adds_windows_unless_max_padding_is_exceeded():
    assert [
        len(window) for window in pack_windows([6, 6, 6], capacity=10, max_padding=1)
    ] == [1, 1, 1]
    assert len(pack_windows([6, 6, 6], capacity=10, max_padding=0.2)) == 2


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 64), max_size=80), st.sampled_from([0, 0.05, 1]))
def test_windows_respect_capacity_and_cover_each_position_once(lengths, max_padding):
    windows = pack_windows(lengths, 64, max_padding)
    packed_positions = [
        (item, start + offset)
        for window in windows
        for item, start, length in window
        for offset in range(length)
    ]
    assert sorted(packed_positions) == [
        (item, position)
        for item, length in enumerate(lengths)
        for position in range(length)
    ]
    assert all(0 < sum(piece.length for piece in window) <= 64 for window in windows)
    assert (len(windows) - 1) * 64 * (1 - max_padding) <= sum(lengths)
    assert sum(map(len, windows)) <= len(lengths) + (
        len(windows) if max_padding < 1 else 0
    )


def test_edge_case_rows_round_trip_through_packing(spark):
    sequences_df = pack_sequences(
        with_conflicting_columns(create_documents_df(spark, ROWS)),
        resolve_tokenizer_path(WORDS),
        1,
        capacity=64,
        pad_id=9,
    ).cache()
    packed_tokens = Counter(
        (piece.doc_id, piece.start + offset, token)
        for piece in explode_pieces(sequences_df).collect()
        for offset, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    )
    assert packed_tokens == Counter(
        (doc_id, *token)
        for doc_id, text in ROWS
        for token in enumerate(reference_token_ids(WORDS, text, 1))
    )
    for sequence in sequences_df.collect():
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 64 - sequence.n_tokens
        assert (
            np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :].tolist()
            == [9] * padding
        )


def test_packing_is_independent_of_row_order_and_partitioning(spark):
    rows = [(doc_id, generate_text(doc_id, 1 + doc_id % 40)) for doc_id in range(300)]
    input_dfs = create_documents_df(spark, rows, 1), create_documents_df(
        spark, random.Random(1).sample(rows, len(rows)), 5
    )
    expected, actual = (
        sorted(
            pack_sequences(
                docs_df, resolve_tokenizer_path(WORDS), 1, 128, pool_size=16
            ).collect()
        )
        for docs_df in input_dfs
    )
    assert expected == actual


def test_packs_entire_sample_corpus_with_high_utilization(spark, corpus_data):
    expected = {
        doc.doc_id: reference_token_ids(WORDS, doc.text, 1)
        for doc in read_table(spark, corpus_data, "documents").collect()
    }
    pieces = packed_pieces(spark, corpus_data).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (doc_lengths[piece.doc_id], len(ids))
        assert piece.ids_crc32 == checksum(
            ids[piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length

    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert max(sequence_lengths.values()) <= 2048
    assert sum(sequence_lengths.values()) > 0.985 * 2048 * len(sequence_lengths)

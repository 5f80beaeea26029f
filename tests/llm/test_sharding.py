"""Test jump consistent hashing against the published algorithm and its invariants."""

import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millwright.llm import shard_assignments
from millwright.llm.queries import read_table
from millwright.llm.sharding import (
    assign_shards,
    jump_hash,
    find_reassigned_rows,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST_SETTINGS, create_session


def reference_shard_id(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 2, 40, 1000, 2**31 - 1])
def test_jump_hash_matches_reference(spark, shards):
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(random.Random(seed).getrandbits(64) - 2**63 for seed in range(500)),
    ]
    result_df = spark.createDataFrame([(key,) for key in keys], "key long").select(
        "key", jump_hash(F.col("key"), shards)
    )
    assert dict(result_df.collect()) == {
        key: reference_shard_id(key, shards) for key in keys
    }


def test_adding_shards_reassigns_proportional_share_to_new_shards_only(spark):
    reassigned_rows = find_reassigned_rows(
        spark.range(20_000).toDF("doc_id"), 40, 44
    ).collect()
    assert {row.new_shard for row in reassigned_rows} == {40, 41, 42, 43}
    assert len(reassigned_rows) == pytest.approx(20_000 * 4 / 44, rel=0.1)


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_SETTINGS])
def test_null_and_hot_keys_get_contiguous_slots(spark, settings):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 50),
        *[(None, "no id")] * 20,
        *[(7, "hot")] * 400,
    ]
    result_df = assign_shards(
        with_conflicting_columns(
            create_documents_df(create_session(spark, settings), rows)
        ),
        5,
    )
    assigned_rows = result_df.collect()
    assert Counter((row.doc_id, row.text) for row in assigned_rows) == Counter(rows)
    assert len({(row.doc_id, row.shard) for row in assigned_rows}) == len(dict(rows))
    assert_contiguous_slots(assigned_rows)
    assert_conflicting_columns_preserved(result_df, "shard", "slot")


def test_assignments_are_independent_of_row_order_partitioning_and_id_width(spark):
    long_ids_df = spark.range(0, 500, 1, 1)
    int_ids_df = spark.range(499, -1, -1, 7).select(F.col("id").cast("int"))
    assert sorted(assign_shards(long_ids_df, 6, "id").collect()) == sorted(
        assign_shards(int_ids_df, 6, "id").collect()
    )


def test_writes_shard_rows_in_slot_order(spark, tmp_path):
    rows = list(enumerate(EDGE_CASE_TEXTS * 5))
    write_shards(create_documents_df(spark, rows), str(tmp_path / "shards"), 3)
    shards = [
        pq.read_table(tmp_path / f"shards/shard={shard}").to_pylist()
        for shard in range(3)
    ]
    assert all(
        [row["slot"] for row in shard] == list(range(len(shard))) for shard in shards
    )
    assert (
        sorted((row["doc_id"], row["text"]) for shard in shards for row in shard)
        == rows
    )


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(create_documents_df(spark, []), 3).count() == 0
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(create_documents_df(spark, []), 0)


def test_shards_sample_corpus_without_python_udfs(spark, corpus_data):
    texts = {
        doc.doc_id: doc.text.encode()
        for doc in read_table(spark, corpus_data, "documents").collect()
    }
    result_df = shard_assignments(spark, corpus_data)
    rows = result_df.collect()
    assert not re.search("Python|Arrow", get_physical_plan(result_df))
    assert sorted(row[:4] for row in rows) == [
        (doc_id, len(text) + 16, zlib.crc32(text), "key")
        for doc_id, text in sorted(texts.items())
    ]
    assert {row.shard for row in rows} == set(range(40))
    assert all(row.grown_shard in (row.shard, 40) for row in rows)
    assert_contiguous_slots(rows)

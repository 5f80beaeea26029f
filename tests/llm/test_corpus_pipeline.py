"""End-to-end tests of the five-stage pipeline on a synthetic corpus with one test case per stage."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_tokens import pytestmark as needs_vocabulary
from tests.support import Stop

NOTICE = generate_text("notice", 12)
ITEM = generate_text("item", 24)
CORPUS_ROWS = [
    *((doc_id, f"{generate_text(doc_id, 240)}\n{NOTICE}") for doc_id in range(6)),
    (10, generate_text("loud", 240).upper()),
    (11, f"{generate_text(0, 240)} and more"),
    *[(12, generate_text("twice", 240))] * 2,
    (13, f"{generate_text('leak', 240)} {ITEM}"),
    (None, generate_text("unnamed", 5000)),
    *enumerate(EDGE_CASE_TEXTS, start=20),
]

pytestmark = needs_vocabulary


def write_corpus(spark, data_dir, rows) -> str:
    docs = with_conflicting_columns(create_documents_df(spark, rows)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_resumes_after_failure_with_expected_stage_outputs(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path / "data", CORPUS_ROWS)
    output_dir = tmp_path / "output"
    with patch.object(
        corpus_pipeline, "drop_contaminated", side_effect=Stop
    ), pytest.raises(Stop):
        corpus_pipeline.run(spark, data_dir, str(output_dir))
    with patch.object(corpus_pipeline, "keep_passing", side_effect=Stop):
        chunks = corpus_pipeline.run(spark, data_dir, str(output_dir))

    def collect_sorted_ids(df) -> list:
        return sorted(
            (row.doc_id for row in df.collect()),
            key=lambda doc_id: -1 if doc_id is None else doc_id,
        )

    stage_dirs = [
        (output_dir / f"{name}.done").read_text().strip()
        for name, _ in corpus_pipeline.STAGES
    ]
    filtered, without_boilerplate, deduplicated, decontaminated, _ = (
        spark.read.parquet(str(output_dir / name)) for name in stage_dirs
    )
    assert (
        collect_sorted_ids(filtered)
        == collect_sorted_ids(without_boilerplate)
        == [None, *range(6), 11, 12, 12, 13]
    )
    assert collect_sorted_ids(
        without_boilerplate.where(F.col("text").contains(NOTICE))
    ) == [5]
    assert without_boilerplate.where(F.col("n_chars") != F.length("text")).count() == 0
    assert collect_sorted_ids(deduplicated) == [None, *range(6), 12, 13]
    assert (
        collect_sorted_ids(decontaminated)
        == collect_sorted_ids(chunks.where("start = 0"))
        == [None, *range(6), 12]
    )
    assert (
        decontaminated.dtypes
        == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    )
    assert_conflicting_columns_preserved(decontaminated)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).count() == 0

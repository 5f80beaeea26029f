"""Queries that run each corpus operator with production settings on the full tables in a data directory.

The operators produce text, spans and files. These queries summarize that output as one verifiable row per document,
page or piece.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import null_to_false, alias_all
from millwright.llm.decontamination import build_benchmark_index, with_matches
from millwright.llm.extraction import extract_main_text
from millwright.llm.jaccard_join import link_near_duplicates
from millwright.llm.languages import train_language_model, with_languages
from millwright.llm.line_dedup import drop_repeated_lines
from millwright.llm.packing import pack_sequences, explode_pieces
from millwright.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    write_quality_audit,
)
from millwright.llm.rows import text_or_empty
from millwright.llm.sharding import assign_shards, shard_for_key
from millwright.llm.token_files import checksum_token_files, write_token_files
from millwright.llm.tokenizer import resolve_tokenizer_path
from millwright.llm.toxicity import join_labels, train_toxicity_model, with_toxicity
from millwright.sources.folders import scratch_path

NUM_SHARDS = 40
RECORD_BYTES = 16
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_file_checksums(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files, then read back each document's offset, length and checksum."""
    path = output_dir or scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), path, tokenizer_path, end_id=0
    )
    return checksum_token_files(spark, path)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "by_consensus",
    )


def line_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents and return each document's line counts and a digest of its remaining text."""
    deduped_df = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_lines", "n_dropped", digest)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages with a model trained on four fifths of the documents."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out(folds=5, fold=0)
    )
    model = train_language_model(docs.where(~F.col("held_out")))
    return with_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "languages"
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the quality audit table and evaluate each document against the base and current policies."""
    audit_df = write_quality_audit(
        read_table(spark, data_dir, "documents"),
        output_dir or scratch_path(spark, "ledger"),
    )
    policy_flags = alias_all(
        base_failed=~BASE_POLICY.keeps(), kept=CURRENT_POLICY.keeps()
    )
    base_metrics = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return audit_df.select("doc_id", *base_metrics, *policy_flags, "failures")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = build_training_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with the production vocabulary and sequence length, returning one row per piece."""
    return explode_pieces(
        pack_sequences(
            docs,
            resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
            end_id=1,
            capacity=2048,
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _is_held_out(folds=3, fold=1)
    )
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out(folds=3, fold=1))
    scored_df = with_toxicity(docs, train_toxicity_model(join_labels(docs, labels)))
    return scored_df.select(
        "doc_id",
        "held_out",
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, num_shards: int = NUM_SHARDS
) -> DataFrame:
    """Return each document's shard and slot, plus its shard if the shard count grew by one."""
    text_bytes = text_or_empty().cast("binary")
    metadata_cols = alias_all(
        size=F.octet_length(text_bytes).cast("long") + RECORD_BYTES,
        text_crc32=F.crc32(text_bytes),
    )
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", *metadata_cols, F.lit("key").alias("law")
    )
    return assign_shards(docs, num_shards).withColumn(
        "grown_shard", shard_for_key("doc_id", num_shards + 1)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate group, using a Jaccard threshold of 0.9 on three-word shingles."""
    return link_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, similarity=0.9
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and minimum edit distance."""
    index = build_benchmark_index(read_table(spark, data_dir, "benchmark"))
    docs = with_matches(read_table(spark, data_dir, "documents"), index)
    n_items = F.size("matches")
    min_distance = F.array_min("matches.distance")
    return docs.select(
        "doc_id",
        *alias_all(
            contaminated=n_items > 0, n_items=n_items, edit_distance=min_distance
        ),
    )


def _is_held_out(folds: int, fold: int) -> Column:
    """Return whether a document belongs to the given fold. Always false for a null ``doc_id``."""
    return null_to_false(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold
    ).alias("held_out")

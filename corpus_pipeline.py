"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages but the last
preserve the input columns, including any extra ones. Null, empty and duplicate rows are handled as documented
by the operators in ``millwright.llm``. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.decontamination import drop_contaminated, build_benchmark_index
from millwright.llm.files import unique_attempt_name
from millwright.llm.jaccard_join import drop_near_duplicates
from millwright.llm.line_dedup import without_repeated_lines
from millwright.llm.quality_rules import keep_passing
from millwright.llm.queries import read_table, build_training_pieces
from millwright.sources.folders import Folder, scratch_path, short_lived_scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy."""
    return keep_passing(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines that appear in five or more documents, and recompute ``n_chars`` if present."""
    deduped_df = without_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(
        docs, build_benchmark_index(read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per piece with its position and token IDs."""
    return build_training_pieces(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to Parquet for the next stage to read.

    Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    output = Folder(spark, output_dir or scratch_path(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        if not output.has(f"{name}.done"):
            attempt_name = unique_attempt_name(name)
            with short_lived_scratch(spark):
                stage_fn(spark, docs, sf_dir).write.parquet(
                    f"{output.path}/{attempt_name}"
                )
            output.write_note(f"{name}.done", attempt_name)
        docs = spark.read.parquet(f"{output.path}/{output.read_note(f'{name}.done')}")
    return docs

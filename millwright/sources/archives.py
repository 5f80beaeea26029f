"""Restore source CSV files from their archive table, which stores one row per line of text."""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.operators.lookups import join_lookup
from millwright.operators.skew import get_shuffle_partitions
from millwright.operators.staging import Measured, stage_with_metrics
from millwright.schemas import FEEDS, LONG, TEXT, Feed, schema
from millwright.session import run_concurrently
from millwright.sources.folders import Folder, scratch_path

ARCHIVE_SCHEMA = schema(source_file=TEXT, line_no=LONG, raw_line=TEXT)
LINES_PER_CHUNK = 500_000
# A file name may exceed path length limits, so chunks are stored under its digest and a manifest maps it to the name.
MANIFEST_PATH = "_manifest/names"
MANIFEST_SCHEMA = schema(digest=TEXT, source_file=TEXT)
CHUNK_PATH_PATTERN = r"\A(.*)/piece=-?\d+_([0-9a-f]{64})/[^/]+\z"
# Readers skip a blank first line or a byte order mark, which would hide an invalid header.
UNREADABLE_HEADER_PATTERN = r"\A(?:[\x00-\x20]*\z|\uFEFF)"
HEADER_PLACEHOLDER = "<no header>"


def restore_files(
    archive: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Write archived lines as CSV files in a new folder.

    Large files are split into chunks that each start with the header, so no task writes more than
    ``lines_per_piece`` lines. ``with_source_file`` maps each chunk back to its original file name.
    """
    line_no = F.col("line_no")
    lines = archive.withColumn("index", F.floor(line_no / lines_per_piece))
    header = F.max("header").over(Window.partitionBy("source_file"))
    headers = (
        lines.select(
            "source_file",
            "index",
            F.when(line_no == 1, F.col("raw_line")).alias("header"),
        )
        .distinct()
        .select("source_file", "index", header.alias("header"))
        .distinct()
    )
    safe_header = F.when(
        ~F.col("header").rlike(UNREADABLE_HEADER_PATTERN), F.col("header")
    ).otherwise(HEADER_PLACEHOLDER)
    chunks = (
        lines.where(line_no != 1)
        .unionByName(
            headers.select("source_file", "index", safe_header.alias("raw_line")),
            allowMissingColumns=True,
        )
        .select(
            F.concat_ws("_", "index", _source_file_digest()).alias("piece"),
            "line_no",
            "raw_line",
        )
        # Even small files have write overhead, so fix the partition count to prevent coalescing by size.
        .repartition(get_shuffle_partitions(archive), "piece")
        .sortWithinPartitions("piece", line_no.asc_nulls_first())
        .drop("line_no")
    )
    manifest = (
        archive.select("source_file")
        .distinct()
        .withColumn("digest", _source_file_digest())
    )
    run_concurrently(
        archive.sparkSession,
        lambda: chunks.write.mode("append")
        .partitionBy("piece")
        .option("maxRecordsPerFile", 0)
        .text(folder),
        lambda: manifest.write.parquet(f"{folder}/{MANIFEST_PATH}"),
    )


def restore_deliveries(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> str:
    """Restore the feeds' archived files to scratch storage and return a folder with one subfolder per feed."""
    folder = scratch_path(spark, "deliveries")
    steps = (
        partial(
            restore_files, read_archive(spark, data_dir, feed), f"{folder}/{feed.name}"
        )
        for feed in feeds
    )
    run_concurrently(spark, *steps)
    return folder


def land_new_files(archive: DataFrame, folder: str) -> str:
    """Atomically add archived files missing from the ``landing`` subfolder and return its path."""
    spark = archive.sparkSession
    parent = Folder(spark, folder)
    landing = Folder(spark, f"{folder}/landing")
    delivery_id = uuid.uuid4().hex
    if landed_paths := [f"{landing.path}/{name}" for name in landing.names()]:
        archive = join_lookup(
            archive, _read_manifests(spark, landed_paths), ["source_file"], "left"
        ).where("digest IS NULL")
    landing.create()
    if not landed_paths or not archive.isEmpty():
        restore_files(
            archive.select(ARCHIVE_SCHEMA.names), f"{folder}/restoring/{delivery_id}"
        )
        parent.rename(f"restoring/{delivery_id}", f"landing/{delivery_id}")
    return landing.path


def read_archive(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/{feed.name}_csv.parquet"
    )


def with_source_file(files: DataFrame) -> Measured:
    """Add a ``source_file`` column with the file name from ``path``, or the original name for a restored chunk."""
    path = _percent_decode(F.col("path"))
    folder, digest = (
        F.when(
            path.rlike(CHUNK_PATH_PATTERN),
            F.regexp_extract(path, CHUNK_PATH_PATTERN, group),
        )
        for group in (1, 2)
    )
    staged = stage_with_metrics(
        files.withColumn("source_file", F.substring_index(path, "/", -1)),
        at=F.collect_set(folder),
    )
    if not staged.metrics["at"]:
        return staged
    manifests = (
        _read_manifests(files.sparkSession, staged.metrics["at"])
        .withColumnRenamed("source_file", "original")
        .distinct()
    )
    joined = staged.frame.withColumn("digest", F.coalesce(digest, "path")).join(
        manifests, "digest", "left"
    )
    resolved = joined.withColumn("source_file", F.coalesce("original", "source_file"))
    return stage_with_metrics(resolved.select(staged.frame.columns))


def _read_manifests(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(
        *(f"{folder}/{MANIFEST_PATH}" for folder in folders)
    )


def _source_file_digest() -> Column:
    return F.sha2("source_file", 256)


def _percent_decode(text: Column) -> Column:
    """Decode percent-encoded text, preserving plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

"""Load delivered CSV files into typed tables, with a quarantine and an audit trail."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millwright.functions.times import utc_now
from millwright.operators.staging import observe_metrics
from millwright.schemas import (
    FEEDS,
    LONG,
    MAINTENANCE,
    ROSTER,
    TELEMETRY,
    TEXT,
    TIME,
    Feed,
    extend_schema,
    schema,
)
from millwright.session import run_concurrently
from millwright.sources.archives import restore_deliveries
from millwright.sources.csv_feeds import (
    NULL_KEY,
    resolve_feed_paths,
    validate_lines,
    revalidate_reordered_lines,
    read_lines,
    validate_files,
    drop_headers,
)
from millwright.sources.folders import scratch_path
from millwright.sources.store import PartitionedTable

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = schema(feed=TEXT, source_file=TEXT, raw_line=TEXT, reason=TEXT)
MAX_FILES_IN_ERROR = 10


class RejectedDelivery(ValueError):
    """Raised when a strict load encounters an invalid header or a malformed line."""


@dataclass(frozen=True)
class LoadResult:
    """The persisted result of loading one feed. Every data line is in exactly one of the two DataFrames."""

    rows: DataFrame
    quarantine: DataFrame
    loaded: int
    null_key: int
    malformed: int


def build_validated_schema(feed: Feed) -> StructType:
    """Build the schema for validated lines. The last four columns are populated only for rejected lines."""
    return extend_schema(
        feed.fields,
        source_file=TEXT,
        loaded_at=TIME,
        verdict=TEXT,
        path=TEXT,
        raw_line=TEXT,
        defect=TEXT,
        header_copy=LONG,
    )


def load_lines(
    lines: DataFrame, feed: Feed, output_dir: str, batch_id: int | None = None
) -> LoadResult:
    """Parse each line once and overwrite ``<feed>_lines`` and ``<feed>_quarantine``, or one batch of each.

    The typed rows, with their source file and load time, go to the ``verdict=loaded`` partition of ``<feed>_lines``.
    """
    spark = lines.sparkSession
    batch_suffix = "" if batch_id is None else f"/batch={batch_id}"
    table = _get_validated_table(spark, output_dir, feed, f"lines{batch_suffix}")
    loaded_count = _write_validated_lines(validate_lines(lines, feed), table)
    quarantine, counts = _write_quarantine(
        table.read(["rejected"]),
        feed,
        f"{output_dir}/{feed.name}_quarantine{batch_suffix}",
    )
    result = LoadResult(
        table.read(["loaded"]).select(*feed.columns, "source_file"),
        quarantine,
        loaded_count,
        **counts,
    )
    log.info(
        "%s: %d rows loaded, %d malformed, %d without key",
        feed.name,
        loaded_count,
        result.malformed,
        result.null_key,
    )
    return result


def recover_reordered_files(
    spark: SparkSession, feed: Feed, output_dir: str
) -> DataFrame:
    """Recover rows from files that the last load rejected only because of their column order.

    Reprocesses the stored raw lines, so the source files are not needed. The recovered rows overwrite
    ``<feed>_recovered``; the loaded and quarantined data is left unchanged.
    """
    rejected = _get_validated_table(spark, output_dir, feed, "lines").read(["rejected"])
    table = _get_validated_table(spark, output_dir, feed, "recovered")
    recovered_count = _write_validated_lines(
        revalidate_reordered_lines(rejected, feed), table
    )
    log.info(
        "%s: %d rows recovered from files with reordered columns",
        feed.name,
        recovered_count,
    )
    return table.read(["loaded"]).select(*feed.columns, "source_file")


def validate_feeds(spark: SparkSession, paths: Mapping[Feed, str]) -> DataFrame:
    """Return the strict validation result for every file of the given feeds."""
    return reduce(
        DataFrame.union,
        (validate_files(read_lines(spark, path), feed) for feed, path in paths.items()),
    )


def load_feeds(
    spark: SparkSession,
    paths: Mapping[Feed, str],
    output_dir: str,
    strict: bool = False,
) -> dict[Feed, LoadResult]:
    """Load the given feeds into ``output_dir``, quarantining invalid lines and files.

    In ``strict`` mode, a single bad line raises ``RejectedDelivery`` before anything is written.
    """
    if strict:
        rejected = (
            validate_feeds(spark, paths)
            .where(~F.col("accepted"))
            .orderBy("feed", "source_file")
        )
        if file_names := [row.source_file for row in rejected.take(MAX_FILES_IN_ERROR)]:
            raise RejectedDelivery(
                f"wrong header or malformed lines, first in: {', '.join(file_names)}"
            )

    def load_feed(feed: Feed) -> LoadResult:
        return load_lines(read_lines(spark, paths[feed]), feed, output_dir)

    return dict(
        zip(
            paths,
            run_concurrently(spark, *(partial(load_feed, feed) for feed in paths)),
            strict=True,
        )
    )


def load_telemetry_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load archived telemetry: one typed row, with its source file, per well-formed line with a complete key."""
    return load_archives(spark, data_dir, [TELEMETRY], output_dir)[TELEMETRY].rows


def load_maintenance_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load archived maintenance files: one typed row, with its source file, per well-formed line with an event ID."""
    return load_archives(spark, data_dir, [MAINTENANCE], output_dir)[MAINTENANCE].rows


def load_roster_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load archived roster files: one typed row, with its source file, per well-formed line with an operator ID."""
    return load_archives(spark, data_dir, [ROSTER], output_dir)[ROSTER].rows


def csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all archived feeds and return each rejected line with its feed, source file and rejection reason."""
    loads = load_archives(spark, data_dir, FEEDS, output_dir)
    return reduce(DataFrame.union, (result.quarantine for result in loads.values()))


def recover_reordered_telemetry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archived telemetry files, then recover rows from those rejected for reordered columns."""
    output_dir = output_dir or scratch_path(spark, "loads")
    load_archives(spark, data_dir, [TELEMETRY], output_dir)
    return recover_reordered_files(spark, TELEMETRY, output_dir)


def strict_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archived file passes strict validation: a valid header and no malformed lines."""
    return validate_feeds(
        spark, resolve_feed_paths(restore_deliveries(spark, data_dir))
    )


def load_archives(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed], output_dir: str | None
) -> dict[Feed, LoadResult]:
    """Run ``load_feeds`` on the archived files in ``data_dir``."""
    paths = resolve_feed_paths(restore_deliveries(spark, data_dir, feeds), feeds)
    return load_feeds(spark, paths, output_dir or scratch_path(spark, "loads"))


def _get_validated_table(
    spark: SparkSession, output_dir: str, feed: Feed, suffix: str
) -> PartitionedTable:
    return PartitionedTable(
        spark,
        output_dir,
        f"{feed.name}_{suffix}",
        build_validated_schema(feed),
        "verdict",
    )


def _write_validated_lines(validated: DataFrame, table: PartitionedTable) -> int:
    """Write the validated lines without a shuffle and return the number of loaded rows."""
    is_rejected = F.col("defect").isNotNull()
    audit_columns = {
        "loaded_at": utc_now(),
        "verdict": F.when(is_rejected, "rejected").otherwise("loaded"),
    }
    rejection_columns = {
        name: F.when(is_rejected, F.col(name)) for name in ("path", "raw_line")
    }
    observed, get_counts = observe_metrics(
        validated.withColumns(audit_columns | rejection_columns),
        loaded=F.count_if(~is_rejected),
    )
    writer = observed.write.option("partitionOverwriteMode", "static").partitionBy(
        table.partition_column
    )
    writer.parquet(table.path, mode="overwrite")
    return get_counts()["loaded"]


def _write_quarantine(
    rejected: DataFrame, feed: Feed, path: str
) -> tuple[DataFrame, dict[str, int]]:
    lines = drop_headers(
        rejected.select("source_file", "path", "raw_line", "defect", "header_copy")
    )
    observed, get_counts = observe_metrics(
        lines.select(
            F.lit(feed.name).alias("feed"),
            "source_file",
            "raw_line",
            F.col("defect").alias("reason"),
        ),
        null_key=F.count_if(F.col("reason") == NULL_KEY),
        malformed=F.count_if(F.col("reason") != NULL_KEY),
    )
    observed.write.parquet(path, mode="overwrite")
    return (
        rejected.sparkSession.read.schema(QUARANTINE_SCHEMA).parquet(path),
        get_counts(),
    )

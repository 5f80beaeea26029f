"""Streaming ingestion of telemetry files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import sum_columns
from millwright.plans.loads import QUARANTINE_SCHEMA, build_validated_schema, load_lines
from millwright.schemas import LONG, TELEMETRY, TEXT, TIME, schema
from millwright.sources.archives import land_new_files, read_archive
from millwright.sources.csv_feeds import NULL_KEY, stream_lines
from millwright.streaming.live import LiveTable

LINE_COUNT_COLUMNS = ("data_lines", "quarantined", "null_key", "loaded")
LEDGER_SCHEMA = schema(
    source_file=TEXT,
    **dict.fromkeys(LINE_COUNT_COLUMNS, LONG),
    first_reading=TIME,
    last_reading=TIME,
    batch=LONG,
)


class TelemetryIngest(LiveTable):
    """Loads each file from ``stream_lines`` exactly once. A micro-batch overwrites its own partition of each table."""

    name = "telemetry_ingest"

    def prepare(self, lines: DataFrame) -> DataFrame:
        return lines

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        load_result = load_lines(batch_df, TELEMETRY, self.folder, batch_id)
        lines = load_result.rows.unionByName(
            load_result.quarantine, allowMissingColumns=True
        )
        reason = F.col("reason")
        ledger_entries = lines.groupBy("source_file").agg(
            F.count("*").alias("data_lines"),
            F.count_if(reason != NULL_KEY).alias("quarantined"),
            F.count_if(reason == NULL_KEY).alias("null_key"),
            F.count_if(reason.isNull()).alias("loaded"),
            F.min("timestamp").alias("first_reading"),
            F.max("timestamp").alias("last_reading"),
        )
        self.table("ledger", LEDGER_SCHEMA, "batch").land(ledger_entries, batch_id)

    def loaded(self) -> DataFrame:
        """Return all valid rows loaded so far, with their source file and load time."""
        lines = self.table(
            "telemetry_lines", build_validated_schema(TELEMETRY), "batch"
        ).read()
        return lines.where(F.col("verdict") == "loaded").select(
            *TELEMETRY.columns, "source_file", "loaded_at"
        )

    def quarantine(self) -> DataFrame:
        """Return all lines rejected so far."""
        return self.table("telemetry_quarantine", QUARANTINE_SCHEMA, "batch").read()

    def read(self) -> DataFrame:
        """Return the ledger of line counts per file by load outcome. A file may span several micro-batches."""
        ledger_entries = self.table("ledger", LEDGER_SCHEMA, "batch").read()
        return ledger_entries.groupBy("source_file").agg(
            *sum_columns(*LINE_COUNT_COLUMNS),
            F.min("first_reading").alias("first_reading"),
            F.max("last_reading").alias("last_reading"),
        )


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream archived telemetry files into the loaded and quarantine tables, and return the per-file ledger.

    Rerunning with the same ``output_dir`` resumes from the checkpoint without reloading any file.
    """
    job = TelemetryIngest(spark, output_dir)
    return job.catch_up(
        stream_lines(
            spark, land_new_files(read_archive(spark, data_dir, TELEMETRY), job.folder)
        )
    )

"""A live table of the latest status of each production line."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import null_to_false
from millwright.functions.times import date_of
from millwright.operators.staging import stage
from millwright.operators.versions import (
    keep_latest,
    drop_null_keys,
    repartition_versions,
    get_version_order,
)
from millwright.schemas import (
    BOOLEAN,
    INT,
    LINE_KEY,
    READING_KEY,
    TELEMETRY,
    TIME,
    extend_schema,
    schema,
)
from millwright.sources.store import PartitionedTable
from millwright.sources.tables import stream_feed
from millwright.streaming.live import LiveTable

SILENCE_THRESHOLD = timedelta(hours=2)
STATUS_COLUMNS = ("machine_state", "product_id", "order_id", "operator_id", "oee")
LINE_STATUS_SCHEMA = schema(
    **TELEMETRY.types(*LINE_KEY),
    last_seen=TIME,
    **TELEMETRY.types(*STATUS_COLUMNS),
    maintenance_overdue=BOOLEAN,
    silent=BOOLEAN
)


class LiveLineStatus(LiveTable):
    """The latest reading per line. State is bounded at one row per line, so it is kept in Spark's state store.

    Every micro-batch overwrites the whole table, since ``silent`` depends on the latest reading across all lines.
    """

    name = "live_line_status"
    output_mode = "complete"

    def prepare(self, telemetry: DataFrame) -> DataFrame:
        order_by = ["timestamp", "received_at"]
        columns = ["timestamp", *STATUS_COLUMNS, "maintenance_due_date"]
        readings = drop_null_keys(telemetry, READING_KEY).select(
            *LINE_KEY, *get_version_order(telemetry, LINE_KEY, order_by, columns)
        )
        latest = keep_latest(
            repartition_versions(readings, LINE_KEY), LINE_KEY, order_by, columns
        )
        is_overdue = null_to_false(F.col("maintenance_due_date") < date_of("timestamp"))
        return latest.select(
            *LINE_KEY,
            F.col("timestamp").alias("last_seen"),
            *STATUS_COLUMNS,
            is_overdue.alias("maintenance_overdue")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        statuses = stage(batch_df)
        is_silent = (
            F.col("last_seen")
            < statuses.agg(F.max("last_seen")).scalar() - SILENCE_THRESHOLD
        )
        self._board().replace(
            ["0"], statuses.withColumns({"silent": is_silent, "part": F.lit(0)})
        )

    def read(self) -> DataFrame:
        return self._board().read().drop("part")

    def _board(self) -> PartitionedTable:
        """Return the status table. Its single partition is swapped whole, so a crash cannot leave two rows for a line."""
        return self.table("board", extend_schema(LINE_STATUS_SCHEMA, part=INT), "part")


def stream_line_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest status of each line, flagging lines that have stopped reporting."""
    return LiveLineStatus(spark, output_dir).catch_up(
        stream_feed(spark, data_dir, TELEMETRY)
    )

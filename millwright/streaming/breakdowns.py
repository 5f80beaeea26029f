"""Join breakdowns to their preceding readings, regardless of which feed arrives first."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import present
from millwright.functions.rules import is_breakdown
from millwright.functions.times import date_of
from millwright.operators.lookups import join_lookup
from millwright.operators.temporal import join_in_range, filter_candidate_points
from millwright.operators.versions import drop_null_keys
from millwright.schemas import (
    DATE,
    LINE_KEY,
    LONG,
    MAINTENANCE,
    READING_KEY,
    SENSORS,
    TELEMETRY,
    schema,
)
from millwright.sources.batch_log import BatchLog
from millwright.sources.store import offset_date_partition
from millwright.sources.tables import stream_feed
from millwright.streaming.live import LiveTable

LOOKBACK_WINDOW = timedelta(hours=2)
BREAKDOWN_FIELDS = MAINTENANCE.types("event_id", "start_time", *LINE_KEY)
READING_FIELDS = TELEMETRY.types(*LINE_KEY, "timestamp", *SENSORS)
LANDING_SCHEMA = schema(**BREAKDOWN_FIELDS | READING_FIELDS, date=DATE, batch=LONG)
PAIRS_SCHEMA = schema(**BREAKDOWN_FIELDS | READING_FIELDS, batch=LONG)


class LiveBreakdownContext(LiveTable):
    """A stream-stream join that persists both sides in a table and appends each distinct pair exactly once.

    A pair is emitted in the first micro-batch in which both of its sides are available.
    """

    name = "live_breakdown_context"

    def prepare(self, telemetry: DataFrame, maintenance: DataFrame) -> DataFrame:
        readings = drop_null_keys(telemetry, READING_KEY).select(
            *READING_FIELDS, date_of("timestamp").alias("date")
        )
        breakdowns = drop_null_keys(maintenance, MAINTENANCE.key).where(is_breakdown())
        return readings.unionByName(
            breakdowns.select(*BREAKDOWN_FIELDS, date_of("start_time").alias("date")),
            allowMissingColumns=True,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        landing_table = self.table("landed_rows", LANDING_SCHEMA)
        dates = _add_adjacent_dates(BatchLog(landing_table).add(batch_df, batch_id), 1)
        affected_lines = (
            landing_table.read(dates)
            .where(F.col("batch") == batch_id)
            .select(*LINE_KEY)
            .distinct()
        )
        breakdowns = join_lookup(
            landing_table.read(dates).where(present("event_id")),
            affected_lines,
            LINE_KEY,
        )
        range_args = (
            LINE_KEY,
            F.col("start_time") - LOOKBACK_WINDOW,
            F.col("start_time"),
            "timestamp",
        )
        readings = filter_candidate_points(
            breakdowns, landing_table.read(_add_adjacent_dates(dates, -1)), *range_args
        )
        pairs = join_in_range(
            breakdowns.groupBy(*BREAKDOWN_FIELDS).agg(
                F.min("batch").alias("breakdown_batch")
            ),
            readings.groupBy(*READING_FIELDS).agg(
                F.min("batch").alias("reading_batch")
            ),
            *range_args,
        )
        new_pairs = pairs.where(
            F.greatest("breakdown_batch", "reading_batch") == batch_id
        )
        self.table("pairs", PAIRS_SCHEMA, "batch").land(new_pairs, batch_id)

    def read(self) -> DataFrame:
        return self.table("pairs", PAIRS_SCHEMA, "batch").read().drop("batch")


def stream_breakdown_context(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream both feeds and join each reported breakdown to the readings from the preceding two hours."""
    streams = stream_feed(spark, data_dir, TELEMETRY), stream_feed(
        spark, data_dir, MAINTENANCE
    )
    return LiveBreakdownContext(spark, output_dir).catch_up(*streams)


def _add_adjacent_dates(dates: set[str], offset: int) -> set[str]:
    """Return the dates plus each one shifted by ``offset`` days, since the lookback window can cross midnight."""
    return dates | {offset_date_partition(day, offset) for day in dates}

"""Live tables of clean readings, shift facts and maintenance spend, updated as corrections arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.facts.readings import with_oee
from millwright.functions.columns import total, null_if_negative
from millwright.functions.rules import is_unplanned
from millwright.functions.times import date_of
from millwright.operators.versions import (
    RECEIPT_ORDER,
    keep_latest,
    drop_null_keys,
    repartition_versions,
)
from millwright.plans.incremental import IncrementalFacts, combine_feeds
from millwright.plans.upserts import EventStore
from millwright.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    MAINTENANCE,
    READING_KEY,
    TELEMETRY,
    TEXT,
    extend_schema,
    schema,
)
from millwright.sources.batch_log import BatchLog
from millwright.sources.tables import stream_feed
from millwright.streaming.live import LiveTable

VERSIONS_SCHEMA = extend_schema(
    TELEMETRY.table_schema,
    oee_calculated=DOUBLE,
    is_high_performance=BOOLEAN,
    date=DATE,
    batch=LONG,
)
DAILY_SPEND_SCHEMA = schema(
    date=DATE,
    factory_id=TEXT,
    events=LONG,
    open_events=LONG,
    unplanned_breakdowns=LONG,
    total_downtime_min=LONG,
    total_cost_eur=DOUBLE,
)


class LiveReadings(LiveTable):
    """The latest version of each reading, regardless of arrival order.

    Each micro-batch is deduplicated and appended. Reads deduplicate across batches; compaction drops old versions.
    """

    name = "live_readings"

    def prepare(self, telemetry: DataFrame) -> DataFrame:
        return with_oee(drop_null_keys(telemetry, READING_KEY)).withColumn(
            "date", date_of("timestamp")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        BatchLog(self.table("readings", VERSIONS_SCHEMA), self._latest).add(
            self._latest(batch_df), batch_id
        )

    def read(self) -> DataFrame:
        return self._latest(
            self.table("readings", VERSIONS_SCHEMA).read().drop("batch")
        ).drop("date")

    @staticmethod
    def _latest(versions: DataFrame) -> DataFrame:
        key = [*READING_KEY, "date"]
        return keep_latest(repartition_versions(versions, key), key, RECEIPT_ORDER)


def stream_clean_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a live table of the latest version of each reading, with recomputed OEE."""
    return LiveReadings(spark, output_dir).catch_up(
        stream_feed(spark, data_dir, TELEMETRY)
    )


class LiveShiftFacts(LiveTable):
    """The shift fact table. Both feeds share one stream, giving a single writer and one run per micro-batch."""

    name = "live_shift_facts"

    def prepare(self, telemetry: DataFrame, maintenance: DataFrame) -> DataFrame:
        return combine_feeds(telemetry, maintenance)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        IncrementalFacts(self.spark, self.folder).apply_delivery(batch_id, batch_df)

    def read(self) -> DataFrame:
        return IncrementalFacts(self.spark, self.folder).facts.read().drop("last_run")


def stream_shift_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the shift fact table from the telemetry and maintenance streams."""
    streams = stream_feed(spark, data_dir, TELEMETRY), stream_feed(
        spark, data_dir, MAINTENANCE
    )
    return LiveShiftFacts(spark, output_dir).catch_up(*streams)


class LiveSpend(LiveTable):
    """Daily totals per factory over the current version of each maintenance event."""

    name = "live_maintenance_spend"

    def prepare(self, maintenance: DataFrame) -> DataFrame:
        return drop_null_keys(maintenance, MAINTENANCE.key)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        store = EventStore(self.spark, self.folder)
        upsert = store.prepare(batch_df)
        totals = upsert.events.groupBy("date", "factory_id").agg(
            F.count("*").alias("events"),
            F.count_if(F.col("end_time").isNull()).alias("open_events"),
            F.count_if(is_unplanned()).alias("unplanned_breakdowns"),
            total(null_if_negative("downtime_min")).alias("total_downtime_min"),
            total(null_if_negative("cost_eur")).alias("total_cost_eur"),
        )
        self.table("daily_spend", DAILY_SPEND_SCHEMA).replace(upsert.dates, totals)
        store.table.rewrite(upsert.dates, upsert.events)

    def read(self) -> DataFrame:
        return self.table("daily_spend", DAILY_SPEND_SCHEMA).read()


def stream_maintenance_spend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each factory's daily maintenance spend and open event count as events open, close and change."""
    return LiveSpend(spark, output_dir).catch_up(
        stream_feed(spark, data_dir, MAINTENANCE)
    )

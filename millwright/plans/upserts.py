"""Upsert readings and maintenance events into tables that hold the current version of each record."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.times import date_of, in_time_range
from millwright.operators.lookups import join_lookup
from millwright.operators.staging import Measured, stage_with_metrics
from millwright.operators.versions import (
    RECEIPT_ORDER,
    keep_latest,
    drop_null_keys,
    repartition_versions,
)
from millwright.plans.loads import load_telemetry_csv
from millwright.schemas import (
    DATE,
    INT,
    MAINTENANCE,
    READING_KEY,
    TELEMETRY,
    TEXT,
    TIME,
    extend_schema,
    schema,
)
from millwright.session import run_concurrently
from millwright.sources.batch_log import find_fragmented_partitions
from millwright.sources.folders import scratch_path
from millwright.sources.store import PartitionedTable
from millwright.sources.tables import read_feed, read_readings

EVENT_INDEX_SCHEMA = schema(event_id=TEXT, date=DATE, bucket=INT)
INDEX_BUCKETS = 32


class ReadingStore:
    """A telemetry table with one row per reading, partitioned by date."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = PartitionedTable(
            spark, output_dir, "readings", extend_schema(TELEMETRY.fields, date=DATE)
        )

    def replace_all(self, readings: DataFrame) -> None:
        self.table.replace_all(_select_fields_with_date(readings))

    def merge(self, updates: DataFrame) -> DataFrame:
        """Upsert rows loaded from files, rewriting only their dates. The file name that sorts last takes precedence.

        Returns the full table with each key's ``action``: inserted, updated, unchanged or kept.
        """
        self.table.recover()
        dates = self.table.partitions_of(_select_fields_with_date(updates))
        unaffected = self.table.read(self.table.partitions() - dates).withColumn(
            "action", F.lit("kept")
        )

        payload = F.struct(
            *(name for name in TELEMETRY.columns if name not in READING_KEY)
        )
        existing = self.table.read(dates).select(*READING_KEY, payload.alias("old"))
        versions = repartition_versions(updates, READING_KEY)
        incoming = keep_latest(versions, READING_KEY, ["source_file"]).select(
            *READING_KEY, payload.alias("new")
        )
        old, new = F.col("old"), F.col("new")
        action = (
            F.when(old.isNull(), "inserted")
            .when(new.isNull(), "kept")
            .when(old == new, "unchanged")
            .otherwise("updated")
        )
        merged = (
            existing.join(incoming, list(READING_KEY), "full")
            .withColumn("row", F.coalesce(new, old))
            .select(
                *READING_KEY,
                "row.*",
                date_of("timestamp").alias("date"),
                action.alias("action"),
            )
        )
        return self.table.rewrite(dates, merged).unionByName(unaffected).drop("date")


@dataclass(frozen=True)
class EventChange:
    """The start dates affected by a delivery, and all events on those dates after the merge."""

    dates: set[str]
    events: DataFrame


class EventStore:
    """The current version of each maintenance event and when it was first received, partitioned by start date.

    A hash-bucketed index records every start date an event has had, so merges can prune partitions. The index is
    written first and only grows, so it never lags the events. Always open a store with the same ``buckets``.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, buckets: int = INDEX_BUCKETS
    ):
        event_schema = extend_schema(
            MAINTENANCE.table_schema, first_received_at=TIME, date=DATE
        )
        self.table = PartitionedTable(spark, output_dir, "current_events", event_schema)
        self._index = PartitionedTable(
            spark, output_dir, "event_dates", EVENT_INDEX_SCHEMA, "bucket"
        )
        self._bucket = F.pmod(F.xxhash64("event_id"), F.lit(buckets)).cast("int")

    def read(self) -> DataFrame:
        return self.table.read().drop("date")

    def prepare(self, delivery: DataFrame) -> EventChange:
        """Compute a merge without writing the events. A corrected start date affects both the old and new partitions."""
        self.table.recover()
        valid_events = drop_null_keys(delivery, MAINTENANCE.key)
        latest = _get_latest_events(
            valid_events.withColumn("first_received_at", F.col("received_at"))
        )
        incoming = stage_with_metrics(
            latest, buckets=F.collect_set(self._bucket.cast("string"))
        )
        dates = self._dates_of(incoming)
        return EventChange(
            dates,
            _get_latest_events(self.table.read(dates).unionByName(incoming.frame)),
        )

    def merge(self, delivery: DataFrame) -> None:
        """Upsert a delivery. Merges are idempotent and order-independent."""
        change = self.prepare(delivery)
        self.table.rewrite(change.dates, change.events)

    def _dates_of(self, incoming: Measured) -> set[str]:
        """Add the incoming events to the index and return all their indexed dates."""
        index = self._index
        buckets = set(incoming.metrics["buckets"])
        index.recover()
        if fragmented := find_fragmented_partitions(
            index, buckets & index.partitions()
        ):
            index.rewrite(fragmented, index.read(fragmented).distinct())
        index.append(
            incoming.frame.select("event_id", "date", self._bucket.alias("bucket"))
        )
        event_ids = replace(incoming, frame=incoming.frame.select("event_id"))
        return self.table.partitions_of(
            join_lookup(index.read(buckets), event_ids, ["event_id"])
        )


def merge_csv_into_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the current readings, upsert the archived telemetry files and report each key's merge action."""
    output_dir = output_dir or scratch_path(spark, "merge")
    store = ReadingStore(spark, output_dir)
    _, updates = run_concurrently(
        spark,
        lambda: store.replace_all(read_readings(spark, data_dir)),
        lambda: load_telemetry_csv(spark, data_dir, output_dir),
    )
    return store.merge(updates)


def upsert_maintenance_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2026, 3, 2),
) -> DataFrame:
    """Load maintenance events received before ``cutoff``, upsert the rest and return each event's current row."""
    store = EventStore(spark, output_dir or scratch_path(spark, "events"))
    events = read_feed(spark, data_dir, MAINTENANCE)
    store.merge(events.where(in_time_range("received_at", None, cutoff)))
    store.merge(events.where(in_time_range("received_at", cutoff, None)))
    return store.read()


def _select_fields_with_date(readings: DataFrame) -> DataFrame:
    return readings.select(*TELEMETRY.columns, date_of("timestamp").alias("date"))


def _get_latest_events(versions: DataFrame) -> DataFrame:
    value_columns = [
        name
        for name in MAINTENANCE.table_schema.fieldNames()
        if name not in MAINTENANCE.key
    ]
    latest = keep_latest(
        versions,
        MAINTENANCE.key,
        RECEIPT_ORDER,
        value_columns,
        first_received_at=F.min("first_received_at"),
    )
    return latest.withColumn("date", date_of("start_time"))

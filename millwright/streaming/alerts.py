"""Generate one alert per period of sustained high vibration."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.columns import null_to_false
from millwright.functions.times import date_of
from millwright.operators.lookups import join_lookup
from millwright.operators.sequences import aggregate_run_segments
from millwright.operators.skew import with_balanced_slices
from millwright.operators.staging import stage, stage_with_metrics
from millwright.operators.versions import drop_null_keys
from millwright.schemas import (
    DATE,
    DOUBLE,
    LINE_KEY,
    LONG,
    MAX_READING_GAP,
    READING_KEY,
    TELEMETRY,
    TEXT,
    TIME,
    schema,
)
from millwright.sources.batch_log import BatchLog
from millwright.sources.store import PartitionedTable, offset_date_partition
from millwright.sources.tables import stream_feed
from millwright.streaming.live import LiveTable

VIBRATION_THRESHOLD = 4.0
MIN_CONSECUTIVE_HITS = 3
HITS_SCHEMA = schema(
    timestamp=TIME,
    factory_id=TEXT,
    line_id=TEXT,
    date=DATE,
    vibration_mm_s=DOUBLE,
    batch=LONG,
)
ALERTS_SCHEMA = schema(
    factory_id=TEXT,
    line_id=TEXT,
    alert_start=TIME,
    alert_end=TIME,
    hits=LONG,
    peak_vibration=DOUBLE,
    end_date=DATE,
)


def find_alerts(hits: DataFrame) -> DataFrame:
    """Find runs of at least ``MIN_CONSECUTIVE_HITS`` hits. Input must be unique by line and timestamp."""
    segments = aggregate_run_segments(
        hits,
        LINE_KEY,
        "timestamp",
        longest_step=MAX_READING_GAP,
        shortest=MIN_CONSECUTIVE_HITS,
        peak=F.max("vibration_mm_s"),
    )
    runs = segments.groupBy(*LINE_KEY, F.col("run_start").alias("alert_start")).agg(
        F.max("piece_end").alias("alert_end"),
        F.sum("length").alias("hits"),
        F.max("peak").alias("peak_vibration"),
    )
    return runs.where(F.col("hits") >= MIN_CONSECUTIVE_HITS).withColumn(
        "end_date", date_of("alert_end")
    )


class LiveVibrationAlerts(LiveTable):
    """Maintains alerts, retaining all hits (readings above the threshold) as a late one can start, extend or merge runs.

    Each batch reprocesses only its own lines around its own dates and rewrites only partitions whose alerts change.
    """

    name = "live_vibration_alerts"

    def prepare(self, telemetry: DataFrame) -> DataFrame:
        hits = drop_null_keys(telemetry, READING_KEY).where(
            F.col("vibration_mm_s") > VIBRATION_THRESHOLD
        )
        return hits.withColumn("date", date_of("timestamp")).select(
            *READING_KEY, "date", "vibration_mm_s"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        hits = self.table("hits", HITS_SCHEMA)
        alerts = self.table("alerts", ALERTS_SCHEMA, "end_date")
        alerts.recover()
        batch_dates = BatchLog(hits, _deduplicate_hits).add(batch, batch_id)
        if not batch_dates:
            return
        lines = stage_with_metrics(
            hits.read(batch_dates)
            .where(F.col("batch") == batch_id)
            .select(*LINE_KEY)
            .distinct()
        )

        # A new hit can merge runs on adjacent dates, and existing alerts on those dates may span additional dates.
        nearby_dates = {
            offset_date_partition(day, offset)
            for day in batch_dates
            for offset in (-1, 0, 1)
        }
        dates = nearby_dates | _get_affected_dates(
            join_lookup(
                alerts.read(_get_partitions_since(alerts, min(nearby_dates))),
                lines,
                LINE_KEY,
            ),
            nearby_dates,
        )
        history = with_balanced_slices(
            join_lookup(hits.read(dates), lines, LINE_KEY), LINE_KEY, "timestamp"
        )
        existing = join_lookup(
            alerts.read(_get_partitions_since(alerts, min(dates))), lines, LINE_KEY
        )
        changes = stage(_diff_alerts(existing, find_alerts(_deduplicate_hits(history))))

        if changed_partitions := alerts.partitions_of(changes):
            unchanged = alerts.read(changed_partitions).join(
                changes.where("is_stored"), [*LINE_KEY, "alert_start"], "anti"
            )
            alerts.rewrite(
                changed_partitions,
                unchanged.unionByName(changes.where("NOT is_stored").drop("is_stored")),
            )

    def read(self) -> DataFrame:
        return self.table("alerts", ALERTS_SCHEMA, "end_date").read().drop("end_date")


def stream_vibration_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one alert per period of sustained high vibration on a line, rather than one per reading."""
    return LiveVibrationAlerts(spark, output_dir).catch_up(
        stream_feed(spark, data_dir, TELEMETRY)
    )


def _deduplicate_hits(hits: DataFrame) -> DataFrame:
    return hits.groupBy(*READING_KEY, "date").agg(
        *(F.max(name).alias(name) for name in ("vibration_mm_s", "batch"))
    )


def _get_affected_dates(alerts: DataFrame, dates: set[str]) -> set[str]:
    """Return all dates spanned by alerts that overlap any of the given dates."""
    alert_dates = F.sequence(date_of("alert_start"), "end_date").cast("array<string>")
    affected_dates = (
        alerts.where(F.arrays_overlap(alert_dates, F.lit(sorted(dates))))
        .select(F.explode(alert_dates))
        .distinct()
    )
    return {day for (day,) in affected_dates.collect()}


def _diff_alerts(existing: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return existing alerts now covered by another alert (deletes) and recomputed alerts not covered by any (inserts).

    Runs only grow, so a run truncated by the reprocessed date range is covered by its existing alert and dropped.
    """
    combined = existing.withColumn("is_stored", F.lit(True)).unionByName(
        recomputed.withColumn("is_stored", F.lit(False))
    )
    longest_first = map(F.desc, ("alert_end", "hits", "peak_vibration", "is_stored"))
    preceding_window = (
        Window.partitionBy(*LINE_KEY)
        .orderBy("alert_start", *longest_first)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_covered = null_to_false(
        F.col("alert_end") <= F.max("alert_end").over(preceding_window)
    )
    return (
        combined.withColumn("covered", is_covered)
        .where(F.col("covered") == F.col("is_stored"))
        .drop("covered")
    )


def _get_partitions_since(table: PartitionedTable, start_date: str) -> set[str]:
    return {day for day in table.partitions() if day >= start_date}

"""Maintenance events joined with telemetry: shift attribution, lost output and before/after comparisons."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.facts.shifts import maintenance_totals
from millwright.functions.columns import (
    null_to_false,
    alias_all,
    present,
    safe_divide,
    total,
)
from millwright.functions.times import MICROSECOND, date_of, hours_between
from millwright.operators.sequences import greatest_before, aggregate_run_segments
from millwright.operators.skew import with_balanced_slices
from millwright.operators.spans import summarize_spans, with_window_totals
from millwright.operators.staging import stage
from millwright.operators.temporal import join_as_of
from millwright.operators.versions import drop_null_keys
from millwright.schemas import (
    LINE_KEY,
    LINE_DAY_KEY,
    READING_KEY,
    READING_PERIOD,
    TELEMETRY,
)
from millwright.sources.tables import read_events, read_feed, read_readings

SHIFT_LENGTH = timedelta(hours=8)
COMPARISON_PERIOD = timedelta(hours=4)


def attribute_to_shifts(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Aggregate maintenance by the line's last reported shift, looking back up to ``SHIFT_LENGTH`` from each event.

    Readings are first collapsed locally into segments of the same shift, so only the segments are joined to events.
    """
    segments = aggregate_run_segments(
        readings.where(present("shift")),
        LINE_KEY,
        "timestamp",
        ["shift"],
        longest_step=SHIFT_LENGTH,
    )
    last_segment = greatest_before(F.struct("piece_end", "shift"))
    staged_segments = stage(
        segments.select(*LINE_KEY, "run_start", "piece_end", "shift")
    )
    joined = join_as_of(
        events,
        staged_segments,
        LINE_KEY,
        "start_time",
        "run_start",
        last_segment,
        inclusive=True,
    )
    shift = F.when(
        F.col("match.piece_end") >= F.col("start_time") - SHIFT_LENGTH,
        F.col("match.shift"),
    )
    return joined.groupBy(
        date_of("start_time").alias("date"), *LINE_KEY, shift.alias("shift")
    ).agg(*maintenance_totals())


def shift_maintenance_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each maintenance event to the shift in which it started, rather than to every shift of the day."""
    events = read_events(
        spark, data_dir, *LINE_KEY, "start_time", "downtime_min", "cost_eur"
    )
    return attribute_to_shifts(events, read_readings(spark, data_dir, "shift"))


def measure_lost_output(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Summarize the half-hour readings overlapping each event: their count, work orders and shortfall against plan."""
    valid_events = events.where(
        present(*LINE_KEY) & (F.col("start_time") < F.col("end_time"))
    )
    span_start = F.col("start_time") - (READING_PERIOD - MICROSECOND)
    spans = valid_events.select(
        *LINE_KEY,
        *alias_all(span=F.col("event_id"), start=span_start, end=F.col("end_time")),
    )
    measures = {
        "readings": F.lit(1),
        "planned": F.col("planned_qty"),
        "produced": F.col("produced_qty"),
    }
    points = readings.select(
        *LINE_DAY_KEY,
        *alias_all(time=F.col("timestamp"), label=F.col("order_id"), **measures),
    )
    overlaps = summarize_spans(spans, points, LINE_KEY, list(measures))
    return (
        valid_events.join(
            overlaps.withColumnsRenamed({"span": "event_id", "distinct": "orders"}),
            "event_id",
            "left",
        )
        .select("event_id", *LINE_KEY, "readings", "orders", "planned", "produced")
        .fillna(0)
        .withColumn(
            "lost_units", F.greatest(F.col("planned") - F.col("produced"), F.lit(0))
        )
    )


def maintenance_output_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lost output and affected orders for each maintenance event, based on the readings it overlaps."""
    events = read_events(spark, data_dir, *LINE_KEY, "start_time", "end_time")
    return measure_lost_output(
        events,
        read_readings(spark, data_dir, "order_id", "planned_qty", "produced_qty"),
    )


def compare_before_after(
    events: DataFrame, readings: DataFrame, period: timedelta = COMPARISON_PERIOD
) -> DataFrame:
    """Compute mean vibration and OEE over the ``period`` before each event starts and the ``period`` after it ends."""
    windows = (
        events.where(present(*LINE_KEY) & (F.col("start_time") <= F.col("end_time")))
        .withColumns(
            {"before": F.col("start_time") - period, "after": F.col("end_time")}
        )
        .unpivot(
            ["event_id", "maintenance_type", *LINE_KEY],
            ["before", "after"],
            "side",
            "window_start",
        )
    )
    metrics = {"vibration": F.col("vibration_mm_s"), "oee": F.col("oee")}
    counts = {
        f"{name}_count": present(value).cast("int") for name, value in metrics.items()
    }
    totals = with_window_totals(
        windows,
        readings,
        LINE_KEY,
        "window_start",
        period,
        "timestamp",
        readings=F.lit(1),
        **metrics,
        **counts,
    )

    def sum_for_side(side: str, name: str) -> Column:
        return total(F.when(F.col("side") == side, F.col(name)))

    def mean_for_side(side: str, name: str) -> Column:
        return safe_divide(
            sum_for_side(side, name), sum_for_side(side, f"{name}_count")
        )

    sides = ("before", "after")
    return totals.groupBy("event_id", "maintenance_type").agg(
        *(sum_for_side(side, "readings").alias(f"readings_{side}") for side in sides),
        *(
            mean_for_side(side, name).alias(f"{name}_{side}")
            for name in metrics
            for side in sides
        ),
    )


def maintenance_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vibration and OEE for the four hours before and the four hours after each maintenance event."""
    events = read_events(
        spark, data_dir, *LINE_KEY, "maintenance_type", "start_time", "end_time"
    )
    return compare_before_after(
        events, read_readings(spark, data_dir, "oee", "vibration_mm_s")
    )


def with_last_maintenance(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Enrich each reading with its line's last completed event, the hours since it ended, and an overdue flag."""
    completed_events = events.where(F.col("start_time") <= F.col("end_time"))
    last_event = greatest_before(
        F.struct("end_time", "event_id", "maintenance_type", "next_due_date")
    )
    return join_as_of(
        readings,
        completed_events,
        LINE_KEY,
        "timestamp",
        "end_time",
        last_event,
        inclusive=True,
    ).select(
        *readings.columns,
        F.col("match.event_id").alias("last_event_id"),
        F.col("match.maintenance_type").alias("last_maintenance_type"),
        hours_between("match.end_time", "timestamp").alias("hours_since"),
        null_to_false(date_of("timestamp") > F.col("match.next_due_date")).alias(
            "overdue"
        ),
    )


def time_since_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per reading, the line's last completed maintenance, the hours since, and whether the next is overdue."""
    reading_keys = drop_null_keys(
        read_feed(spark, data_dir, TELEMETRY), READING_KEY
    ).select(*READING_KEY)
    return with_last_maintenance(
        with_balanced_slices(reading_keys, LINE_KEY, "timestamp").distinct(),
        read_events(spark, data_dir),
    )

"""Stoppages found in telemetry but missing from the maintenance log, which make the fact tables understate downtime."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import null_to_false, null_to_zero, sum_columns
from millwright.functions.times import MINUTE
from millwright.operators.sequences import aggregate_run_segments
from millwright.operators.staging import stage
from millwright.operators.temporal import with_overlap
from millwright.schemas import LINE_KEY, MAX_READING_GAP, READING_PERIOD
from millwright.sources.tables import read_events, read_readings

# Machine states (uppercase) that should have a matching maintenance event.
STOPPED_STATES = ("DOWN", "SERVICE")


def find_stoppages(readings: DataFrame) -> DataFrame:
    """Group consecutive readings in a stopped state into stoppages.

    State matching ignores case and surrounding spaces. A stoppage extends to the end of its last half-hour reading.
    """
    is_stopped = null_to_false(F.upper(F.trim("machine_state")).isin(*STOPPED_STATES))
    shortfall = F.greatest(
        null_to_zero("planned_qty").cast("long") - null_to_zero("produced_qty"),
        F.lit(0),
    )
    segments = aggregate_run_segments(
        readings.withColumn("is_stopped", is_stopped),
        LINE_KEY,
        "timestamp",
        same=["is_stopped"],
        longest_step=MAX_READING_GAP,
        lost_units=F.sum(shortfall),
    )
    stopped_runs = segments.where("is_stopped").groupBy(
        *LINE_KEY, F.col("run_start").alias("stop_start")
    )
    return stopped_runs.agg(
        (F.max("piece_end") + READING_PERIOD).alias("stop_end"),
        F.sum("length").alias("readings"),
        *sum_columns("lost_units")
    )


def find_unmatched_stoppages(stoppages: DataFrame, events: DataFrame) -> DataFrame:
    """Return the stoppages that do not overlap any event on the same line.

    If an event's end time is missing or not after its start, its duration falls back to ``downtime_min``,
    with a minimum of one reading period.
    """
    start = F.col("start_time")
    end = F.col("end_time")
    fallback_end = start + F.greatest(
        F.col("downtime_min") * MINUTE, F.lit(READING_PERIOD)
    )
    event_intervals = events.withColumn(
        "end_time", F.when(end > start, end).otherwise(fallback_end)
    )
    flagged = with_overlap(
        stage(stoppages),
        event_intervals,
        LINE_KEY,
        ("stop_start", "stop_end"),
        ("start_time", "end_time"),
    )
    return flagged.where(~F.col("overlaps")).drop("overlaps")


def unbooked_stoppages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the periods when a line was down or being serviced with no logged maintenance, and the output lost."""
    readings = read_readings(
        spark, data_dir, "planned_qty", "produced_qty", "machine_state"
    )
    events = read_events(
        spark, data_dir, *LINE_KEY, "start_time", "end_time", "downtime_min"
    )
    return find_unmatched_stoppages(find_stoppages(readings), events)

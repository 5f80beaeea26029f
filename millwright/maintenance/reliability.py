"""Reports on line reliability, technician fix rates and follow-up due date compliance."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import present, safe_divide, total, null_if_negative
from millwright.functions.rules import is_breakdown
from millwright.functions.times import date_of, hours_between, minutes_between
from millwright.operators.quantiles import median, with_positions
from millwright.operators.sequences import least_after, with_previous
from millwright.operators.staging import stage
from millwright.operators.temporal import join_as_of
from millwright.schemas import LINE_KEY
from millwright.sources.tables import read_event_sequences

REPEAT_FAILURE_WINDOW = timedelta(hours=24)


def with_gap_hours(df: DataFrame) -> DataFrame:
    """Add ``gap_hours`` since the line's previous start time (null for the first). Expects distinct start times per line."""
    gap = hours_between("previous.start_time", "start_time")
    lagged = with_previous(
        df.withColumn("date", date_of("start_time")), LINE_KEY, "start_time"
    )
    return lagged.select(*df.columns, gap.alias("gap_hours"))


def measure_reliability(events: DataFrame) -> DataFrame:
    """Compute MTBF, the longest gap between breakdowns, MTTR and breakdown cost for each line with a breakdown."""
    downtime = null_if_negative("downtime_min")
    breakdowns_by_start = (
        events.where(is_breakdown())
        .groupBy(*LINE_KEY, "start_time")
        .agg(
            F.count("*").alias("breakdowns"),
            F.sum(downtime).alias("repair_minutes"),
            F.count(downtime).alias("timed_repairs"),
            F.sum(null_if_negative("cost_eur")).alias("cost"),
        )
    )
    return (
        with_gap_hours(breakdowns_by_start)
        .groupBy(*LINE_KEY)
        .agg(
            F.sum("breakdowns").alias("breakdowns"),
            F.avg("gap_hours").alias("mtbf_hours"),
            F.max("gap_hours").alias("longest_gap_hours"),
            safe_divide(F.sum("repair_minutes"), F.sum("timed_repairs")).alias(
                "mttr_minutes"
            ),
            total("cost").alias("breakdown_cost_eur"),
        )
    )


def line_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each line's mean time between failures (MTBF), mean time to repair (MTTR) and breakdown cost."""
    return measure_reliability(
        read_event_sequences(spark, data_dir, "reason", "downtime_min", "cost_eur")
    )


def check_follow_ups(events: DataFrame) -> DataFrame:
    """For each event with a due date, check when the next event of the same type started on its line.

    The status is evaluated as of the latest event's start date.
    """
    join_keys = [*LINE_KEY, "maintenance_type"]
    valid_events = events.where(present(*join_keys, "start_time"))
    next_start = least_after("start_time")
    joined = join_as_of(
        valid_events,
        valid_events,
        join_keys,
        "start_time",
        "start_time",
        next_start,
        inclusive=False,
    )

    report_date = valid_events.agg(date_of(F.max("start_time"))).scalar()
    days_past_due = F.datediff(F.coalesce("followed_on", report_date), "next_due_date")
    is_late = F.col("days_late") > 0
    has_follow_up = present("followed_on")
    status = (
        F.when(has_follow_up & is_late, "late")
        .when(has_follow_up, "on_time")
        .when(is_late, "overdue")
        .otherwise("pending")
    )
    return (
        joined.where(present("next_due_date"))
        .withColumn("followed_on", date_of("match"))
        .withColumn("days_late", F.greatest(days_past_due, F.lit(0)))
        .select(
            "event_id",
            *join_keys,
            "next_due_date",
            "followed_on",
            status.alias("status"),
            "days_late"
        )
    )


def due_date_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each maintenance event's scheduled follow-up started by its due date."""
    return check_follow_ups(
        read_event_sequences(spark, data_dir, "maintenance_type", "next_due_date")
    )


def match_repairs_to_next_breakdown(events: DataFrame) -> DataFrame:
    """Return completed breakdown repairs with ``next_breakdown``, the start of the line's next breakdown, if any."""
    breakdowns = events.where(is_breakdown())
    repairs = breakdowns.where(F.col("end_time") >= F.col("start_time"))
    next_start = least_after("start_time")
    return join_as_of(
        repairs,
        breakdowns,
        LINE_KEY,
        "end_time",
        "start_time",
        next_start,
        inclusive=False,
        name="next_breakdown",
    )


def rate_technicians(
    events: DataFrame, repeat_failure_window: timedelta = REPEAT_FAILURE_WINDOW
) -> DataFrame:
    """Compute each technician's fix rate and median repair time.

    A repair counts as failed if the line breaks down again within ``repeat_failure_window``.
    """
    has_failed = F.col("next_breakdown") <= F.col("end_time") + repeat_failure_window
    durations = (
        match_repairs_to_next_breakdown(events)
        .where(present("technician_id"))
        .groupBy(
            "technician_id", minutes_between("start_time", "end_time").alias("minutes")
        )
        .agg(F.count("*").alias("repairs"), F.count_if(has_failed).alias("failed"))
    )
    repair_count = F.sum("repairs")
    failed_count = F.sum("failed")
    return (
        with_positions(
            stage(durations), ["technician_id"], "minutes", "repairs", slice_width=60
        )
        .groupBy("technician_id")
        .agg(
            repair_count.alias("repairs"),
            failed_count.alias("failed_repairs"),
            ((repair_count - failed_count) / repair_count).alias("fix_rate"),
            median("minutes").alias("median_repair_min"),
        )
    )


def technician_fix_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each technician's repairs with no repeat breakdown on the line within 24 hours."""
    return rate_technicians(
        read_event_sequences(spark, data_dir, "reason", "end_time", "technician_id")
    )

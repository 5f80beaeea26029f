"""Interval analysis of maintenance events: net line downtime, peak concurrency and technician workload."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import alias_all, present
from millwright.functions.rules import is_unplanned
from millwright.functions.times import (
    DAY,
    MICROSECOND,
    date_of,
    exact_seconds_between,
    start_of_day,
)
from millwright.operators.sequences import (
    least_after,
    sum_before,
    with_running_aggregates,
)
from millwright.operators.skew import with_balanced_slices
from millwright.operators.staging import stage
from millwright.schemas import LINE_KEY
from millwright.sources.tables import read_events


def sweep_daily_intervals(
    events: DataFrame, keys: Sequence[str], **conditions: Column
) -> DataFrame:
    """Split events at midnight and run a sweep line, returning one row per key, date and start or end ``instant``.

    Each row has ``started``, the number of events that start or carry over into the day at that instant;
    ``seconds``, the time to the next instant; and, for each named condition, the number of active events matching it.
    Events are pre-aggregated per instant, and skewed (key, date) groups are split into finer time slices.
    """
    start = F.col("start_time")
    end = F.col("end_time")
    day_start = start_of_day("date")
    endpoints = F.array(
        F.struct(F.greatest(start, day_start).alias("instant"), F.lit(1).alias("step")),
        F.struct(
            F.least(end, day_start + DAY).alias("instant"), F.lit(-1).alias("step")
        ),
    )
    deltas = (
        events.where(present(*keys) & (start < end))
        .select(*keys, start, end, *alias_all(**conditions))
        .withColumn(
            "date", F.explode(F.sequence(date_of(start), date_of(end - MICROSECOND)))
        )
        .select("date", *keys, *conditions, F.inline(endpoints))
        .groupBy("date", *keys, "instant")
        .agg(
            F.count_if(F.col("step") > 0).alias("started"),
            *(
                F.sum(F.col(name).cast("int") * F.col("step")).alias(name)
                for name in conditions
            ),
        )
    )
    prefix_sums = {f"{name}_before": sum_before(name) for name in conditions}
    sliced = with_balanced_slices(stage(deltas), keys, "instant")
    cumulative = with_running_aggregates(
        sliced,
        ["date", *keys],
        ["instant"],
        next_instant=least_after("instant"),
        **prefix_sums,
    )
    active_counts = {name: F.col(name) + F.col(f"{name}_before") for name in conditions}
    return cumulative.withColumns(
        {"seconds": exact_seconds_between("instant", "next_instant"), **active_counts}
    )


def measure_downtime(events: DataFrame) -> DataFrame:
    """Compute downtime minutes per line and date: gross (summed over events) and net (overlaps counted once)."""
    return (
        sweep_daily_intervals(
            events, LINE_KEY, running=F.lit(True), unplanned=is_unplanned()
        )
        .groupBy("date", *LINE_KEY)
        .agg(
            F.sum("started").alias("events"),
            _weighted_minutes(F.col("running")).alias("gross_minutes"),
            _weighted_minutes(F.col("running") > 0).alias("net_minutes"),
            _weighted_minutes(F.col("unplanned") > 0).alias("unplanned_minutes"),
        )
    )


def net_daily_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each line's daily maintenance downtime in minutes, counting overlapping time once."""
    return measure_downtime(
        read_events(spark, data_dir, *LINE_KEY, "reason", "start_time", "end_time")
    )


def find_peak_concurrency(events: DataFrame) -> DataFrame:
    """Find the peak number of concurrent events per factory and date, and when it was first reached."""
    first_peak = F.min(F.struct((-F.col("running")).alias("fewer"), "instant"))
    return (
        sweep_daily_intervals(events, ["factory_id"], running=F.lit(True))
        .groupBy("date", "factory_id")
        .agg(
            *alias_all(
                active_events=F.sum("started"),
                peak_events=F.max("running"),
                peak_at=first_peak.instant,
            )
        )
    )


def peak_concurrent_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak number of concurrent maintenance jobs per factory and day, for crew sizing."""
    return find_peak_concurrency(
        read_events(spark, data_dir, "factory_id", "start_time", "end_time")
    )


def measure_workload(events: DataFrame) -> DataFrame:
    """Compute job count, peak concurrent jobs, busy minutes and double-booked minutes per technician and date."""
    return (
        sweep_daily_intervals(events, ["technician_id"], running=F.lit(True))
        .groupBy("date", "technician_id")
        .agg(
            F.sum("started").alias("jobs"),
            F.max("running").alias("peak_jobs"),
            _weighted_minutes(F.col("running") > 0).alias("busy_minutes"),
            _weighted_minutes(F.col("running") > 1).alias("double_booked_minutes"),
        )
    )


def technician_daily_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each technician's net working minutes and double-booked minutes per day."""
    return measure_workload(
        read_events(spark, data_dir, "start_time", "end_time", "technician_id")
    )


def _weighted_minutes(weight: Column) -> Column:
    """Sum the interval durations from ``sweep_daily_intervals`` in minutes, each multiplied by ``weight``."""
    return F.sum(F.col("seconds") * weight.cast("int")).cast("double") / 60

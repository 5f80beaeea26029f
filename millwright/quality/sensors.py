"""Sensor quality checks: stuck values, missing value imputation, and null bias in averages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import null_to_zero, present, total
from millwright.functions.times import seconds_between
from millwright.operators.sequences import (
    greatest_before,
    least_after,
    aggregate_run_segments,
    slice_window,
    with_running_aggregates,
)
from millwright.operators.staging import stage
from millwright.schemas import LINE_KEY, READING_KEY, SENSORS, SHIFT_GRAIN
from millwright.sources.tables import read_readings

AVERAGED_METRICS = ("oee", *SENSORS)
MAX_FILL_DISTANCE = timedelta(hours=3)


def unpivot_sensors(readings: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot readings to long format (``id_columns``, ``sensor``, ``value``), dropping null values."""
    # Unlike unpivot, a generator expression preserves Spark's partitioning information.
    sensor_structs = (
        F.struct(F.lit(sensor).alias("sensor"), F.col(sensor).alias("value"))
        for sensor in SENSORS
    )
    return readings.select(*id_columns, F.inline(F.array(*sensor_structs))).where(
        present("value")
    )


def find_stuck_sensors(readings: DataFrame, min_length: int = 6) -> DataFrame:
    """Find runs of at least ``min_length`` identical values per sensor; nulls and time gaps do not end a run."""
    keys = [*LINE_KEY, "sensor"]
    sensor_values = unpivot_sensors(readings, *READING_KEY, "date")
    return (
        aggregate_run_segments(
            sensor_values, keys, "timestamp", same=["value"], shortest=min_length
        )
        .groupBy(*keys, "run_start")
        .agg(
            F.max("piece_end").alias("run_end"),
            F.sum("length").alias("readings"),
            F.max("value").alias("stuck_value"),
        )
        .where(F.col("readings") >= min_length)
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sensors that sent an identical value for six or more consecutive readings."""
    return find_stuck_sensors(read_readings(spark, data_dir, *SENSORS))


def measure_null_bias(readings: DataFrame) -> DataFrame:
    """Compare the published null-as-zero mean with the non-null mean for each shift and metric that has nulls."""

    def build_metric_stats(metric: str) -> Column:
        return F.struct(
            F.lit(metric).alias("metric"),
            F.count("*").alias("readings"),
            (F.count("*") - F.count(metric)).alias("missing"),
            (total(metric) / F.count("*")).alias("avg_null_as_zero"),
            F.avg(metric).alias("avg_present"),
            F.min(metric).alias("min_present"),
        )

    shifts = readings.groupBy(*SHIFT_GRAIN).agg(
        F.array(*map(build_metric_stats, AVERAGED_METRICS)).alias("metrics")
    )
    return shifts.select(*SHIFT_GRAIN, F.inline("metrics")).where(F.col("missing") > 0)


def missing_value_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shift averages that are biased because the fact table treats nulls as zero."""
    return measure_null_bias(read_readings(spark, data_dir, "shift", *AVERAGED_METRICS))


def fill_missing_values(
    readings: DataFrame, max_distance: timedelta = MAX_FILL_DISTANCE
) -> DataFrame:
    """Propose a fill for each null sensor value from the line's nearest non-null values within ``max_distance``.

    Interpolate linearly in time when both neighbours exist, or forward-fill when only the earlier one does.
    """
    time = F.col("timestamp")
    neighbour_aggs = {}
    for sensor in SENSORS:
        sample = F.when(
            present(sensor), F.struct(time.alias("time"), F.col(sensor).alias("value"))
        )
        neighbour_aggs |= {
            f"before_{sensor}": greatest_before(sample),
            f"after_{sensor}": least_after(sample),
        }

    def build_fill_candidates(sensor: str) -> Column:
        before = F.col(f"before_{sensor}")
        after = F.col(f"after_{sensor}")
        return F.struct(
            F.lit(sensor).alias("sensor"),
            F.col(sensor).isNull().alias("is_missing"),
            F.when(before.time >= time - max_distance, before).alias("before"),
            F.when(after.time <= time + max_distance, after).alias("after"),
        )

    missing = (
        with_running_aggregates(
            stage(_filter_near_missing_values(readings)),
            LINE_KEY,
            ["timestamp"],
            **neighbour_aggs,
        )
        .where(~present(*SENSORS))
        .select(*READING_KEY, F.inline(F.array(*map(build_fill_candidates, SENSORS))))
        .where("is_missing")
    )
    before, after = F.col("before"), F.col("after")
    weight = seconds_between(before.time, time) / seconds_between(
        before.time, after.time
    )
    method = (
        F.when(present(before, after), "interpolated")
        .when(present(before), "carried")
        .otherwise("none")
    )
    filled_value = before.value + null_to_zero((after.value - before.value) * weight)
    return missing.select(
        *READING_KEY,
        "sensor",
        filled_value.alias("filled_value"),
        method.alias("method"),
    )


def sensor_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose imputed values for missing sensor data from neighbouring readings on the same line."""
    return fill_missing_values(read_readings(spark, data_dir, *SENSORS))


def _filter_near_missing_values(readings: DataFrame) -> DataFrame:
    """Drop complete readings (no null sensors) whose previous and next readings are also complete.

    These make up most of the data and are never the nearest neighbour of a missing value.
    """
    complete = present(*SENSORS)
    window = slice_window(readings, LINE_KEY, "timestamp")
    can_drop = (
        complete
        & F.lag(complete, default=False).over(window)
        & F.lead(complete, default=False).over(window)
    )
    return (
        readings.withColumn("shielded", can_drop)
        .where(~F.col("shielded"))
        .select(*READING_KEY, *SENSORS)
    )

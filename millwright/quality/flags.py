"""Row-level quality flags. Suspect rows indicate real shop floor problems, so they are flagged and retained."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import (
    any_of,
    stddev_or_null,
    null_to_false,
    alias_all,
    safe_divide,
)
from millwright.functions.kpis import oee_calculated
from millwright.functions.rules import (
    OUTLIER_STDDEVS,
    is_high_performance,
    has_negative_quantity,
    has_oee_mismatch,
)
from millwright.functions.times import whole_seconds_between
from millwright.operators.lookups import with_group_aggregates
from millwright.operators.versions import drop_null_keys
from millwright.schemas import (
    LINE_KEY,
    MAINTENANCE,
    OEE_FACTORS,
    QUANTITIES,
    READING_KEY,
    SENSORS,
)
from millwright.sources.tables import read_feed, read_readings

RULE_INPUT_COLUMNS = (*QUANTITIES, "oee", *OEE_FACTORS)
OUTLIER_FLAGS = {
    "vibration_mm_s": "vibration_outlier",
    "temperature_c": "temperature_outlier",
    "pressure_bar": "pressure_outlier",
}


def flag_readings(readings: DataFrame) -> DataFrame:
    """Return each reading's reported and calculated OEE, with a flag for each of the three telemetry rules."""
    return readings.select(
        *READING_KEY,
        "oee",
        oee_calculated().alias("oee_calculated"),
        has_oee_mismatch().alias("oee_mismatch"),
        is_high_performance().alias("is_high_performance"),
        has_negative_quantity().alias("negative_quantity"),
    )


def reading_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with flags for OEE mismatches, implausibly high performance and negative quantities."""
    return flag_readings(read_readings(spark, data_dir, *RULE_INPUT_COLUMNS))


def flag_maintenance_records(maintenance: DataFrame) -> DataFrame:
    """Validate the timestamps and amounts in every version of each maintenance record with a non-null ID."""
    elapsed_minutes = (whole_seconds_between("start_time", "end_time") / 60).cast(
        "long"
    )
    return drop_null_keys(maintenance, MAINTENANCE.key).select(
        "event_id",
        "received_at",
        "start_time",
        "end_time",
        "downtime_min",
        elapsed_minutes.alias("elapsed_min"),
        F.col("start_time").isNull().alias("missing_start"),
        null_to_false(F.col("end_time") < F.col("start_time")).alias(
            "inverted_interval"
        ),
        null_to_false(elapsed_minutes != F.col("downtime_min")).alias(
            "downtime_mismatch"
        ),
        null_to_false((F.col("downtime_min") < 0) | (F.col("cost_eur") < 0)).alias(
            "negative_amount"
        ),
    )


def maintenance_interval_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag maintenance records with a missing start, inverted interval, downtime mismatch or negative amount."""
    return flag_maintenance_records(read_feed(spark, data_dir, MAINTENANCE))


def with_sensor_z_scores(readings: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Replace each sensor value with its per-line z-score, or null if the line's values are constant.

    ``extra_aggs`` are additional per-line aggregates, computed in the same pass and added as columns.
    """
    stats = {f"mean_{sensor}": F.avg(sensor) for sensor in SENSORS}
    stats |= {f"spread_{sensor}": stddev_or_null(sensor) for sensor in SENSORS}
    z_scores = {
        sensor: safe_divide(F.col(sensor) - F.col(f"mean_{sensor}"), f"spread_{sensor}")
        for sensor in SENSORS
    }
    return (
        with_group_aggregates(readings, LINE_KEY, **stats, **extra_aggs)
        .withColumns(z_scores)
        .drop(*stats)
    )


def flag_outliers(
    readings: DataFrame, z_threshold: float = OUTLIER_STDDEVS
) -> DataFrame:
    """Flag sensor values more than ``z_threshold`` sample standard deviations from their line's mean."""
    flags = {
        name: null_to_false(F.abs(sensor) > z_threshold)
        for sensor, name in OUTLIER_FLAGS.items()
    }
    z_scores = with_sensor_z_scores(readings.select(*READING_KEY, *SENSORS))
    return z_scores.select(
        *READING_KEY, *alias_all(**flags, is_outlier=any_of(flags.values()))
    )


def sensor_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with per-line three-sigma outlier flags for vibration, temperature and pressure."""
    return flag_outliers(read_readings(spark, data_dir, *SENSORS))

"""Week-over-week drift detection for sensor distributions, including changes that do not affect the mean."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import null_to_false, safe_divide, total
from millwright.functions.rules import is_producing
from millwright.functions.times import week_start
from millwright.quality.sensors import unpivot_sensors
from millwright.schemas import LINE_KEY, SENSORS
from millwright.sources.tables import read_readings

# Histogram bin widths, in each sensor's unit.
BIN_WIDTHS = {"vibration_mm_s": 0.25, "temperature_c": 1.0, "pressure_bar": 0.125}
MIN_READINGS = 30
DRIFT_THRESHOLD = 0.5


def compare_weekly_distributions(
    readings: DataFrame, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Compare each week's histogram with the previous week's, per line and sensor.

    Only readings taken during production are used. ``distance`` is the Hellinger distance: 0 for identical
    distributions, 1 when no bins overlap, and null when the previous week has no data. ``has_drifted`` is
    true when the distance exceeds ``threshold`` and both weeks have at least ``MIN_READINGS`` readings.
    """
    bin_width = F.coalesce(
        *(
            F.when(F.col("sensor") == sensor, width)
            for sensor, width in BIN_WIDTHS.items()
        )
    )
    series_keys = [*LINE_KEY, "sensor"]
    histograms = (
        unpivot_sensors(readings.where(is_producing()), *LINE_KEY, "date")
        .groupBy(
            *series_keys,
            week_start("date").alias("week"),
            F.floor(F.col("value") / bin_width).alias("bin")
        )
        .count()
    )
    # Emit each bin twice: once for its own week and once as the baseline for the following week.
    is_current = F.col("days_on") == 0
    current = F.col("now")
    prior = F.col("before")
    paired_bins = (
        histograms.withColumn("days_on", F.explode(F.lit([0, 7])))
        .groupBy(*series_keys, F.date_add("week", "days_on").alias("week_start"), "bin")
        .agg(
            total(F.when(is_current, F.col("count"))).alias("now"),
            total(F.when(~is_current, F.col("count"))).alias("before"),
        )
    )
    overlap = safe_divide(
        F.sum(F.sqrt(current.cast("double") * prior)),
        F.sqrt(F.sum(current).cast("double") * F.sum(prior)),
    )
    weekly = paired_bins.groupBy("week_start", *series_keys).agg(
        F.sum(current).alias("readings"),
        F.sum(prior).alias("previous_readings"),
        # Round because floating-point error can push the overlap slightly above 1 for identical distributions.
        F.sqrt(F.round(1 - overlap, 12)).alias("distance"),
    )
    has_drifted = (
        F.least("readings", "previous_readings") >= MIN_READINGS
    ) & null_to_false(F.col("distance") > threshold)
    return weekly.where(F.col("readings") > 0).withColumn("has_drifted", has_drifted)


def sensor_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report week-over-week drift in the location, spread or shape of each line's sensor distributions."""
    return compare_weekly_distributions(
        read_readings(spark, data_dir, "produced_qty", *SENSORS)
    )

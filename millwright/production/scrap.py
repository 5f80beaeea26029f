"""Scrap and defect metrics: Pareto analysis, control charts and sensor correlation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.columns import present, safe_divide, has_multiple_values
from millwright.functions.rules import is_producing
from millwright.operators.lookups import with_group_aggregates
from millwright.quality.sensors import unpivot_sensors
from millwright.schemas import LINE_KEY, LINE_DAY_KEY, SENSORS
from millwright.sources.tables import read_readings

CONTROL_LIMIT_SIGMAS = 3


def rank_defects(readings: DataFrame, cutoff_percent: int = 80) -> DataFrame:
    """Rank each product's defect types by descending frequency.

    The types needed to reach a cumulative share of ``cutoff_percent`` are flagged as major.
    """
    defects = F.col("defects")
    defect_counts = (
        readings.where(present("product_id") & (F.col("defects_count") > 0))
        .groupBy("product_id", "defect_type")
        .agg(F.sum("defects_count").alias("defects"))
    )
    # Pre-aggregating to one row per product and defect type keeps the window partitions small.
    window = Window.partitionBy("product_id").orderBy(
        defects.desc(), F.asc_nulls_last("defect_type")
    )
    cumulative_defects = F.sum(defects).over(window)
    total_defects = F.sum(defects).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return defect_counts.select(
        "product_id",
        F.row_number().over(window).alias("position"),
        "defect_type",
        defects,
        (defects / total_defects).alias("share"),
        (cumulative_defects / total_defects).alias("cumulative_share"),
        ((cumulative_defects - defects) * 100 < total_defects * cutoff_percent).alias(
            "is_major"
        ),
    )


def defect_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each product's defect types and flag those that account for 80% of its defects."""
    return rank_defects(
        read_readings(spark, data_dir, "product_id", "defects_count", "defect_type")
    )


def build_scrap_p_chart(readings: DataFrame) -> DataFrame:
    """Build a p-chart of daily scrap rate per line and product, using the day's output as the sample size."""
    daily = (
        readings.where(
            present("product_id")
            & is_producing()
            & F.col("scrap_qty").between(0, F.col("produced_qty"))
        )
        .groupBy(*LINE_DAY_KEY, "product_id")
        .agg(F.sum("produced_qty").alias("produced"), F.sum("scrap_qty").alias("scrap"))
        .withColumn("scrap_rate", F.col("scrap") / F.col("produced"))
    )
    rate = F.col("product_rate")
    limit = rate + CONTROL_LIMIT_SIGMAS * F.sqrt(rate * (1 - rate) / F.col("produced"))
    return with_group_aggregates(
        daily, ["product_id"], product_rate=F.sum("scrap") / F.sum("produced")
    ).select(
        *daily.columns,
        rate,
        limit.alias("upper_limit"),
        (F.col("scrap_rate") > limit).alias("out_of_control")
    )


def scrap_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the daily scrap rate per line and product against the product's company-wide control limit."""
    return build_scrap_p_chart(
        read_readings(spark, data_dir, "product_id", "produced_qty", "scrap_qty")
    )


def correlate_with_scrap(readings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation and least-squares slope of scrap rate against each sensor, per line."""
    valid_readings = readings.where(is_producing() & (F.col("scrap_qty") >= 0))
    scrap_rates = valid_readings.withColumn(
        "rate", safe_divide("scrap_qty", "produced_qty")
    )
    has_variance = has_multiple_values("value") & has_multiple_values("rate")
    covariance = F.covar_pop("value", "rate")
    return (
        unpivot_sensors(scrap_rates, *LINE_KEY, "rate")
        .groupBy(*LINE_KEY, "sensor")
        .agg(
            F.count("*").alias("pairs"),
            F.when(
                has_variance,
                safe_divide(covariance, F.sqrt(F.var_pop("value") * F.var_pop("rate"))),
            ).alias("correlation"),
            F.when(has_variance, safe_divide(covariance, F.var_pop("value"))).alias(
                "slope"
            ),
        )
    )


def sensor_scrap_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how vibration, temperature and pressure correlate with scrap rate on each line."""
    return correlate_with_scrap(
        read_readings(spark, data_dir, "produced_qty", "scrap_qty", *SENSORS)
    )

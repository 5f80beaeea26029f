"""Audits of machine-reported OEE values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import null_to_false, present, total
from millwright.functions.kpis import oee_factor_product
from millwright.functions.rules import OEE_TOLERANCE, is_high_performance
from millwright.operators.sequences import aggregate_run_segments, with_previous
from millwright.schemas import LINE_KEY, LINE_DAY_KEY, OEE_FACTORS, READING_KEY
from millwright.sources.tables import read_readings


def classify_oee_mismatches(
    readings: DataFrame, tolerance: float = OEE_TOLERANCE
) -> DataFrame:
    """Count mismatches between OEE and its factors per line and day, as capped at 1, lagged or unexplained."""
    oee = F.col("oee")
    factor_product = F.col("product")
    is_mismatch = F.abs(oee - factor_product) > tolerance
    is_capped = (oee == 1) & (factor_product > 1)
    is_lagged = null_to_false(F.abs(oee - F.col("previous.product")) <= tolerance)
    oee_values = readings.select(
        *READING_KEY, "date", oee, oee_factor_product().alias("product")
    )
    return (
        with_previous(oee_values, LINE_KEY, "timestamp", "product")
        .where(present(oee, factor_product))
        .groupBy(*LINE_DAY_KEY)
        .agg(
            F.count("*").alias("compared"),
            F.count_if(is_mismatch).alias("mismatches"),
            F.count_if(is_mismatch & is_capped).alias("capped"),
            F.count_if(is_mismatch & ~is_capped & is_lagged).alias("lagged"),
            F.count_if(is_mismatch & ~is_capped & ~is_lagged).alias("unexplained"),
        )
    )


def oee_sync_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report OEE mismatches per line and day by cause: a cap at 1, a lagged value, or neither."""
    return classify_oee_mismatches(read_readings(spark, data_dir, "oee", *OEE_FACTORS))


def find_high_performance_runs(readings: DataFrame, min_length: int = 3) -> DataFrame:
    """Find runs of at least ``min_length`` consecutive high-performance readings; time gaps do not end a run."""
    segments = aggregate_run_segments(
        readings.withColumn("is_high", is_high_performance()),
        LINE_KEY,
        "timestamp",
        same=["is_high"],
        shortest=min_length,
        performance_sum=F.sum("performance"),
        peak=F.max("performance"),
        produced=total("produced_qty"),
    )
    return (
        segments.where("is_high")
        .groupBy(*LINE_KEY, "run_start")
        .agg(
            F.max("piece_end").alias("run_end"),
            F.sum("length").alias("readings"),
            (F.sum("performance_sum") / F.sum("length")).alias("mean_performance"),
            F.max("peak").alias("max_performance"),
            F.sum("produced").alias("produced"),
        )
        .where(F.col("readings") >= min_length)
    )


def high_performance_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sustained performance above 1.2, which suggests a stale baseline or a double-counting sensor."""
    return find_high_performance_runs(
        read_readings(spark, data_dir, "produced_qty", "performance")
    )

"""OEE and efficiency metrics: per-line trends, loss breakdown, and shift and factory rankings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.columns import null_to_zero, present, total
from millwright.functions.kpis import efficiency_score, oee_factor_product, scrap_rate
from millwright.functions.times import week_start
from millwright.operators.ranking import SCORE_DECIMALS, top_n_per_group, with_rank
from millwright.schemas import LINE_KEY, LINE_DAY_KEY, OEE_FACTORS, SHIFT_GRAIN
from millwright.sources.tables import read_readings

OUTPUT_AND_OEE = ("produced_qty", "scrap_qty", "oee")


def find_least_efficient_shifts(readings: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` least efficient shifts per factory and week.

    Shifts with no output or a null scrap total are excluded.
    """
    shifts = (
        readings.groupBy(*SHIFT_GRAIN)
        .agg(
            F.sum("produced_qty").alias("total_produced"),
            F.sum("scrap_qty").alias("total_scrap"),
            F.avg(null_to_zero("oee")).alias("avg_oee"),
        )
        .where((F.col("total_produced") > 0) & present("total_scrap"))
        .withColumns(
            {
                "week_start": week_start("date"),
                "efficiency_score": efficiency_score(rate=scrap_rate()),
            }
        )
    )
    order_by = [F.round("efficiency_score", SCORE_DECIMALS), "date", "line_id", "shift"]
    return top_n_per_group(
        shifts, ["factory_id", "week_start"], order_by, top_n
    ).select(
        "factory_id",
        "week_start",
        "position",
        *order_by[1:],
        "total_produced",
        "total_scrap",
        "efficiency_score",
    )


def weakest_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five least efficient shifts per factory and week."""
    return find_least_efficient_shifts(
        read_readings(spark, data_dir, "shift", *OUTPUT_AND_OEE)
    )


def rank_factories(readings: DataFrame) -> DataFrame:
    """Rank factories by weekly efficiency and add each factory's rank from exactly one week earlier."""
    weekly = (
        readings.groupBy(week_start("date").alias("week_start"), "factory_id")
        .agg(
            F.count_distinct("line_id").alias("lines"),
            total("produced_qty").alias("total_produced"),
            F.avg(null_to_zero("oee")).alias("avg_oee"),
            scrap_rate(total("scrap_qty"), total("produced_qty")).alias("scrap_rate"),
        )
        .withColumn("efficiency_score", efficiency_score())
    )
    prior_week_window = (
        Window.partitionBy("factory_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    ranked = with_rank(weekly, ["week_start"], "efficiency_score", "week_rank")
    return ranked.withColumn(
        "previous_rank", F.max("week_rank").over(prior_week_window)
    )


def weekly_factory_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each factory's weekly efficiency rank alongside its rank for the previous week."""
    return rank_factories(read_readings(spark, data_dir, *OUTPUT_AND_OEE))


def compute_rolling_oee(readings: DataFrame) -> DataFrame:
    """Compute mean OEE per line for each day, the trailing seven calendar days, and the seven days before that."""
    daily = readings.groupBy(*LINE_DAY_KEY).agg(
        total("oee").alias("oee_sum"), F.count("*").alias("readings")
    )
    # Pre-aggregating to one row per line and day keeps the window partitions small.
    line_window = Window.partitionBy(*LINE_KEY).orderBy("day_number")
    week = line_window.rangeBetween(-6, 0)
    prior_week = line_window.rangeBetween(-13, -7)
    return daily.withColumn("day_number", F.unix_date("date")).select(
        "date",
        *LINE_KEY,
        (F.col("oee_sum") / F.col("readings")).alias("day_oee"),
        (F.sum("oee_sum").over(week) / F.sum("readings").over(week)).alias("week_oee"),
        F.sum("readings").over(week).alias("week_readings"),
        (F.sum("oee_sum").over(prior_week) / F.sum("readings").over(prior_week)).alias(
            "prior_week_oee"
        ),
    )


def rolling_line_oee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily, trailing-week and prior-week OEE for each line."""
    return compute_rolling_oee(read_readings(spark, data_dir, "oee"))


def decompose_oee_losses(readings: DataFrame) -> DataFrame:
    """Compute mean OEE and its three loss components per line and week.

    The four values sum to 1. Readings with a null OEE factor are excluded.
    """
    availability, performance, quality = map(F.col, OEE_FACTORS)
    return (
        readings.where(present(*OEE_FACTORS))
        .groupBy(week_start("date").alias("week_start"), *LINE_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.avg(1 - availability).alias("availability_loss"),
            F.avg(availability * (1 - performance)).alias("performance_loss"),
            F.avg(availability * performance * (1 - quality)).alias("quality_loss"),
            F.avg(oee_factor_product()).alias("oee_calculated"),
        )
    )


def oee_loss_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each line's weekly OEE shortfall, split into availability, performance and quality losses."""
    return decompose_oee_losses(read_readings(spark, data_dir, *OEE_FACTORS))

"""Production output metrics: hourly plan vs. actual, weekly profiles, work order progress and energy intensity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.facts.readings import with_calendar_columns
from millwright.functions.columns import (
    null_to_zero,
    present,
    safe_divide,
    sum_columns,
    total,
)
from millwright.functions.kpis import scrap_rate
from millwright.operators.lookups import with_group_aggregates
from millwright.schemas import LINE_KEY, LINE_DAY_KEY, READING_KEY
from millwright.sources.tables import read_readings


def build_hourly_board(readings: DataFrame) -> DataFrame:
    """Compute hourly and cumulative planned and actual output per line and day.

    Every day on which a line reported gets all 24 hours; hours without readings are zero-filled.
    """
    hourly_metrics = F.struct(
        F.count("*").alias("readings"),
        total("planned_qty").alias("planned"),
        total("produced_qty").alias("produced"),
    )
    hourly = (
        with_calendar_columns(readings)
        .groupBy(*LINE_DAY_KEY, "hour")
        .agg(hourly_metrics.alias("figures"))
        .groupBy(*LINE_DAY_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "figures"))).alias(
                "by_hour"
            )
        )
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("figures", F.try_element_at("by_hour", "hour"))
        .select(*LINE_DAY_KEY, "hour", "figures.*")
        .fillna(0)
    )
    window = Window.partitionBy(*LINE_DAY_KEY).orderBy("hour")
    return hourly.withColumns(
        {
            "cumulative_planned": F.sum("planned").over(window),
            "cumulative_produced": F.sum("produced").over(window),
        }
    ).withColumn(
        "behind_plan", F.col("cumulative_produced") < F.col("cumulative_planned")
    )


def hourly_production_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each line's hourly planned and actual output, with running totals for the day."""
    return build_hourly_board(
        read_readings(spark, data_dir, "planned_qty", "produced_qty")
    )


def build_weekly_profile(readings: DataFrame) -> DataFrame:
    """Aggregate production metrics by factory, day of week and hour of day."""
    day_count = F.count_distinct("date")
    return (
        with_calendar_columns(readings)
        .groupBy("factory_id", "day_of_week", "hour")
        .agg(
            F.count("*").alias("readings"),
            day_count.alias("days"),
            F.avg(null_to_zero("oee")).alias("avg_oee"),
            total("produced_qty").alias("total_produced"),
            total("scrap_qty").alias("total_scrap"),
            scrap_rate(total("scrap_qty"), total("produced_qty")).alias("scrap_rate"),
            (total("energy_kwh") / day_count).alias("energy_kwh_per_day"),
        )
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each factory's OEE, scrap and energy use by day of week and hour of day."""
    return build_weekly_profile(
        read_readings(spark, data_dir, "produced_qty", "scrap_qty", "oee", "energy_kwh")
    )


def summarize_orders(readings: DataFrame) -> DataFrame:
    """Aggregate to one row per work order across all lines, keeping the latest non-null product and status."""

    def latest_non_null(name: str) -> Column:
        return F.max(
            F.when(present(name), F.struct(*READING_KEY, F.col(name).alias("value")))
        ).alias(name)

    # Pre-aggregating by line, day and operator needs no shuffle and shrinks the input to the distinct counts.
    partial_aggs = (
        readings.where(present("order_id"))
        .groupBy(*LINE_DAY_KEY, "order_id", "operator_id")
        .agg(
            F.min("timestamp").alias("first_reading"),
            F.max("timestamp").alias("last_reading"),
            *(
                total(f"{name}_qty").alias(name)
                for name in ("planned", "produced", "scrap")
            ),
            latest_non_null("product_id"),
            latest_non_null("workorder_status"),
        )
    )
    return partial_aggs.groupBy("order_id").agg(
        F.max("product_id").value.alias("product_id"),
        F.min("first_reading").alias("first_reading"),
        F.max("last_reading").alias("last_reading"),
        F.count_distinct(*LINE_KEY).alias("lines"),
        F.count_distinct("operator_id").alias("operators"),
        *sum_columns("planned", "produced", "scrap"),
        safe_divide(F.sum("produced") - F.sum("scrap"), F.sum("planned")).alias(
            "attainment"
        ),
        F.max("workorder_status").value.alias("workorder_status"),
    )


def work_order_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each work order's time span, plan attainment and latest status across lines and shifts."""
    columns = (
        "product_id",
        "order_id",
        "planned_qty",
        "produced_qty",
        "scrap_qty",
        "operator_id",
        "workorder_status",
    )
    return summarize_orders(read_readings(spark, data_dir, *columns))


def compare_energy_use(readings: DataFrame) -> DataFrame:
    """Compute energy per good unit by product and factory, alongside the product's company-wide value.

    Only readings with non-negative energy and scrap between zero and the produced quantity are used.
    """
    produced = F.col("produced_qty")
    scrap = F.col("scrap_qty")
    energy = F.col("energy_kwh")
    factory_energy = (
        readings.where(
            present("product_id") & (energy >= 0) & scrap.between(0, produced)
        )
        .groupBy("product_id", "factory_id")
        .agg(
            F.sum(produced - scrap).alias("good_units"),
            F.sum(energy).alias("total_kwh"),
            total(F.when(produced == 0, energy)).alias("idle_kwh"),
        )
        .withColumn("kwh_per_unit", safe_divide("total_kwh", "good_units"))
    )
    company_kwh_per_unit = safe_divide(F.sum("total_kwh"), F.sum("good_units"))
    return with_group_aggregates(
        factory_energy, ["product_id"], product_kwh_per_unit=company_kwh_per_unit
    )


def product_energy_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report energy per good unit and idle energy use by product and factory."""
    return compare_energy_use(
        read_readings(
            spark, data_dir, "product_id", "produced_qty", "scrap_qty", "energy_kwh"
        )
    )

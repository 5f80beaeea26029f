"""Maintenance cost and downtime summaries: overall, by factory and type, and directly from CSV files."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import alias_all, safe_divide, total, null_if_negative
from millwright.functions.rules import BREAKDOWN_LABEL, has_valid_amounts, is_unplanned
from millwright.operators.levels import aggregate_levels
from millwright.operators.quantiles import median, with_positions
from millwright.operators.staging import stage, stage_with_metrics
from millwright.schemas import MAINTENANCE
from millwright.sources.archives import restore_deliveries
from millwright.sources.csv_feeds import resolve_feed_paths, read_lenient
from millwright.sources.tables import read_feed

log = logging.getLogger(__name__)

VIEW_NAME = "maintenance_events"
MONEY_TYPE = "decimal(30,10)"
MAX_MONEY_AMOUNT = 1e20
CUBE_LEVELS = {
    "factory_type": ("factory_id", "maintenance_type"),
    "factory": ("factory_id",),
    "type": ("maintenance_type",),
    "all": (),
}


def compute_kpis(maintenance_df: DataFrame) -> DataFrame:
    """Compute the maintenance KPIs in one scan, excluding an invalid amount only from the metrics that use it."""
    cost = null_if_negative("cost_eur")
    downtime = null_if_negative("downtime_min")
    return maintenance_df.agg(
        _rounded_total(cost.try_cast(MONEY_TYPE), cost).alias(
            "total_maintenance_cost_eur"
        ),
        F.sum(downtime).alias("total_downtime_minutes"),
        F.count("*").alias("total_maintenance_events"),
        F.count_if(F.col("reason") == BREAKDOWN_LABEL).alias("unplanned_breakdowns"),
        F.round(F.avg(downtime), 2).alias("avg_downtime_minutes_per_event"),
    )


def maintenance_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five standard maintenance KPIs, each computed with its own validity rule."""
    return compute_kpis(read_feed(spark, data_dir, MAINTENANCE))


def summarize_maintenance(maintenance_df: DataFrame) -> DataFrame:
    """Return one row of totals and exact downtime statistics for records with a valid cost and downtime."""
    histogram_df = (
        maintenance_df.where(has_valid_amounts())
        .groupBy("downtime_min")
        .agg(*_histogram_aggregates())
    )
    return _summarize_histogram(stage(histogram_df), [])


def maintenance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize valid stored records: cost, event and breakdown totals, plus downtime statistics."""
    return summarize_maintenance(read_feed(spark, data_dir, MAINTENANCE))


def summarize_cube(maintenance_df: DataFrame) -> DataFrame:
    """Compute the ``summarize_maintenance`` metrics at each level in ``CUBE_LEVELS``."""
    levels = {name: (*columns, "downtime_min") for name, columns in CUBE_LEVELS.items()}
    histogram_df = aggregate_levels(
        maintenance_df.where(has_valid_amounts()), levels, *_histogram_aggregates()
    )
    return _summarize_histogram(
        stage(histogram_df), ["level", "factory_id", "maintenance_type"]
    )


def maintenance_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maintenance summary overall, by factory, by maintenance type, and by both."""
    return summarize_cube(read_feed(spark, data_dir, MAINTENANCE))


def summarize_files(spark: SparkSession, path: str, view: str = VIEW_NAME) -> DataFrame:
    """Read CSV files leniently, register them as the temporary ``view``, and return their maintenance summary."""
    read_lenient(spark, path, MAINTENANCE).createOrReplaceTempView(view)
    # Group invalid records under a null key so that the same scan also counts all loaded rows.
    downtime = F.when(has_valid_amounts(), F.col("downtime_min")).alias("downtime_min")
    histogram = stage_with_metrics(
        spark.table(view).groupBy(downtime).agg(*_histogram_aggregates()),
        loaded=total("bookings"),
    )
    log.info(
        "%d maintenance rows loaded into the view %s", histogram.metrics["loaded"], view
    )
    return _summarize_histogram(histogram.frame.dropna(subset="downtime_min"), [])


def maintenance_csv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maintenance summary directly from the archived CSV files."""
    return summarize_files(
        spark,
        resolve_feed_paths(restore_deliveries(spark, data_dir, [MAINTENANCE]))[
            MAINTENANCE
        ],
    )


def _rounded_total(decimal_cost: Column, double_cost: Column) -> Column:
    """Sum costs as decimals and round to the cent, falling back to a double sum if the decimal would overflow."""
    rounded = F.round(F.try_sum(decimal_cost), 2).cast("double")
    return F.when(F.sum(double_cost) < MAX_MONEY_AMOUNT, rounded).otherwise(
        F.sum(double_cost)
    )


def _histogram_aggregates() -> list[Column]:
    return alias_all(
        bookings=F.count("*"),
        cost=F.sum("cost_eur"),
        exact_cost=F.try_sum(F.col("cost_eur").try_cast(MONEY_TYPE)),
        events=F.count("event_id"),
        unplanned=F.count_if(is_unplanned()),
    )


def _summarize_histogram(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the summary from staged totals per distinct downtime, which are sufficient for an exact median."""
    minutes = F.col("downtime_min") * F.col("bookings")
    count = F.sum("bookings")
    # Integer sums keep the variance exact; subtracting two doubles would lose precision to cancellation.
    exact_minutes = minutes.cast("decimal(20,0)")
    variance_numerator = count * F.sum(exact_minutes * F.col("downtime_min")) - F.sum(
        exact_minutes
    ) * F.sum(exact_minutes)
    variance = safe_divide(variance_numerator.cast("double") / count, count - 1)
    return (
        with_positions(histogram_df, keys, "downtime_min", "bookings")
        .groupBy(*keys)
        .agg(
            _rounded_total(F.col("exact_cost"), F.col("cost")).alias(
                "total_maintenance_cost_eur"
            ),
            F.sum(minutes).alias("total_downtime_minutes"),
            total("events").alias("total_maintenance_events"),
            total("unplanned").alias("unplanned_breakdowns"),
            F.round(F.sum(minutes) / count, 2).alias("avg_downtime_minutes"),
            median("downtime_min").alias("median_downtime_minutes"),
            F.round(F.sqrt(variance), 2).alias("downtime_stddev_minutes"),
        )
    )

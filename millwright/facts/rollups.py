"""Rollups of the shift facts that count each day's maintenance once rather than once per shift."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.facts.shifts import (
    MAINTENANCE_MEASURES,
    READING_INPUT_COLUMNS,
    build_shift_facts,
)
from millwright.functions.columns import safe_divide, sum_columns, total
from millwright.functions.kpis import scrap_rate
from millwright.functions.times import week_start
from millwright.operators.levels import aggregate_levels
from millwright.schemas import LINE_KEY, LINE_DAY_KEY, MAINTENANCE
from millwright.sources.tables import read_feed, read_readings

WEEKLY_LEVELS = {
    "line_week": ("week_start", *LINE_KEY),
    "factory_week": ("week_start", "factory_id"),
    "week": ("week_start",),
    "all": (),
}


def aggregate_by_line_day(facts: DataFrame) -> DataFrame:
    """Aggregate shift facts by line and date, the grain at which every measure is additive."""
    weight = F.when(F.col("total_produced") > 0, F.col("total_produced"))
    return facts.groupBy(*LINE_DAY_KEY).agg(
        F.count("*").alias("shifts"),
        *(
            total(name).alias(name)
            for name in ("total_produced", "total_scrap", "total_defects")
        ),
        F.sum(weight).alias("oee_weight"),
        F.sum(weight * F.col("avg_oee")).alias("weighted_oee_sum"),
        F.count("efficiency_score").alias("scored_shifts"),
        F.sum("efficiency_score").alias("efficiency_sum"),
        *(F.max(name).alias(name) for name in MAINTENANCE_MEASURES),
    )


def roll_up(
    facts: DataFrame, levels: Mapping[str, Sequence[str]] = WEEKLY_LEVELS
) -> DataFrame:
    """Compute totals and output-weighted OEE for named grouping sets of date, week_start, factory_id and line_id."""
    return aggregate_levels(
        aggregate_by_line_day(facts).withColumn("week_start", week_start("date")),
        levels,
        *sum_columns("total_produced", "total_scrap", "total_defects"),
        scrap_rate(F.sum("total_scrap"), F.sum("total_produced")).alias("scrap_rate"),
        safe_divide(F.sum("weighted_oee_sum"), F.sum("oee_weight")).alias(
            "weighted_oee"
        ),
        *sum_columns(*MAINTENANCE_MEASURES),
    )


def facts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up shift facts by week at line, factory and company level, with a grand total."""
    readings = read_readings(spark, data_dir, *READING_INPUT_COLUMNS)
    return roll_up(build_shift_facts(readings, read_feed(spark, data_dir, MAINTENANCE)))


def summarize_lines(facts: DataFrame) -> DataFrame:
    """Summarize each line's production, efficiency and maintenance across all dates in ``facts``."""
    by_line = aggregate_by_line_day(facts).groupBy(*LINE_KEY)
    return by_line.agg(
        F.count("*").alias("days"),
        *sum_columns("shifts", "total_produced", "total_scrap"),
        scrap_rate(F.sum("total_scrap"), F.sum("total_produced")).alias("scrap_rate"),
        safe_divide(F.sum("efficiency_sum"), F.sum("scored_shifts")).alias(
            "mean_efficiency"
        ),
        *sum_columns(*MAINTENANCE_MEASURES),
    )

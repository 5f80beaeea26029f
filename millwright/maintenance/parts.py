"""Spare parts reports: consumption, reorder points and parts frequently used together."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.columns import null_to_false, parse_comma_list, present, total
from millwright.functions.rules import is_unplanned
from millwright.functions.times import date_of, week_start
from millwright.operators.lookups import join_lookup
from millwright.operators.staging import stage, stage_with_metrics
from millwright.schemas import DOUBLE, INT, LONG, TEXT, schema
from millwright.sources.tables import create_literal_df, read_events

KITS_SCHEMA = schema(kit=TEXT, kit_size=INT, events=LONG, support=DOUBLE)
# Safety stock z-score for a 95 percent service level over the lead time.
SAFETY_FACTOR = 1.645
# A longer gap between a factory's events is treated as a closure or an incorrect date.
MAX_GAP_DAYS = 28


def count_parts(events: DataFrame) -> DataFrame:
    """Count units used, distinct events and units used in breakdowns per week, factory and part."""
    part_usage = events.select(
        "event_id",
        week_start("start_time").alias("week_start"),
        "factory_id",
        is_unplanned().alias("in_breakdown"),
        F.explode(parse_comma_list("parts_used")).alias("part_id"),
    )
    return part_usage.groupBy("week_start", "factory_id", "part_id").agg(
        F.count("*").alias("units"),
        F.count_distinct("event_id").alias("events"),
        F.count_if("in_breakdown").alias("breakdown_units"),
    )


def parts_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each factory's weekly spare part consumption, including the units used in breakdowns."""
    return count_parts(
        read_events(spark, data_dir, "factory_id", "reason", "start_time", "parts_used")
    )


def compute_reorder_points(
    events: DataFrame, lead_days: int = 7, safety_factor: float = SAFETY_FACTOR
) -> DataFrame:
    """Compute daily demand and the reorder point per factory and part, for a lead time of ``lead_days``.

    Demand is averaged over each factory's active days (see ``count_active_days``). Days without usage count as 0.
    """
    dated_events = stage(
        events.where(present("factory_id", "start_time")).select(
            "factory_id",
            date_of("start_time").alias("date"),
            parse_comma_list("parts_used").alias("parts"),
        )
    )
    usage_stats = (
        dated_events.select("factory_id", F.explode("parts").alias("part_id"), "date")
        .groupBy("factory_id", "part_id", "date")
        .count()
        .groupBy("factory_id", "part_id")
        .agg(
            F.sum("count").alias("units"),
            F.count("*").alias("days_used"),
            F.sum(F.pow("count", 2)).alias("squares"),
        )
    )
    demand = join_lookup(
        usage_stats, count_active_days(dated_events), ["factory_id"], costly_rows=True
    )
    mean = F.col("units") / F.col("days")
    stddev = F.sqrt(
        F.greatest(F.col("squares") * F.col("days") - F.pow("units", 2), F.lit(0))
    ) / F.col("days")
    reorder_point = mean * lead_days + safety_factor * stddev * math.sqrt(lead_days)
    # Round before taking the ceiling so that floating-point error cannot push a whole number up by one.
    output_columns = {
        "daily_mean": mean,
        "daily_stddev": stddev,
        "reorder_point": F.ceil(F.round(reorder_point, 9)),
    }
    return demand.withColumns(output_columns).drop("squares", "days")


def count_active_days(dated_events: DataFrame) -> DataFrame:
    """Count each factory's active ``days``: its event dates plus gaps of up to ``MAX_GAP_DAYS`` between them.

    An isolated date adds no gap days, and is counted only if ``parts`` were used on it.
    """
    window = Window.partitionBy("factory_id").orderBy("date")
    gap_before = F.datediff("date", F.lag("date").over(window))
    gap_after = F.datediff(F.lead("date").over(window), "date")
    days = F.when(gap_before <= MAX_GAP_DAYS, gap_before).when(
        (gap_after <= MAX_GAP_DAYS) | F.col("used"), 1
    )
    event_dates = dated_events.groupBy("factory_id", "date").agg(
        F.bool_or(null_to_false(F.size("parts") > 0)).alias("used")
    )
    return (
        event_dates.withColumn("days", days)
        .groupBy("factory_id")
        .agg(total("days").alias("days"))
    )


def spare_part_reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reorder point per factory and spare part, based on the mean and standard deviation of demand."""
    return compute_reorder_points(
        read_events(spark, data_dir, "factory_id", "start_time", "parts_used")
    )


def mine_frequent_kits(
    events: DataFrame, min_events: int = 3, support_denominator: int = 200
) -> DataFrame:
    """Mine frequent itemsets of two or more parts from breakdowns.

    An itemset must occur in at least ``min_events`` breakdowns and have support of at least ``1 / support_denominator``.
    """
    baskets = events.where(is_unplanned()).select(
        F.array_distinct(parse_comma_list("parts_used")).alias("items")
    )
    staged = stage_with_metrics(
        baskets.where(F.size("items") > 0), baskets=F.count("*")
    )
    basket_count = staged.metrics["baskets"]
    if basket_count < min_events:
        return create_literal_df(events.sparkSession, [], KITS_SCHEMA)

    # FP-growth uses ceil(support * baskets), so subtract 0.5 to keep floating-point error from raising the threshold.
    min_count = max(min_events, math.ceil(basket_count / support_denominator))
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / basket_count)
        .fit(staged.frame)
        .freqItemsets
    )
    return itemsets.where(F.size("items") > 1).select(
        F.array_join(F.sort_array("items"), ",").alias("kit"),
        F.size("items").alias("kit_size"),
        F.col("freq").alias("events"),
        (F.col("freq") / basket_count).alias("support"),
    )


def frequent_part_kits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sets of spare parts that are often used together in breakdowns and could be stocked as repair kits."""
    return mine_frequent_kits(read_events(spark, data_dir, "reason", "parts_used"))

"""Allocate labour and maintenance costs to work orders. Each cost is allocated exactly once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.columns import (
    alias_all,
    null_to_zero,
    present,
    safe_divide,
    total,
)
from millwright.functions.times import HOUR, date_of, time_bucket
from millwright.operators.lookups import join_lookup
from millwright.operators.staging import stage
from millwright.schemas import LINE_KEY, LINE_DAY_KEY, READING_PERIOD, ROSTER
from millwright.sources.tables import read_events, read_readings, read_roster

ORDER_KEY = ("factory_id", "order_id")


def compute_order_costs(
    readings: DataFrame, events: DataFrame, roster: DataFrame
) -> DataFrame:
    """Aggregate readings, readings with no valid pay rate, good units and allocated costs per factory and order."""
    rates = roster.where(F.col("hourly_rate_eur") >= 0).select(
        "operator_id", "hourly_rate_eur"
    )
    readings_with_rates = join_lookup(stage(readings), rates, ROSTER.key, "left")
    allocations = _allocate_maintenance_costs(readings_with_rates, events).unionByName(
        _allocate_labour_costs(readings_with_rates), allowMissingColumns=True
    )
    measures = (
        "readings",
        "unpriced_readings",
        "good_units",
        "labour_cost_eur",
        "maintenance_cost_eur",
    )
    orders = allocations.groupBy(*ORDER_KEY).agg(
        *(total(name).alias(name) for name in measures)
    )
    total_cost = F.col("labour_cost_eur") + F.col("maintenance_cost_eur")
    return orders.withColumn(
        "cost_per_good_unit_eur", safe_divide(total_cost, "good_units")
    )


def work_order_costing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labour and maintenance costs per work order, with unallocated costs under a null order ID."""
    readings = read_readings(
        spark, data_dir, "order_id", "produced_qty", "scrap_qty", "operator_id"
    )
    events = read_events(spark, data_dir, *LINE_KEY, "start_time", "cost_eur")
    return compute_order_costs(
        readings, events, read_roster(spark, data_dir, "hourly_rate_eur")
    )


def _allocate_labour_costs(readings_with_rates: DataFrame) -> DataFrame:
    """Split an operator's pay for each half-hour bucket equally among their readings in it, across all factories.

    Readings are pre-aggregated by order, so each window partition holds only the orders of one operator and bucket.
    """
    slot = time_bucket("timestamp", READING_PERIOD).alias("slot")
    counts = (
        readings_with_rates.where(present("hourly_rate_eur"))
        .groupBy("operator_id", slot, *ORDER_KEY, "hourly_rate_eur")
        .count()
    )
    share = F.col("count") / F.sum("count").over(
        Window.partitionBy("operator_id", "slot")
    )
    return counts.select(
        *ORDER_KEY,
        (share * F.col("hourly_rate_eur") * (READING_PERIOD / HOUR)).alias(
            "labour_cost_eur"
        )
    )


def _allocate_maintenance_costs(
    readings_with_rates: DataFrame, events: DataFrame
) -> DataFrame:
    """Split a line's valid daily costs equally among its readings that day, or use a null order ID if it has none."""
    good_units = null_to_zero("produced_qty").cast("long") - null_to_zero("scrap_qty")
    unpriced_count = F.count_if(~present("hourly_rate_eur"))
    daily_shares = (
        readings_with_rates.groupBy(*LINE_DAY_KEY, "order_id")
        .agg(
            *alias_all(
                readings=F.count("*"),
                unpriced_readings=unpriced_count,
                good_units=F.sum(good_units),
            )
        )
        .withColumn(
            "share",
            F.col("readings")
            / F.sum("readings").over(Window.partitionBy(*LINE_DAY_KEY)),
        )
    )
    valid_events = events.where(F.col("cost_eur") >= 0)
    daily_costs = valid_events.groupBy(
        date_of("start_time").alias("date"), *LINE_KEY
    ).agg(F.sum("cost_eur").alias("cost"))
    allocated_cost = (F.coalesce("share", F.lit(1.0)) * F.col("cost")).alias(
        "maintenance_cost_eur"
    )
    joined = daily_shares.join(daily_costs, list(LINE_DAY_KEY), "full")
    return joined.select(
        *ORDER_KEY, "readings", "unpriced_readings", "good_units", allocated_cost
    )

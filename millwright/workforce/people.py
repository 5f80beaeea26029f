"""Operator metrics: scrap, labour hours and certification coverage."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import (
    null_to_false,
    parse_comma_list,
    null_to_zero,
    present,
    safe_divide,
    sum_columns,
)
from millwright.functions.rules import is_producing
from millwright.operators.lookups import join_lookup, with_group_aggregates
from millwright.operators.staging import stage
from millwright.schemas import LINE_DAY_KEY
from millwright.sources.tables import read_readings, read_roster

REGULAR_HOURS = 8
HALF_HOURS_PER_DAY = 48
CREW_KEY = ("factory_id", "primary_shift")
CERTIFICATIONS_PER_PAGE = 1000


def score_operators(readings: DataFrame, roster: DataFrame) -> DataFrame:
    """Compare each operator's scrap with the scrap expected for their output at company-wide product rates."""
    per_product = (
        readings.where(
            present("product_id") & is_producing() & (F.col("scrap_qty") >= 0)
        )
        .groupBy("operator_id", "product_id")
        .agg(
            F.count("*").alias("readings"),
            F.sum("produced_qty").alias("produced"),
            F.sum("scrap_qty").alias("scrap"),
        )
    )
    operator_scores = (
        with_group_aggregates(
            per_product, ["product_id"], product_rate=F.sum("scrap") / F.sum("produced")
        )
        .where(present("operator_id"))
        .groupBy("operator_id")
        .agg(
            *sum_columns("readings", "produced", "scrap"),
            F.sum(F.col("produced") * F.col("product_rate")).alias("expected_scrap"),
        )
        .withColumn("scrap_index", safe_divide("scrap", "expected_scrap"))
    )
    return roster.select("operator_id", "skill_level", "team").join(
        operator_scores, "operator_id", "right"
    )


def operator_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each operator's actual scrap against the expected scrap for their product mix."""
    readings = read_readings(
        spark, data_dir, "product_id", "produced_qty", "scrap_qty", "operator_id"
    )
    return score_operators(
        readings, read_roster(spark, data_dir, "skill_level", "team")
    )


def compute_labour_costs(
    readings: DataFrame, roster: DataFrame, regular_hours: float = REGULAR_HOURS
) -> DataFrame:
    """Compute hours and labour cost per operator and date from the half-hour slots in which they were logged in.

    Each operator's day on a line is first aggregated, without a shuffle, into a bitmask with one bit per slot.
    """
    slot_masks = (
        readings.where(present("operator_id"))
        .withColumn(
            "slot", F.hour("timestamp") * 2 + (F.minute("timestamp") >= 30).cast("int")
        )
        .groupBy(*LINE_DAY_KEY, "operator_id")
        .agg(F.bit_or(F.expr("1L << slot")).alias("slots"))
    )
    lines_per_slot = F.array(
        *(F.expr(f"sum(getbit(slots, {slot}))") for slot in range(HALF_HOURS_PER_DAY))
    )

    def count_hours(min_lines: int) -> Column:
        return F.size(F.filter("lines", lambda line_count: line_count >= min_lines)) / 2

    daily_hours = (
        slot_masks.groupBy("operator_id", "date")
        .agg(lines_per_slot.alias("lines"))
        .select(
            "operator_id",
            "date",
            count_hours(1).alias("hours"),
            count_hours(2).alias("double_booked_hours"),
        )
    )
    hours = F.col("hours")
    return daily_hours.join(roster, "operator_id", "left").select(
        *daily_hours.columns,
        (hours * F.col("hourly_rate_eur")).alias("labour_cost_eur"),
        null_to_false((hours > regular_hours) & ~F.col("overtime_eligible")).alias(
            "unapproved_overtime"
        ),
    )


def operator_daily_labour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each operator's daily hours, labour cost, double-booked hours and unapproved overtime."""
    roster = read_roster(spark, data_dir, "overtime_eligible", "hourly_rate_eur")
    return compute_labour_costs(read_readings(spark, data_dir, "operator_id"), roster)


def measure_certification_coverage(
    roster: DataFrame, page_size: int = CERTIFICATIONS_PER_PAGE
) -> DataFrame:
    """Count the holders in each crew of every certification on the roster.

    The certification catalogue is joined to the crews in pages, so it does not have to fit in a single array.
    """
    operators = stage(
        roster.select(
            *CREW_KEY,
            F.array_distinct(parse_comma_list("certifications")).alias("held"),
        )
    )
    crew_certs = operators.select(*CREW_KEY, F.explode("held").alias("certification"))
    catalogue = crew_certs.select("certification").distinct()
    page_count = max(math.ceil(catalogue.count() / page_size), 1)
    pages = catalogue.groupBy(
        F.pmod(F.hash("certification"), F.lit(page_count)).alias("page")
    ).agg(F.collect_list("certification").alias("certifications"))
    crews = (
        operators.where(present(*CREW_KEY))
        .groupBy(*CREW_KEY)
        .agg(F.count("*").alias("crew_size"))
        .withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(page_count - 1))))
    )
    holder_count = null_to_zero("count")
    return (
        join_lookup(crews, pages, ["page"])
        .select(
            *CREW_KEY, F.explode("certifications").alias("certification"), "crew_size"
        )
        .join(
            crew_certs.groupBy(crew_certs.columns).count(), crew_certs.columns, "left"
        )
        .select(
            *crew_certs.columns,
            "crew_size",
            holder_count.alias("holders"),
            (holder_count / F.col("crew_size")).alias("coverage"),
        )
    )


def certification_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the operators holding each certification per factory and shift, including zero counts."""
    return measure_certification_coverage(
        read_roster(spark, data_dir, *CREW_KEY, "certifications")
    )

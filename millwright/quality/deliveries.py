"""Telemetry delivery audits: duplicates, late arrivals, gaps, and a daily scorecard per factory."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import any_of, present, total, has_multiple_values
from millwright.functions.rules import (
    is_high_performance,
    has_negative_quantity,
    has_oee_mismatch,
)
from millwright.functions.times import date_of, minutes_between, whole_seconds_between
from millwright.operators.lookups import join_lookup
from millwright.operators.quantiles import percentile, with_positions
from millwright.operators.sequences import (
    least_after,
    aggregate_run_segments,
    with_running_aggregates,
)
from millwright.operators.skew import with_balanced_slices
from millwright.operators.staging import stage
from millwright.operators.temporal import with_overlap
from millwright.operators.versions import current_readings, drop_null_keys
from millwright.quality.flags import RULE_INPUT_COLUMNS
from millwright.schemas import (
    LINE_KEY,
    MAX_READING_GAP,
    MAINTENANCE,
    READING_KEY,
    TELEMETRY,
)
from millwright.sources.tables import read_feed

LATENESS_THRESHOLD = timedelta(hours=2)


def find_duplicate_keys(telemetry: DataFrame) -> DataFrame:
    """Return duplicate keys with their row count, distinct payload count and the columns that differ.

    Duplicates are rare, so they are identified from the key columns alone before payloads are compared.
    """
    payload_columns = [name for name in TELEMETRY.columns if name not in READING_KEY]
    keyed = drop_null_keys(telemetry, READING_KEY)
    duplicate_keys = (
        keyed.groupBy(*READING_KEY).count().where(F.col("count") > 1).drop("count")
    )
    variants = (
        join_lookup(keyed, duplicate_keys, READING_KEY)
        .groupBy(*READING_KEY, *payload_columns)
        .agg(
            F.count("*").alias("copies"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
    )

    def name_if_differing(name: str) -> Column:
        return F.when(
            has_multiple_values(name) | has_multiple_values(F.col(name).isNull()), name
        )

    return variants.groupBy(*READING_KEY).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("variants"),
        F.min("first").alias("first_received_at"),
        F.max("last").alias("last_received_at"),
        F.concat_ws(",", *map(name_if_differing, payload_columns)).alias(
            "differing_columns"
        ),
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate telemetry keys and the columns with conflicting values."""
    return find_duplicate_keys(read_feed(spark, data_dir, TELEMETRY))


def summarize_delivery_quality(telemetry: DataFrame) -> DataFrame:
    """Count null-key, superseded, flagged and passing rows per received date and factory."""
    group_keys = [date_of("received_at").alias("received_date"), "factory_id"]
    rules = {
        "high_performance": is_high_performance(),
        "oee_mismatch": has_oee_mismatch(),
        "negative_quantity": has_negative_quantity(),
    }
    delivered_counts = telemetry.groupBy(*group_keys).agg(
        F.count("*").alias("delivered"),
        F.count_if(~present(*READING_KEY)).alias("null_key"),
    )
    deduplicated_counts = (
        current_readings(telemetry, "received_at", *RULE_INPUT_COLUMNS)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("survivors"),
            *(
                F.count_if(is_violated).alias(name)
                for name, is_violated in rules.items()
            ),
            F.count_if(~any_of(rules.values())).alias("passed"),
        )
    )
    return (
        delivered_counts.unionByName(deduplicated_counts, allowMissingColumns=True)
        .groupBy("received_date", "factory_id")
        .agg(
            total("delivered").alias("delivered"),
            total("null_key").alias("null_key"),
            (total("delivered") - total("null_key") - total("survivors")).alias(
                "superseded"
            ),
            *(total(name).alias(name) for name in (*rules, "passed")),
            (total("passed") / total("delivered")).alias("pass_rate"),
        )
    )


def data_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each factory's daily deliveries against the telemetry quality rules."""
    return summarize_delivery_quality(read_feed(spark, data_dir, TELEMETRY))


def measure_lateness(
    telemetry: DataFrame, lateness_threshold: timedelta = LATENESS_THRESHOLD
) -> DataFrame:
    """Compute exact percentiles of first-arrival delay and count late and out-of-order readings per factory."""
    keyed = with_balanced_slices(
        drop_null_keys(telemetry, READING_KEY), LINE_KEY, "timestamp"
    )
    first_arrivals = keyed.groupBy(*READING_KEY).agg(
        F.min("received_at").alias("arrival")
    )
    delays = (
        with_running_aggregates(
            first_arrivals,
            LINE_KEY,
            ["timestamp"],
            first_later_arrival=least_after("arrival"),
        )
        .groupBy(
            "factory_id", whole_seconds_between("timestamp", "arrival").alias("delay")
        )
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.col("first_later_arrival") < F.col("arrival")).alias(
                "out_of_order"
            ),
        )
    )
    is_late = F.col("delay") > lateness_threshold.total_seconds()
    return (
        with_positions(stage(delays), ["factory_id"], "delay", "readings")
        .groupBy("factory_id")
        .agg(
            F.sum("readings").alias("readings"),
            percentile("delay", 50).alias("p50_delay_s"),
            percentile("delay", 99).alias("p99_delay_s"),
            F.max("delay").alias("max_delay_s"),
            total(F.when(is_late, F.col("readings"))).alias("late_readings"),
            F.sum("out_of_order").alias("out_of_order"),
        )
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late and out-of-order arrivals per factory, to help decide when a day's data can be finalized."""
    return measure_lateness(read_feed(spark, data_dir, TELEMETRY))


def find_gaps(
    telemetry: DataFrame, maintenance: DataFrame, max_gap: timedelta = MAX_READING_GAP
) -> DataFrame:
    """Find gaps in each line's readings and flag those that overlap any version of a maintenance record."""
    readings = current_readings(telemetry, *READING_KEY)
    gaps = (
        aggregate_run_segments(readings, LINE_KEY, "timestamp", longest_step=max_gap)
        .where(present("before_run"))
        .select(
            *LINE_KEY,
            F.col("before_run.timestamp").alias("gap_start"),
            F.col("run_start").alias("gap_end"),
        )
    )
    events = drop_null_keys(maintenance, MAINTENANCE.key)
    return with_overlap(
        stage(gaps),
        events,
        LINE_KEY,
        ("gap_start", "gap_end"),
        ("start_time", "end_time"),
    ).select(
        *gaps.columns,
        minutes_between("gap_start", "gap_end").alias("gap_minutes"),
        F.col("overlaps").alias("overlaps_maintenance"),
    )


def telemetry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods in which a line sent no readings and whether they overlap a maintenance event."""
    return find_gaps(
        read_feed(spark, data_dir, TELEMETRY), read_feed(spark, data_dir, MAINTENANCE)
    )

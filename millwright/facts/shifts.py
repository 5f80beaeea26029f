"""The fact table at (date, factory, line, shift) grain, and related aggregations of the same measures."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import (
    any_of,
    null_to_false,
    alias_all,
    null_to_zero,
    safe_divide,
    total,
)
from millwright.functions.kpis import efficiency_score, oee_factor_product, scrap_rate
from millwright.functions.times import DAY, date_of, start_of_day
from millwright.operators.versions import (
    RECEIPT_ORDER,
    current_readings,
    drop_null_keys,
    get_version_order,
)
from millwright.schemas import (
    LINE_KEY,
    LINE_DAY_KEY,
    MAINTENANCE,
    OEE_FACTORS,
    READING_KEY,
    SENSORS,
    SHIFT_FACTS_SCHEMA,
    SHIFT_GRAIN,
    TELEMETRY,
)
from millwright.sources.tables import read_feed, read_readings

# Columns the fact table requires from readings (in addition to the key) and from maintenance records.
READING_INPUT_COLUMNS = (
    "shift",
    "produced_qty",
    "scrap_qty",
    "defects_count",
    "oee",
    *OEE_FACTORS,
    *SENSORS,
)
MAINTENANCE_INPUT_COLUMNS = (
    "event_id",
    *LINE_KEY,
    "start_time",
    "downtime_min",
    "cost_eur",
)
MAINTENANCE_MEASURES = (
    "total_downtime_min",
    "maintenance_events",
    "total_maintenance_cost_eur",
)

# Offset from midnight at which the early shift starts and the previous day's report is published.
DAY_START = timedelta(hours=6)


def maintenance_totals() -> list[Column]:
    """Return the aggregate expressions for ``MAINTENANCE_MEASURES``, treating null amounts as 0."""
    return alias_all(
        total_downtime_min=total("downtime_min"),
        maintenance_events=F.count("*"),
        total_maintenance_cost_eur=total("cost_eur"),
    )


def aggregate_maintenance_by_line_day(maintenance: DataFrame) -> DataFrame:
    """Aggregate maintenance records with a non-null ID by line and start date, without deduplicating."""
    valid_df = drop_null_keys(maintenance, MAINTENANCE.key)
    return valid_df.groupBy(date_of("start_time").alias("date"), *LINE_KEY).agg(
        *maintenance_totals()
    )


def build_shift_facts(
    readings: DataFrame,
    maintenance: DataFrame,
    /,
    null_as_zero: bool = True,
    **extra_aggs: Column,
) -> DataFrame:
    """Aggregate current readings by shift and left join each line's daily maintenance totals.

    The daily maintenance totals repeat on every shift row, so do not sum them directly; ``roll_up`` counts
    them once. Averages treat nulls as 0 unless ``null_as_zero`` is False.
    """

    def mean(col: Column | str) -> Column:
        return F.avg(null_to_zero(col) if null_as_zero else col)

    shifts_df = readings.groupBy(*SHIFT_GRAIN).agg(
        *alias_all(
            total_produced=F.sum("produced_qty"),
            total_scrap=F.sum("scrap_qty"),
            total_defects=F.sum("defects_count"),
            avg_oee=mean("oee"),
            avg_oee_calculated=mean(oee_factor_product()),
            min_oee=F.min("oee"),
            max_oee=F.max("oee"),
            **{f"avg_{sensor}": mean(sensor) for sensor in SENSORS},
            **extra_aggs,
        )
    )
    return (
        shifts_df.join(
            aggregate_maintenance_by_line_day(maintenance), list(LINE_DAY_KEY), "left"
        )
        .withColumns(
            {
                "scrap_rate": scrap_rate(),
                **{name: null_to_zero(name) for name in MAINTENANCE_MEASURES},
            }
        )
        .withColumn("efficiency_score", efficiency_score())
        .select(*SHIFT_FACTS_SCHEMA.fieldNames(), *extra_aggs)
    )


def facts_from_feeds(telemetry: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Build shift facts from the raw feeds, deduplicating the telemetry first."""
    return build_shift_facts(
        current_readings(telemetry, *READING_INPUT_COLUMNS), maintenance
    )


def check_telemetry_coverage(maintenance: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Return daily maintenance per line, flagging whether it has matching telemetry and so is in the fact table."""
    coverage_df = (
        drop_null_keys(telemetry, READING_KEY)
        .select(date_of("timestamp").alias("date"), *LINE_KEY)
        .distinct()
    )
    joined_df = aggregate_maintenance_by_line_day(maintenance).join(
        coverage_df.withColumn("in_fact_table", F.lit(True)), list(LINE_DAY_KEY), "left"
    )
    return joined_df.withColumn("in_fact_table", null_to_false(F.col("in_fact_table")))


def line_day_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return maintenance per line and day, flagging days that the fact table omits because they have no telemetry."""
    return check_telemetry_coverage(
        read_feed(spark, data_dir, MAINTENANCE), read_feed(spark, data_dir, TELEMETRY)
    )


def aggregate_by_production_day(
    readings: DataFrame, day_start: timedelta = DAY_START
) -> DataFrame:
    """Aggregate actual and planned output per shift, using production days that begin ``day_start`` after midnight."""
    production_date = date_of(F.col("timestamp") - day_start).alias("production_date")
    return readings.groupBy(production_date, *LINE_KEY, "shift").agg(
        F.count("*").alias("readings"),
        F.min("timestamp").alias("first_reading"),
        F.max("timestamp").alias("last_reading"),
        F.sum("planned_qty").alias("total_planned"),
        F.sum("produced_qty").alias("total_produced"),
        F.sum("scrap_qty").alias("total_scrap"),
        safe_divide(F.sum("produced_qty"), F.sum("planned_qty")).alias(
            "plan_attainment"
        ),
        F.avg(null_to_zero("oee")).alias("avg_oee"),
    )


def production_day_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shift measures by production day (06:00 to 06:00), so night shifts are not split at midnight."""
    return aggregate_by_production_day(
        read_readings(
            spark, data_dir, "shift", "planned_qty", "produced_qty", "scrap_qty", "oee"
        )
    )


def find_restatements(
    telemetry: DataFrame, report_time: timedelta = DAY_START
) -> DataFrame:
    """Return shifts whose totals as of ``report_time`` on the next day differ from their final totals.

    The reported and final versions of each reading are selected in a single pass over the telemetry.
    """
    version = F.struct(
        *get_version_order(
            telemetry,
            READING_KEY,
            RECEIPT_ORDER,
            ["shift", "produced_qty", "scrap_qty"],
        )
    )
    is_before_cutoff = F.col("received_at") < start_of_day(date_of("timestamp")) + (
        DAY + report_time
    )
    versions_df = (
        drop_null_keys(telemetry, READING_KEY)
        .groupBy(*READING_KEY)
        .agg(
            F.max(F.when(is_before_cutoff, version)).alias("reported"),
            F.max(version).alias("final"),
        )
        .unpivot(list(READING_KEY), ["reported", "final"], "side", "version")
        .where(F.col("version").isNotNull())
    )
    measures = {
        "readings": F.lit(1),
        "produced": F.col("version.produced_qty"),
        "scrap": F.col("version.scrap_qty"),
    }
    by_shift = versions_df.withColumns(
        {"date": date_of("timestamp"), "shift": F.col("version.shift")}
    ).groupBy(*SHIFT_GRAIN)
    comparison_df = by_shift.agg(
        *(
            total(F.when(F.col("side") == side, expr)).alias(f"{side}_{name}")
            for side in ("reported", "final")
            for name, expr in measures.items()
        )
    )
    return comparison_df.where(
        any_of(F.col(f"reported_{name}") != F.col(f"final_{name}") for name in measures)
    )


def fact_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shift totals that changed after the morning report because of late-arriving or corrected readings."""
    return find_restatements(read_feed(spark, data_dir, TELEMETRY))

"""Counts over raw telemetry: approximate distinct counts from stored sketches, and the most frequent defects."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import alias_all, present
from millwright.functions.times import date_of, week_start
from millwright.operators.levels import aggregate_levels
from millwright.operators.versions import drop_null_keys
from millwright.schemas import READING_KEY, TELEMETRY
from millwright.sources.folders import scratch_path
from millwright.sources.store import PartitionedTable
from millwright.sources.tables import read_feed

DISTINCT_ID_COLUMNS = {
    "orders": "order_id",
    "products": "product_id",
    "operators": "operator_id",
}
ACTIVITY_LEVELS = {
    "factory_week": ("factory_id", "week_start"),
    "factory": ("factory_id",),
    "week": ("week_start",),
    "all": (),
}
# 2^14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of about 0.8 percent.
SKETCH_BITS = 14


def build_daily_sketches(telemetry: DataFrame) -> DataFrame:
    """Compute the row count and a mergeable HyperLogLog sketch of each ID column per factory and date."""

    def build_sketch(id_col: str) -> Column:
        # Hash the IDs first: sketches ignore empty strings, which are valid IDs here.
        return F.hll_sketch_agg(
            F.when(present(id_col), F.xxhash64(id_col)), SKETCH_BITS
        )

    by_day = drop_null_keys(telemetry, READING_KEY).groupBy(
        "factory_id", date_of("timestamp").alias("date")
    )
    return by_day.agg(
        F.count("*").alias("row_count"),
        *(
            build_sketch(id_col).alias(metric)
            for metric, id_col in DISTINCT_ID_COLUMNS.items()
        ),
    )


def estimate_distinct_counts(
    sketches_df: DataFrame, levels: Mapping[str, Sequence[str]] = ACTIVITY_LEVELS
) -> DataFrame:
    """Merge daily sketches into distinct counts for named grouping sets of factory_id, date and week_start."""
    return aggregate_levels(
        sketches_df.withColumn("week_start", week_start("date")),
        levels,
        F.sum("row_count").alias("row_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(metric)).alias(metric)
            for metric in DISTINCT_ID_COLUMNS
        ),
    )


def approx_distinct_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct orders, products and operators by factory, by week and overall from stored daily sketches."""
    sketches_df = build_daily_sketches(read_feed(spark, data_dir, TELEMETRY))
    table = PartitionedTable(
        spark,
        output_dir or scratch_path(spark, "sketches"),
        "daily_activity",
        sketches_df.schema,
    )
    table.replace_all(sketches_df)
    return estimate_distinct_counts(table.read())


def find_frequent_defects(
    telemetry: DataFrame, support_denominator: int = 500
) -> DataFrame:
    """Return (product, defect type) pairs that account for at least ``1 / support_denominator`` of all reports.

    Counts are exact: partial aggregation emits one count per pair per task, no more than a sketch would hold.
    """
    pairs_df = (
        drop_null_keys(telemetry, ["product_id", "defect_type"])
        .groupBy("product_id", "defect_type")
        .count()
    )
    count_cols = alias_all(
        total_reports=pairs_df.agg(F.sum("count")).scalar(), reports=F.col("count")
    )
    return pairs_df.select("product_id", "defect_type", *count_cols).where(
        F.col("reports") * support_denominator >= F.col("total_reports")
    )


def approx_frequent_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently reported (product, defect type) pairs across all factories."""
    return find_frequent_defects(read_feed(spark, data_dir, TELEMETRY))

"""Approximate quantiles from mergeable, bounded-size sketches, for groups where exact quantiles are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.rules import has_valid_amounts
from millwright.operators.versions import drop_null_keys
from millwright.schemas import MAINTENANCE, READING_KEY, SENSORS, TELEMETRY
from millwright.sources.tables import read_feed

# Maximum rank error of an estimate, as a fraction of the group size.
RANK_ERROR = 0.0005


def estimate_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
    percentiles: Sequence[int],
    label_col: str,
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Compute the exact count, min and max and approximate percentiles for each group and measure.

    Percentile columns are named ``p01`` to ``p99``. Measures that are all null within a group are omitted.
    """

    def build_stats(measure: str) -> Column:
        value = F.col(measure).cast("double")
        estimates = F.percentile_approx(
            value,
            [percentile / 100 for percentile in percentiles],
            round(1 / rank_error),
        )
        return F.struct(
            F.lit(measure).alias(label_col),
            F.count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            *(
                estimates[index].alias(f"p{percentile:02}")
                for index, percentile in enumerate(percentiles)
            ),
        )

    stats_df = df.groupBy(*group_cols).agg(
        F.array(*map(build_stats, measures)).alias("measures")
    )
    return stats_df.select(*group_cols, F.inline("measures")).where(
        F.col("value_count") > 0
    )


def approx_maintenance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of downtime and cost per maintenance type, using records with valid amounts."""
    valid_df = read_feed(spark, data_dir, MAINTENANCE).where(has_valid_amounts())
    stats_df = estimate_percentiles(
        valid_df,
        ["maintenance_type"],
        ["downtime_min", "cost_eur"],
        [50, 90, 99],
        "measure",
    )
    return stats_df.drop("min_value", "max_value")


def approx_sensor_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each factory's normal range of vibration, temperature and pressure from raw telemetry."""
    valid_df = drop_null_keys(read_feed(spark, data_dir, TELEMETRY), READING_KEY)
    return estimate_percentiles(
        valid_df, ["factory_id"], SENSORS, [1, 50, 99], "sensor"
    )

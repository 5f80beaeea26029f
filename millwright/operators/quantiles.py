"""Exact order statistics from a histogram, for groups too large to sort or hold in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.operators.sequences import (
    sum_after,
    sum_before,
    with_running_aggregates,
)

SLICE_WIDTH = 1024


def with_positions(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    slice_width: float = SLICE_WIDTH,
) -> DataFrame:
    """Add ``below`` and ``above`` (the counts of smaller and larger values in the group) and ``group_size``.

    The histogram must have one row per group and distinct non-null value. Null keys form their own group.
    """
    grouped = histogram.withColumn("_group", F.struct(F.lit(0).alias("_all"), *keys))
    cumulative_counts = with_running_aggregates(
        grouped,
        ["_group"],
        [value_col],
        F.floor(F.col(value_col) / slice_width),
        below=sum_before(count_col),
        above=sum_after(count_col),
    )
    return cumulative_counts.drop("_group").withColumn(
        "group_size", F.col("below") + F.col(count_col) + F.col("above")
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate ``with_positions`` output to the smallest value with ``percent`` of the group at or below it."""
    group_size = F.col("group_size")
    return F.min(
        F.when(
            (group_size - F.col("above")) * 100 >= group_size * percent,
            F.col(value_col),
        )
    )


def median(value_col: str) -> Column:
    """Aggregate ``with_positions`` output to its median, averaging the middle two values for even-sized groups."""
    upper_median = F.max(
        F.when(F.col("below") * 2 <= F.col("group_size"), F.col(value_col))
    )
    return (percentile(value_col, 50).cast("double") + upper_median) / 2

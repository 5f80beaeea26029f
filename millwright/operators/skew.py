"""Skew detection before a shuffle, and narrower time slices for keys with too many rows per day.

Order-dependent operators process one time slice of a key per task. The slice width is stored in the
time column's metadata, like a Spark watermark, so it propagates through projections, filters, joins
and staging. It affects only how the work is partitioned, never the result.
"""

from collections.abc import Sequence
from datetime import timedelta
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import ColumnOrName, present
from millwright.functions.times import DAY, HOUR, MINUTE, time_bucket

# Maximum ratio of the largest shuffle partition to the average. Small partitions are exempt.
MAX_SKEW_FACTOR = 2
SMALL_TASK_ROWS_CONF = "spark.millwright.smallTaskRows"
DEFAULT_SMALL_TASK_ROWS = 5_000
TASK_ROWS_CONF = "spark.millwright.taskRows"
DEFAULT_TASK_ROWS = 500_000
SLICE_WIDTH_METADATA_KEY = "millwright.sliceSeconds"


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame, row_count: int) -> int:
    """Estimate the number of tasks needed to sort or cache ``row_count`` rows.

    Scans are split by compressed size, so a scan task may receive many times the target number of rows.
    """
    return ceil(
        row_count
        / int(df.sparkSession.conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS)))
    )


def is_shuffle_balanced(
    df: DataFrame, keys: Sequence[ColumnOrName], size_agg: Column
) -> bool:
    """Return whether shuffling by ``keys`` would give balanced partitions, as measured by ``size_agg``."""
    return _are_partitions_balanced(
        df,
        [
            size
            for _, size in df.groupBy(_shuffle_partition_id(df, keys))
            .agg(size_agg)
            .collect()
        ],
    )


class KeyStats(NamedTuple):
    """Total row count, count of rows with no null keys, and whether those rows would shuffle evenly."""

    rows: int
    keyed: int
    even: bool


def collect_key_stats(df: DataFrame, keys: Sequence[str]) -> KeyStats:
    """Count rows and measure skew in one pass over the key columns."""
    counts = dict(
        df.groupBy(F.when(present(*keys), _shuffle_partition_id(df, keys)))
        .count()
        .collect()
    )
    null_key_count = counts.pop(None, 0)
    partition_sizes = list(counts.values())
    return KeyStats(
        null_key_count + sum(partition_sizes),
        sum(partition_sizes),
        _are_partitions_balanced(df, partition_sizes),
    )


def with_balanced_slices(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Set the widest slice width (day, hour, else minute) that evenly distributes the keys' distinct timestamps.

    Only the key and time columns are read. Duplicates are not counted, as they are removed before any window.
    """
    distinct_count = F.approx_count_distinct(F.xxhash64(*keys, time_col), rsd=0.1)
    balanced_widths = (
        width
        for width in (DAY, HOUR)
        if is_shuffle_balanced(
            df, [*keys, time_bucket(time_col, width)], distinct_count
        )
    )
    return with_slice_width(df, time_col, next(balanced_widths, MINUTE))


def with_slice_width(df: DataFrame, time_col: str, width: timedelta) -> DataFrame:
    """Store the slice width in the time column's metadata for downstream operators."""
    if width == get_slice_width(df, time_col):
        return df
    return df.withMetadata(
        time_col,
        df.schema[time_col].metadata
        | {SLICE_WIDTH_METADATA_KEY: int(width.total_seconds())},
    )


def get_slice_width(df: DataFrame, time_col: str) -> timedelta:
    """Return the slice width from the time column's metadata, defaulting to one day."""
    return timedelta(
        seconds=df.schema[time_col].metadata.get(
            SLICE_WIDTH_METADATA_KEY, DAY.total_seconds()
        )
    )


def _shuffle_partition_id(df: DataFrame, keys: Sequence[ColumnOrName]) -> Column:
    return F.pmod(F.hash(*keys), F.lit(get_shuffle_partitions(df)))


def _are_partitions_balanced(df: DataFrame, sizes: Sequence[int]) -> bool:
    small_task_rows = int(
        df.sparkSession.conf.get(SMALL_TASK_ROWS_CONF, str(DEFAULT_SMALL_TASK_ROWS))
    )
    return max(sizes, default=0) <= max(
        small_task_rows, MAX_SKEW_FACTOR * sum(sizes) / get_shuffle_partitions(df)
    )

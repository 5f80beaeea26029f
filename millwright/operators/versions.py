"""Deduplication of repeated, re-sent and corrected rows to one version per record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.columns import alias_all, present, quoted
from millwright.functions.times import date_of
from millwright.operators.skew import (
    KeyStats,
    get_shuffle_partitions,
    collect_key_stats,
    estimate_task_count,
    with_balanced_slices,
)
from millwright.schemas import LINE_KEY, LINE_DAY_KEY, READING_KEY, Feed

RECEIPT_ORDER = ("received_at",)
# Maximum number of tasks that receive one key's versions from a single input partition of a stream.
STREAM_SPLITS = 16


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop the rows with a null in any key column."""
    return df.where(present(*keys))


def get_version_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> list[str]:
    """Return the sort columns needed to select ``columns`` from the latest (greatest) version of a record.

    Versions are compared by ``order_by``, with ties broken by the remaining columns in schema order, nulls
    first, so the result never depends on row order. Columns after the last requested one cannot affect the
    selected values, so they are pruned and Spark neither reads nor shuffles them.
    """
    if set(order_by) & set(keys):
        raise ValueError(
            "versions of a record share its key, so a key column cannot order them"
        )
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    return sort_cols[
        : max(
            (sort_cols.index(name) + 1 for name in columns if name not in keys),
            default=0,
        )
    ]


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    columns: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate by key, keeping the ``columns`` (default all) of the latest version; see ``get_version_order``.

    This is an aggregation, so duplicates are combined before the shuffle however often a key repeats. Each task
    sorts all its rows to do so, so pass feeds as large as telemetry through ``repartition_versions`` first.
    ``aggregates`` adds further aggregates over all versions of the record.
    """
    output_cols = [*keys, *columns] if columns else df.columns
    version = F.struct(*get_version_order(df, keys, order_by, output_cols))
    latest = df.groupBy(*keys).agg(
        F.max(version).alias("_latest"), *alias_all(**aggregates)
    )
    return latest.select(
        *(name if name in keys else f"_latest.{name}" for name in output_cols),
        *aggregates,
    )


def repartition_versions(
    df: DataFrame, keys: Sequence[str], census: KeyStats | None = None
) -> DataFrame:
    """Repartition so each task is small enough for ``keep_latest`` to sort. Small inputs are returned unchanged.

    If the key statistics show no skew, rows are partitioned by key, which saves ``keep_latest`` a shuffle.
    For skewed keys, and for streams, which cannot be counted, a key's versions are spread across many tasks.
    """
    # The partition ID separates identical rows from different input splits, and retries still route rows the same way.
    partition_id = F.spark_partition_id()
    row_hash = F.hash(*map(quoted, df.columns))
    if df.isStreaming:
        return df.repartition(
            *keys, partition_id, F.pmod(row_hash, F.lit(STREAM_SPLITS))
        )
    census = census or collect_key_stats(df, keys)
    num_tasks = estimate_task_count(df, census.rows)
    if num_tasks <= 1:
        return df
    return df.repartition(
        max(num_tasks, get_shuffle_partitions(df)),
        *(keys if census.even else (partition_id, row_hash)),
    )


def get_current_versions(df: DataFrame, feed: Feed, *columns: str) -> DataFrame:
    """Return the most recently received version of each record in a feed, dropping rows with null keys."""
    return keep_latest(drop_null_keys(df, feed.key), feed.key, RECEIPT_ORDER, columns)


def collect_reading_stats(telemetry: DataFrame) -> KeyStats:
    """Collect key statistics for ``current_readings``. Jobs that also report them can pass them as ``census``."""
    return collect_key_stats(
        telemetry.withColumn("date", date_of("timestamp")), LINE_DAY_KEY
    )


def current_readings(
    telemetry: DataFrame,
    *columns: str,
    order_by: Sequence[str] = RECEIPT_ORDER,
    census: KeyStats | None = None,
) -> DataFrame:
    """Return the key, ``columns`` (default all) and ``date`` of the latest version of each reading.

    Telemetry is partitioned by line and date, so the aggregates and windows per line and day that usually
    follow need no further shuffle. The key columns are checked for skew first. If a hot line or reading would
    overload a task, the rows are instead repartitioned and deduplicated with ``keep_latest``, and downstream
    windows use slices narrow enough for the hottest line.
    """
    output_cols = [
        *READING_KEY,
        *(
            name
            for name in columns or telemetry.columns
            if name not in (*READING_KEY, "date")
        ),
    ]
    sort_cols = get_version_order(
        telemetry.drop("date"), READING_KEY, order_by, output_cols
    )
    keys = [*LINE_DAY_KEY, "timestamp"]
    readings = drop_null_keys(telemetry.withColumn("date", date_of("timestamp")), keys)
    census = census or collect_reading_stats(telemetry)
    if not census.even:
        sliced = with_balanced_slices(readings, LINE_KEY, "timestamp")
        return keep_latest(
            repartition_versions(sliced.select(*keys, *sort_cols), keys, census), keys
        ).select(*output_cols, "date")

    latest_first = Window.partitionBy(*LINE_DAY_KEY).orderBy(
        "timestamp", *map(F.desc_nulls_last, sort_cols)
    )
    is_superseded = F.lag("timestamp").over(latest_first).eqNullSafe(F.col("timestamp"))
    return (
        readings.withColumn("_superseded", is_superseded)
        .where(~F.col("_superseded"))
        .select(*output_cols, "date")
    )

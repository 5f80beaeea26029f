"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import alias_all, present
from millwright.operators.skew import get_shuffle_partitions
from millwright.operators.staging import Measured, stage, stage_with_metrics

BROADCAST_BYTES_CONF = "spark.millwright.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def get_broadcast_threshold(rows: DataFrame) -> int:
    """Return the session's maximum broadcast size in bytes."""
    return int(
        rows.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "inner",
    costly_rows: bool = False,
    unique_keys: bool = False,
) -> DataFrame:
    """Inner or left join ``rows`` to a ``lookup`` that has at most one row per key.

    The lookup is staged and sized first. If it fits within ``BROADCAST_BYTES_CONF``, it is broadcast and
    ``rows`` is not shuffled. Otherwise a shuffle join is used, with hot keys handled separately. That scans
    ``rows`` more than once, so set ``costly_rows`` to stage it unless it is read directly from storage.
    Set ``unique_keys`` if duplicate keys are only incidental: ``rows`` is scanned once and skew is left to Spark.
    """
    staged_lookup = (
        lookup if isinstance(lookup, Measured) else stage_with_metrics(lookup)
    )
    if staged_lookup.size <= get_broadcast_threshold(rows):
        return rows.join(F.broadcast(staged_lookup.frame), list(keys), how)
    if unique_keys:
        return rows.join(staged_lookup.frame.hint("merge"), list(keys), how)
    return _skew_join(
        stage(rows) if costly_rows else rows, staged_lookup.frame, list(keys), how
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without moving a whole group to one task."""
    staged = stage(rows)
    return join_lookup(
        staged, staged.groupBy(*keys).agg(*alias_all(**aggregates)), keys
    )


def _skew_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Use a broadcast join for hot keys and a sort-merge join for the rest. Null-key rows are not shuffled.

    A key is hot if it has more rows than an average shuffle partition. There are therefore fewer hot keys
    than partitions, which bounds the size of both broadcasts.
    """
    non_null_rows = rows.where(present(*keys))
    is_hot = F.col("count") > non_null_rows.count() / get_shuffle_partitions(rows)
    hot_keys = F.broadcast(
        stage(non_null_rows.groupBy(*keys).count().where(is_hot).select(keys))
    )

    joined = non_null_rows.join(hot_keys, keys, "anti").join(
        lookup.hint("merge"), keys, how
    )
    if not hot_keys.isEmpty():
        hot_lookup = F.broadcast(lookup.join(hot_keys, keys, "semi"))
        joined = joined.unionByName(
            non_null_rows.join(hot_keys, keys, "semi").join(hot_lookup, keys, how)
        )
    if how == "left":
        joined = joined.unionByName(
            rows.where(~present(*keys)), allowMissingColumns=True
        )
    return joined

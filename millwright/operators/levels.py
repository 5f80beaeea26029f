"""Single-pass aggregation over named grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_levels(
    df: DataFrame, levels: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate by grouping sets, adding a ``level`` name that distinguishes rolled-up columns from null values."""
    group_cols = list(
        dict.fromkeys(name for level in levels.values() for name in level)
    )

    def get_grouping_id(level: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(group_cols))
            if name not in level
        )

    level_name = F.coalesce(
        *(
            F.when(F.col("_id") == get_grouping_id(level), name)
            for name, level in levels.items()
        )
    )
    grouped = df.groupingSets([list(level) for level in levels.values()], *group_cols)
    return (
        grouped.agg(F.grouping_id().alias("_id"), *aggregates)
        .select(level_name.alias("level"), "*")
        .drop("_id")
    )

"""Reconcile the published fact table with the source feeds to find dates that need a backfill."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from millwright.facts.shifts import facts_from_feeds
from millwright.functions.columns import any_of, null_to_false, present, total
from millwright.plans.backfill import FIRST_PUBLICATION_DATE, publish_as_of
from millwright.schemas import (
    DOUBLE,
    LINE_DAY_KEY,
    MAINTENANCE,
    SHIFT_FACTS_SCHEMA,
    SHIFT_GRAIN,
    TELEMETRY,
)
from millwright.sources.folders import scratch_path
from millwright.sources.tables import read_feed

MEASURE_FIELDS = [
    field for field in SHIFT_FACTS_SCHEMA if field.name not in SHIFT_GRAIN
]
# Allow for floating-point differences caused by summation order.
RELATIVE_TOLERANCE = 1e-9


def audit_facts(
    published: DataFrame, telemetry: DataFrame, maintenance: DataFrame
) -> DataFrame:
    """Compare published and rebuilt facts, counting missing, surplus and changed rows per date.

    ``unpublished_units`` is the output a backfill would add, and ``is_stale`` flags dates that need one.
    """
    old, new = F.col("published"), F.col("rebuilt")
    joined = _pack_measures(published, "published").join(
        _pack_measures(facts_from_feeds(telemetry, maintenance), "rebuilt"),
        [*LINE_DAY_KEY, "shift_key"],
        "full",
    )
    is_changed = present(old, new) & any_of(
        _differs(old, new, field) for field in MEASURE_FIELDS
    )
    return joined.groupBy("date").agg(
        F.count(old).alias("published_rows"),
        F.count_if(old.isNull()).alias("missing_rows"),
        F.count_if(new.isNull()).alias("surplus_rows"),
        F.count_if(is_changed).alias("changed_rows"),
        (total(new.total_produced) - total(old.total_produced)).alias(
            "unpublished_units"
        ),
        F.bool_or(is_changed | ~present(old, new)).alias("is_stale"),
    )


def fact_table_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    published_on: date = FIRST_PUBLICATION_DATE,
) -> DataFrame:
    """Publish the facts as of ``published_on``, then report which dates are stale due to late-arriving data."""
    feeds = read_feed(spark, data_dir, TELEMETRY), read_feed(
        spark, data_dir, MAINTENANCE
    )
    table = publish_as_of(
        published_on, *feeds, output_dir or scratch_path(spark, "audit")
    )
    return audit_facts(table.read(), *feeds)


def _pack_measures(facts: DataFrame, alias: str) -> DataFrame:
    """Pack the measures into a struct, and wrap the shift in another to make it a null-safe join key."""
    measures = F.struct(*(field.name for field in MEASURE_FIELDS))
    return facts.select(
        *LINE_DAY_KEY, F.struct("shift").alias("shift_key"), measures.alias(alias)
    )


def _differs(old: Column, new: Column, field: StructField) -> Column:
    old_value = old[field.name]
    new_value = new[field.name]
    is_equal = old_value.eqNullSafe(new_value)
    if field.dataType == DOUBLE:
        is_equal |= null_to_false(
            F.abs(old_value - new_value)
            <= RELATIVE_TOLERANCE * F.greatest(F.abs(new_value), F.lit(1.0))
        )
    return ~is_equal

"""Trace fact rows back to their source files to identify the measures affected by a bad file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import alias_all, sum_columns, total
from millwright.functions.times import date_of, utc_now
from millwright.operators.staging import stage
from millwright.operators.versions import current_readings
from millwright.plans.loads import load_archives
from millwright.schemas import (
    DATE,
    DOUBLE,
    LINE_DAY_KEY,
    LONG,
    MAINTENANCE,
    SHIFT_GRAIN,
    TELEMETRY,
    TEXT,
    TIME,
    schema,
)
from millwright.sources.folders import scratch_path
from millwright.sources.store import PartitionedTable

LINEAGE_SCHEMA = schema(
    date=DATE,
    **dict.fromkeys(("factory_id", "line_id", "shift", "feed", "source_file"), TEXT),
    **dict.fromkeys(("rows_loaded", "rows_used", "produced"), LONG),
    maintenance_cost_eur=DOUBLE,
    loaded_at=TIME,
)


def build_lineage(telemetry: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Compute rows loaded, rows used and the output or cost contributed per fact row, feed and source file.

    A reading superseded by a later file counts as loaded under its own shift, but not as used. A maintenance event
    counts under every shift of its line and date, as in the fact table. Rows with no matching fact row are dropped.
    """
    group_keys = [*SHIFT_GRAIN, "source_file"]
    readings = current_readings(
        telemetry, "shift", "produced_qty", "source_file", order_by=["source_file"]
    )
    used = stage(
        readings.groupBy(group_keys).agg(
            *alias_all(rows_used=F.count("*"), produced=total("produced_qty"))
        )
    )
    loaded = (
        telemetry.withColumn("date", date_of("timestamp"))
        .groupBy(group_keys)
        .agg(F.count("*").alias("rows_loaded"))
    )
    fact_keys = used.select(
        *LINE_DAY_KEY, F.col("shift").alias("fact_shift")
    ).distinct()

    telemetry_lineage = (
        loaded.unionByName(used, allowMissingColumns=True)
        .groupBy(group_keys)
        .agg(
            F.lit(TELEMETRY.name).alias("feed"),
            *sum_columns("rows_loaded", "rows_used", "produced"),
        )
    )
    maintenance_aggs = alias_all(
        rows_loaded=F.count("*"),
        rows_used=F.count("*"),
        maintenance_cost_eur=total("cost_eur"),
    )
    maintenance_lineage = (
        maintenance.withColumn("date", date_of("start_time"))
        .groupBy(*LINE_DAY_KEY, "source_file")
        .agg(F.lit(MAINTENANCE.name).alias("feed"), *maintenance_aggs)
    )
    return (
        telemetry_lineage.unionByName(maintenance_lineage, allowMissingColumns=True)
        .join(fact_keys, list(LINE_DAY_KEY))
        .where(
            (F.col("feed") == MAINTENANCE.name)
            | F.col("shift").eqNullSafe(F.col("fact_shift"))
        )
        .withColumn("shift", F.col("fact_shift"))
        .fillna(0)
        .select(LINEAGE_SCHEMA.names[:-1])
    )


def fact_source_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archived files and publish each file's contribution to each fact row."""
    output_dir = output_dir or scratch_path(spark, "lineage")
    loads = load_archives(spark, data_dir, [TELEMETRY, MAINTENANCE], output_dir)
    table = PartitionedTable(spark, output_dir, "fact_lineage", LINEAGE_SCHEMA)
    table.replace_all(
        build_lineage(loads[TELEMETRY].rows, loads[MAINTENANCE].rows).withColumn(
            "loaded_at", utc_now()
        )
    )
    return table.read().drop("loaded_at")

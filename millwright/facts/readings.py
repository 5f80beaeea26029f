"""Telemetry cleaning: drop null keys, deduplicate readings, recompute OEE and add calendar columns."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import alias_all
from millwright.functions.kpis import oee_calculated
from millwright.functions.rules import is_high_performance
from millwright.functions.times import date_of
from millwright.operators.skew import KeyStats
from millwright.operators.staging import observe_metrics
from millwright.operators.versions import (
    RECEIPT_ORDER,
    current_readings,
    collect_reading_stats,
)
from millwright.schemas import TELEMETRY
from millwright.sources.folders import scratch_path
from millwright.sources.tables import read_feed

log = logging.getLogger(__name__)


def with_oee(readings: DataFrame) -> DataFrame:
    """Add OEE recomputed from its factors and the high-performance flag, leaving the reported OEE unchanged."""
    return readings.withColumns(
        {
            "oee_calculated": oee_calculated(),
            "is_high_performance": is_high_performance(),
        }
    )


def with_calendar_columns(readings: DataFrame) -> DataFrame:
    """Append ``date``, ``hour`` and ``day_of_week`` (1 is Sunday) as the last columns."""
    # Reuse an existing date column, since the readings may be partitioned by it.
    date_col = F.col("date") if "date" in readings.columns else date_of("timestamp")
    calendar_cols = {
        "date": date_col,
        "hour": F.hour("timestamp"),
        "day_of_week": F.dayofweek(date_col),
    }
    return readings.select(
        *readings.drop(*calendar_cols).columns, *alias_all(**calendar_cols)
    )


def clean(
    telemetry: DataFrame,
    order_by: Sequence[str] = RECEIPT_ORDER,
    census: KeyStats | None = None,
) -> DataFrame:
    """Drop rows with null keys, keep the latest version of each reading, and add the OEE and calendar columns."""
    return with_calendar_columns(
        with_oee(current_readings(telemetry, order_by=order_by, census=census))
    )


def clean_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned telemetry table and log the counts of removed duplicates and flagged readings."""
    path = f"{output_dir or scratch_path(spark, 'clean')}/clean_readings"
    telemetry = read_feed(spark, data_dir, TELEMETRY)
    key_stats = collect_reading_stats(telemetry)
    flagged_count = F.count_if("is_high_performance")
    cleaned_df, get_metrics = observe_metrics(
        clean(telemetry, census=key_stats), readings=F.count("*"), flagged=flagged_count
    )
    cleaned_df.write.parquet(path, mode="overwrite")
    metrics = get_metrics()
    log.info("%d duplicate readings removed", key_stats.keyed - metrics["readings"])
    log.info(
        "%d of %d readings show high performance",
        metrics["flagged"],
        metrics["readings"],
    )
    return spark.read.schema(cleaned_df.schema).parquet(path)

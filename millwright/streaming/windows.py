"""Machine health metrics over sliding event-time windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import safe_divide, sum_columns
from millwright.functions.times import date_of
from millwright.operators.versions import drop_null_keys
from millwright.schemas import (
    DATE,
    DOUBLE,
    LINE_KEY,
    LONG,
    READING_KEY,
    SENSORS,
    TELEMETRY,
    TEXT,
    TIME,
    schema,
)
from millwright.sources.batch_log import BatchLog
from millwright.sources.tables import stream_feed
from millwright.streaming.live import LiveTable

WINDOW_DURATION = "2 hours"
SLIDE_DURATION = "1 hour"
WINDOW_KEY = [*LINE_KEY, "window_start", "date"]
WINDOW_TOTALS_SCHEMA = schema(
    factory_id=TEXT,
    line_id=TEXT,
    window_start=TIME,
    date=DATE,
    row_count=LONG,
    vibration_count=LONG,
    vibration_sum=DOUBLE,
    temperature_count=LONG,
    temperature_sum=DOUBLE,
    max_vibration_mm_s=DOUBLE,
    max_temperature_c=DOUBLE,
    min_pressure_bar=DOUBLE,
    batch=LONG,
)
SUM_COLUMNS = (
    "row_count",
    "vibration_count",
    "vibration_sum",
    "temperature_count",
    "temperature_sum",
)


class LiveSensorWindows(LiveTable):
    """Partial aggregates per line and window, appended by each micro-batch and merged on read or compaction."""

    name = "live_sensor_windows"

    def prepare(self, telemetry: DataFrame) -> DataFrame:
        window = F.window("timestamp", WINDOW_DURATION, SLIDE_DURATION)
        readings = drop_null_keys(telemetry, READING_KEY).select(
            *LINE_KEY, *SENSORS, window.start.alias("window_start")
        )
        return readings.withColumn("date", date_of("window_start"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = batch_df.groupBy(WINDOW_KEY).agg(
            F.count("*").alias("row_count"),
            F.count("vibration_mm_s").alias("vibration_count"),
            F.sum("vibration_mm_s").alias("vibration_sum"),
            F.count("temperature_c").alias("temperature_count"),
            F.sum("temperature_c").alias("temperature_sum"),
            F.max("vibration_mm_s").alias("max_vibration_mm_s"),
            F.max("temperature_c").alias("max_temperature_c"),
            F.min("pressure_bar").alias("min_pressure_bar"),
        )
        BatchLog(self.table("windows", WINDOW_TOTALS_SCHEMA), _merge_totals).add(
            batch_totals, batch_id
        )

    def read(self) -> DataFrame:
        windows = _merge_totals(self.table("windows", WINDOW_TOTALS_SCHEMA).read())
        return windows.select(
            *LINE_KEY,
            "window_start",
            "row_count",
            safe_divide("vibration_sum", "vibration_count").alias("avg_vibration_mm_s"),
            "max_vibration_mm_s",
            safe_divide("temperature_sum", "temperature_count").alias(
                "avg_temperature_c"
            ),
            "max_temperature_c",
            "min_pressure_bar",
        )


def stream_sensor_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each line's sensor readings over sliding two-hour event-time windows, including all late data."""
    return LiveSensorWindows(spark, output_dir).catch_up(
        stream_feed(spark, data_dir, TELEMETRY)
    )


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(WINDOW_KEY).agg(
        *sum_columns(*SUM_COLUMNS),
        *(
            F.max(name).alias(name)
            for name in ("max_vibration_mm_s", "max_temperature_c", "batch")
        ),
        F.min("min_pressure_bar").alias("min_pressure_bar"),
    )

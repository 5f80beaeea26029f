"""Read stored feeds from a data folder with one Parquet table per feed, using explicit schemas."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, StructType

from millwright.functions.times import DAY
from millwright.operators.skew import (
    get_slice_width,
    with_balanced_slices,
    with_slice_width,
)
from millwright.operators.staging import stage, stage_bucketed
from millwright.operators.versions import current_readings, get_current_versions
from millwright.schemas import (
    LINE_KEY,
    LINE_DAY_KEY,
    MAINTENANCE,
    READING_KEY,
    ROSTER,
    TELEMETRY,
    Feed,
)

BATCH_BYTES = 256 * 1024**3

_shared_readings: ContextVar[dict[str, DataFrame] | None] = ContextVar(
    "shared_readings", default=None
)


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read all stored rows of a feed, without deduplication."""
    return spark.read.schema(feed.table_schema).parquet(
        f"{data_dir}/{feed.table}.parquet"
    )


def build_file_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    """Build a stream reader that processes a file backlog in size-limited micro-batches without skipping old files.

    By default, Spark ignores files more than a week older than the newest one, which could drop late uploads.
    """
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def stream_feed(
    spark: SparkSession, data_dir: str, feed: Feed, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a stored feed, picking up files as they are added to the table."""
    # A glob can match either a folder or a single file, whereas a plain path must be a folder.
    return (
        build_file_stream_reader(spark, batch_bytes)
        .schema(feed.table_schema)
        .parquet(f"{data_dir}/{{{feed.table}.parquet}}")
    )


def read_readings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the current version of each reading with its key, date and the given columns (all by default)."""
    telemetry = read_feed(spark, data_dir, TELEMETRY)
    cache = _shared_readings.get()
    if cache is None:
        return current_readings(telemetry, *columns)
    if data_dir not in cache:
        cache[data_dir] = _stage_by_line_day(current_readings(telemetry))
    return (
        cache[data_dir].select(*READING_KEY, *columns, "date")
        if columns
        else cache[data_dir]
    )


@contextmanager
def sharing_readings() -> Iterator[None]:
    """Share one lazily materialized copy of the current readings across all queries built in this context.

    Deduplicating readings is the only large shuffle in most reports, so this lets a set of reports run it once.
    """
    token = _shared_readings.set({})
    try:
        yield
    finally:
        _shared_readings.reset(token)


def read_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the current version of each maintenance event with its ID and the given columns (all by default)."""
    return get_current_versions(
        read_feed(spark, data_dir, MAINTENANCE), MAINTENANCE, *columns
    )


def read_event_sequences(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return ``read_events`` with line key and start time for ordered processing, sizing slices for the busiest line."""
    slice_width = get_slice_width(
        with_balanced_slices(
            read_feed(spark, data_dir, MAINTENANCE), LINE_KEY, "start_time"
        ),
        "start_time",
    )
    return with_slice_width(
        read_events(spark, data_dir, *LINE_KEY, "start_time", *columns),
        "start_time",
        slice_width,
    )


def read_roster(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the current roster record for each operator with their ID and the given columns (all by default)."""
    return get_current_versions(read_feed(spark, data_dir, ROSTER), ROSTER, *columns)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small or empty DataFrame from literals, so evaluating it does not require a Python worker."""
    records = F.array(*(F.struct(*map(F.lit, row)) for row in rows)).cast(
        ArrayType(schema)
    )
    return spark.range(0, 1, 1, 1).select(F.inline(records)).where(F.lit(bool(rows)))


def _stage_by_line_day(readings: DataFrame) -> DataFrame:
    """Stage readings bucketed by line and date, or unbucketed if a hot line would cause skew."""
    return (
        stage_bucketed(readings, LINE_DAY_KEY)
        if get_slice_width(readings, "timestamp") == DAY
        else stage(readings)
    )

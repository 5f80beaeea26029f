"""Date and time arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.functions.columns import ColumnOrName, to_column

# Precision of stored timestamps, used to convert an inclusive bound to an exclusive one.
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so it is constant across tasks and retries."""
    return timestamp_literal(datetime.now(UTC).replace(tzinfo=None))


def in_time_range(
    timestamp: ColumnOrName, start: date | None, end: date | None
) -> Column:
    """Build a [start, end) filter that supports Parquet predicate pushdown. None leaves that side unbounded."""
    predicate = to_column(timestamp).isNotNull()
    if start is not None:
        predicate &= to_column(timestamp) >= timestamp_literal(start)
    if end is not None:
        predicate &= to_column(timestamp) < timestamp_literal(end)
    return predicate


def date_of(timestamp: ColumnOrName) -> Column:
    return to_column(timestamp).cast("date")


def start_of_day(day: ColumnOrName) -> Column:
    return to_column(day).cast("timestamp_ntz")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(date_of(timestamp), "week")


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds, truncated toward zero."""
    return (to_column(end) - to_column(start)).cast("long")


def exact_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds as a decimal so that sums are exact."""
    return (to_column(end) - to_column(start)).cast("decimal(18,6)")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return exact_seconds_between(start, end).cast("double")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return seconds_between(start, end) / 60


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return seconds_between(start, end) / 3600


def time_bucket(timestamp: ColumnOrName, width: timedelta = DAY) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp. ``width`` must be in whole seconds."""
    if width == DAY:
        return F.unix_date(date_of(timestamp))
    return F.floor(
        whole_seconds_between(timestamp_literal(datetime.min), timestamp)
        / width.total_seconds()
    )

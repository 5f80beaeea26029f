"""Temporal joins: as-of lookups, interval overlaps and range joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import null_to_false, alias_all, present
from millwright.functions.times import HOUR, time_bucket
from millwright.operators.lookups import join_lookup
from millwright.operators.sequences import (
    Running,
    greatest_before,
    with_running_aggregates,
)
from millwright.operators.skew import get_slice_width


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    agg_spec: Running,
    inclusive: bool,
    name: str = "match",
) -> DataFrame:
    """Add to each ``left`` row an aggregate of the earlier (or later) ``right`` rows with the same key.

    ``agg_spec`` is evaluated on ``right``; ``greatest_before(struct(time, ...))`` gives a standard as-of
    join. ``inclusive`` also matches equal timestamps. The DataFrames are unioned into one timeline rather
    than joined pairwise, so the cost is linear however many rows a key has on either side.
    """
    # On equal timestamps, sort right rows inside the left row's window frame if inclusive, otherwise outside it.
    tie_breaker = F.lit(-1 if inclusive != agg_spec.ahead else 1)
    right_rows = right.where(present(*keys, right_time_col)).select(
        *keys,
        *alias_all(_time=F.col(right_time_col), _side=tie_breaker, _mark=agg_spec.value)
    )
    left_rows = left.withColumns({"_time": F.col(left_time_col), "_side": F.lit(0)})
    timeline = with_running_aggregates(
        left_rows.unionByName(right_rows, allowMissingColumns=True),
        keys,
        ["_time", "_side"],
        time_bucket(
            "_time",
            min(
                get_slice_width(left, left_time_col),
                get_slice_width(right, right_time_col),
            ),
        ),
        _found=agg_spec._replace(value=F.col("_mark")),
    )
    matched_value = F.when(present("_time"), F.col("_found"))
    return timeline.where(F.col("_side") == 0).select(
        *left.columns, matched_value.alias(name)
    )


def with_overlap(
    spans: DataFrame,
    other_spans: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    other_bounds: tuple[str, str],
) -> DataFrame:
    """Add an ``overlaps`` flag that is true if a span overlaps any of ``other_spans`` with the same key.

    Bounds are (start, end) column names. A span overlaps if, among the other spans that start before it ends,
    the latest end is after its start. This needs only a running maximum, not a pairwise join. Other spans
    that do not end after they start are ignored.
    """
    (start, end), (other_start, other_end) = bounds, other_bounds
    valid_spans = other_spans.where(F.col(other_start) < F.col(other_end))
    max_ends = valid_spans.groupBy(*keys, other_start).agg(
        F.max(other_end).alias("_reach")
    )
    matched = join_as_of(
        spans,
        max_ends,
        keys,
        end,
        other_start,
        greatest_before("_reach"),
        inclusive=False,
    )
    return matched.select(
        *spans.columns, null_to_false(F.col("match") > F.col(start)).alias("overlaps")
    )


def join_in_range(
    spans: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    time_col: str,
) -> DataFrame:
    """Join each span to the points with the same key whose timestamp is in [start, end).

    Spans are exploded into hourly buckets and joined on key and hour. This distributes a hot key across
    many tasks and produces few non-matching candidate pairs.
    """
    # Force a sort-merge join: size estimates ignore the explode and could wrongly trigger a broadcast.
    hourly_spans = _explode_by_hour(spans, start, end).hint("merge")
    joined = hourly_spans.join(
        points.withColumn("_hour", time_bucket(time_col, HOUR)), [*keys, "_hour"]
    )
    return joined.where(
        (F.col(time_col) >= F.col("_start")) & (F.col(time_col) < F.col("_end"))
    ).drop("_hour", "_start", "_end")


def filter_candidate_points(
    spans: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    time_col: str,
) -> DataFrame:
    """Return the points that ``join_in_range`` could match: those sharing a key and hourly bucket with a span.

    When spans are sparse, this filters out most points before any further processing.
    """
    span_hours = _explode_by_hour(spans, start, end).select(*keys, "_hour").distinct()
    return join_lookup(
        points.withColumn("_hour", time_bucket(time_col, HOUR)),
        span_hours,
        [*keys, "_hour"],
    ).drop("_hour")


def _explode_by_hour(spans: DataFrame, start: Column, end: Column) -> DataFrame:
    hours = F.sequence(time_bucket("_start", HOUR), time_bucket("_end", HOUR))
    valid_spans = spans.withColumns({"_start": start, "_end": end}).where(
        F.col("_start") < F.col("_end")
    )
    return valid_spans.withColumn("_hour", F.explode(hours))

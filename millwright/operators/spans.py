"""Sums and distinct counts of the points within time spans, for any number of overlapping spans.

The spans are profiled first to choose a strategy per key. If each point falls in only a few spans, they are joined
to the points by date, without reshuffling the points. Other keys use running totals, which avoid the range join.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import alias_all, present, sum_columns
from millwright.functions.times import DAY, date_of, time_bucket
from millwright.operators.lookups import join_lookup
from millwright.operators.sequences import (
    Running,
    greatest_before,
    sum_before,
    with_running_aggregates,
)
from millwright.operators.skew import get_slice_width
from millwright.operators.staging import stage, stage_with_metrics

# Within these limits each point falls in only a few spans, so a join is the cheapest strategy.
MAX_SPANS_PER_DAY = 48
MAX_SPAN_DURATION = timedelta(days=31)
SEGMENTS_PER_SLICE = 4096


def summarize_spans(
    spans: DataFrame, points: DataFrame, keys: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """Return the sums of the integer ``amounts`` and the count of ``distinct`` non-null labels for each ``span``.

    Spans have the keys, a ``span`` ID and ``start`` < ``end``. Each matches the points with its key whose ``time``
    is in [start, end); points also need ``date`` and ``label`` columns. A span with no points may be omitted.
    """

    def join_strategy(spans: DataFrame, points: DataFrame) -> DataFrame:
        distinct_count = F.count_distinct("label").alias("distinct")
        return (
            _join_spans_to_points(spans, points, keys)
            .groupBy("span")
            .agg(*sum_columns(*amounts), distinct_count)
        )

    def prefix_sum_strategy(spans: DataFrame, points: DataFrame) -> DataFrame:
        return _summarize_without_pairs(spans, points, keys, amounts)

    return _apply_strategy_per_key(
        stage(spans), points, keys, join_strategy, prefix_sum_strategy
    )


def with_window_totals(
    windows: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    start: str,
    width: timedelta,
    time: str,
    **values: Column,
) -> DataFrame:
    """Add to each distinct window row the sums of ``values`` over its key's points in [start, start + width).

    ``points`` must have a ``date`` column. Values may be fractional. Sums are null for windows with no points.
    """
    spans = stage(
        windows.withColumns({"start": F.col(start), "end": F.col(start) + width})
    )
    point_values = points.select(
        *keys, "date", F.col(time).alias("time"), *alias_all(**values)
    )

    def join_strategy(spans: DataFrame, points: DataFrame) -> DataFrame:
        return (
            _join_spans_to_points(spans, points, keys)
            .unionByName(spans, allowMissingColumns=True)
            .select(*windows.columns, *values)
        )

    def prefix_sum_strategy(spans: DataFrame, points: DataFrame) -> DataFrame:
        return _compute_partial_sums(spans, points, keys, width, list(values)).select(
            *windows.columns, *values
        )

    return (
        _apply_strategy_per_key(
            spans, point_values, keys, join_strategy, prefix_sum_strategy
        )
        .groupBy(windows.columns)
        .agg(*sum_columns(*values))
    )


def _apply_strategy_per_key(
    spans: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    join_strategy: Callable,
    prefix_sum_strategy: Callable,
) -> DataFrame:
    """Apply ``prefix_sum_strategy`` to keys with dense or very long spans, and ``join_strategy`` to the rest.

    If any key has too many points in a day for one task, the points are not partitioned by key and date,
    so all keys use ``prefix_sum_strategy``.
    """
    if get_slice_width(points, "time") < DAY:
        return prefix_sum_strategy(spans, points)
    daily_stats = spans.groupBy(*keys, date_of("start")).agg(
        F.count("*").alias("spans"),
        F.max(F.col("end") - F.col("start")).alias("longest"),
    )
    over_limit = daily_stats.where(
        (F.col("spans") > MAX_SPANS_PER_DAY) | (F.col("longest") > MAX_SPAN_DURATION)
    )
    hot_keys = stage_with_metrics(
        over_limit.select(*keys, F.lit(True).alias("_crowded")).distinct(),
        keys=F.count("*"),
    )
    if not hot_keys.metrics["keys"]:
        return join_strategy(spans, points)
    flagged_spans = join_lookup(spans, hot_keys, keys, "left")
    hot_points = stage(join_lookup(points, hot_keys, keys))
    join_result = join_strategy(
        flagged_spans.where(~present("_crowded")).drop("_crowded"), points
    )
    return join_result.unionByName(
        prefix_sum_strategy(
            flagged_spans.where("_crowded").drop("_crowded"),
            hot_points.drop("_crowded"),
        )
    )


def _join_spans_to_points(
    spans: DataFrame, points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join spans to their points on date and key, reusing the partitioning and sort order of current readings."""
    daily_spans = spans.withColumn(
        "date", F.explode(F.sequence(date_of("start"), date_of("end")))
    )
    # Force a sort-merge join: size estimates ignore the explode and could wrongly trigger a broadcast.
    joined = points.join(daily_spans.hint("merge"), ["date", *keys])
    return joined.where(
        (F.col("time") >= F.col("start")) & (F.col("time") < F.col("end"))
    )


def _compute_partial_sums(
    spans: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    width: timedelta,
    amounts: Sequence[str],
) -> DataFrame:
    """Return two rows of partial sums for each span of the given width.

    Time is bucketed into periods of that width, so every span is the tail of one period plus the head of the next.
    Running sums compute both without the rounding error of subtracting one large total from another.
    """
    boundary = F.explode(
        F.create_map(F.lit("tail"), "start", F.lit("head"), "end")
    ).alias("_half", "time")
    timeline = spans.select("*", boundary).unionByName(points, allowMissingColumns=True)
    sum_specs = {
        f"_{half}_{name}": Running(
            F.col(name), F.sum, _add_ignoring_nulls, ahead=half == "tail"
        )
        for half in ("head", "tail")
        for name in amounts
    }
    running_sums = with_running_aggregates(
        timeline.withColumns(
            {"_period": time_bucket("time", width), "_is_point": ~present("_half")}
        ),
        [*keys, "_period"],
        ["time", "_is_point"],
        time_bucket("time", get_slice_width(points, "time")),
        **sum_specs,
    )
    is_tail = F.col("_half") == "tail"
    partial_sums = {
        name: F.when(is_tail, F.col(f"_tail_{name}")).otherwise(F.col(f"_head_{name}"))
        for name in amounts
    }
    return running_sums.where(present("_half")).withColumns(partial_sums)


def _add_ignoring_nulls(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def _summarize_without_pairs(
    spans: DataFrame, points: DataFrame, keys: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """Summarize spans using differences of running totals, splitting time into numbered segments at span boundaries."""
    is_boundary = present("edge")
    is_end = F.col("edge") == "end"
    boundaries = spans.unpivot([*keys, "span"], ["start", "end"], "edge", "time")
    timeline = with_running_aggregates(
        points.unionByName(boundaries, allowMissingColumns=True).withColumn(
            "is_point", ~is_boundary
        ),
        keys,
        ["time", "is_point", "span"],
        edges_before=sum_before(is_boundary.cast("long")),
        **{f"{name}_before": sum_before(name) for name in amounts},
    )
    segment_id = F.col("edges_before") + is_boundary.cast("long")
    boundary_totals = (
        F.when(is_boundary, F.col(f"{name}_before")).alias(name) for name in amounts
    )
    deduplicated = stage(
        timeline.select(
            *keys,
            "span",
            "edge",
            "label",
            segment_id.alias("segment"),
            *boundary_totals,
        ).distinct()
    )

    ranges = (
        deduplicated.where(is_boundary)
        .groupBy(*keys, "span")
        .agg(
            F.min("segment").alias("first"),
            F.max("segment").alias("end"),
            *(
                F.sum(F.when(is_end, F.col(name)).otherwise(-F.col(name))).alias(name)
                for name in amounts
            ),
        )
    )
    occurrences = deduplicated.where(present("label")).select(*keys, "label", "segment")
    return ranges.join(
        _count_distinct_labels(ranges, occurrences, keys), "span"
    ).select("span", *amounts, "distinct")


def _count_distinct_labels(
    ranges: DataFrame, occurrences: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the distinct labels in each segment range [first, end).

    A label is counted once, at the occurrence whose predecessor is before ``first``. As in a segment tree,
    each range is decomposed into aligned blocks of 2^level segments, at most two per level. Sorting a block's
    occurrences by previous segment lets one running count answer every range query that uses the block.
    """
    (max_range_length,) = ranges.agg(F.max(F.col("end") - F.col("first"))).first()
    level = F.explode(F.lit(list(range((max_range_length or 1).bit_length()))))

    def get_slice_id(segment_col: str) -> Column:
        return F.floor(F.col(segment_col) / SEGMENTS_PER_SLICE)

    block_id = F.expr("segment >> level")
    block_entries = (
        with_running_aggregates(
            occurrences,
            [*keys, "label"],
            ["segment"],
            get_slice_id("segment"),
            previous=greatest_before("segment"),
        )
        .withColumns({"previous": F.coalesce("previous", F.lit(-1)), "level": level})
        .where(F.expr("previous >> level") < block_id)
        .groupBy(
            *keys, "level", block_id.alias("block"), F.col("previous").alias("bound")
        )
        .count()
    )
    low = F.expr("((first - 1) >> level) + 1")
    high = F.expr("`end` >> level")
    boundary_blocks = F.array_compact(
        F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1))
    )
    block_queries = (
        ranges.withColumn("level", level)
        .where(low < high)
        .select(
            *keys,
            "level",
            F.explode(boundary_blocks).alias("block"),
            F.col("first").alias("bound"),
            "span",
        )
    )
    running_counts = with_running_aggregates(
        block_queries.unionByName(block_entries, allowMissingColumns=True).withColumn(
            "is_entry", present("count")
        ),
        [*keys, "level", "block"],
        ["bound", "is_entry"],
        get_slice_id("bound"),
        distinct=sum_before("count"),
    )
    return (
        running_counts.where(~F.col("is_entry"))
        .groupBy("span")
        .agg(*sum_columns("distinct"))
    )

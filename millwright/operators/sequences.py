"""Ordered window operations that avoid sorting all rows of a key in one task.

Each key's rows are partitioned into slices: calendar days, or shorter intervals if ``skew`` detects a hot key.
Window functions run within each slice, and only one or two rows per slice are shuffled to combine the
slices. Results match those of a window over the whole key.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millwright.functions.columns import (
    ColumnOrName,
    to_column,
    alias_all,
    null_to_zero,
    present,
)
from millwright.functions.times import DAY, time_bucket
from millwright.operators.skew import get_slice_width, with_slice_width


class Running(NamedTuple):
    """Specification of a running aggregate over the rows strictly before or strictly after the current row."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]
    ahead: bool


def sum_before(value: ColumnOrName) -> Running:
    return Running(to_column(value), F.sum, _add_nulls_as_zero, ahead=False)


def sum_after(value: ColumnOrName) -> Running:
    return Running(to_column(value), F.sum, _add_nulls_as_zero, ahead=True)


def greatest_before(value: ColumnOrName) -> Running:
    return Running(to_column(value), F.max, F.greatest, ahead=False)


def least_after(value: ColumnOrName) -> Running:
    return Running(to_column(value), F.min, F.least, ahead=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column | None = None,
    **columns: Running,
) -> DataFrame:
    """Add running aggregates over the rows of each non-null key, sorted by ``order``.

    ``slice_by`` must be an integer that is non-decreasing in ``order``; it defaults to the time slice of the
    first order column. Each slice is reduced to one partial aggregate, which is carried into the other slices.
    """
    slice_id = (
        time_bucket(order[0], get_slice_width(rows, order[0]))
        if slice_by is None
        else slice_by
    )
    # A non-nullable slice ID stops the join from adding a null filter to one branch, so both reuse the same input.
    sliced = rows.withColumn("_slice", null_to_zero(slice_id))
    slice_keys = [*keys, "_slice"]

    slice_aggs, carry_aggs, window_aggs = {}, {}, {}
    for name, spec in columns.items():
        slice_aggs[name] = spec.aggregate(spec.value)
        carry_aggs[f"_carry_{name}"] = spec.aggregate(name).over(
            _exclusive_window(keys, ["_slice"], spec.ahead)
        )
        window_aggs[name] = slice_aggs[name].over(
            _exclusive_window(slice_keys, order, spec.ahead)
        )

    carry_df = (
        sliced.groupBy(slice_keys)
        .agg(*alias_all(**slice_aggs))
        .select(*slice_keys, *alias_all(**carry_aggs))
    )
    merged_cols = (
        spec.merge(F.col(name), F.col(f"_carry_{name}")).alias(name)
        for name, spec in columns.items()
    )
    return (
        sliced.withColumns(window_aggs)
        .join(carry_df, slice_keys, "left")
        .select(*rows.columns, *merged_cols)
    )


def with_previous(
    rows: DataFrame, keys: Sequence[str], time_col: str, *columns: str
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's timestamp and ``columns`` (null for a key's first row).

    Timestamps must be unique within a key, and ``rows`` must have a ``date`` column.
    """
    row_struct = F.struct(time_col, *columns)
    window = slice_window(rows, keys, time_col)
    lagged = rows.withColumns(
        {
            "previous": F.lag(row_struct).over(window),
            "_next": F.lead(time_col).over(window),
        }
    )
    boundary_rows = lagged.where(~present("previous", "_next"))
    linked = boundary_rows.withColumn(
        "_across", F.lag(row_struct).over(Window.partitionBy(*keys).orderBy(time_col))
    )
    first_rows = linked.where(~present("previous")).select(
        *rows.columns, F.col("_across").alias("previous")
    )
    return (
        lagged.where(present("previous"))
        .select(*rows.columns, "previous")
        .union(first_rows)
    )


def aggregate_run_segments(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    same: Sequence[str] = (),
    longest_step: timedelta | None = None,
    split_by: Sequence[str] = (),
    shortest: int = 1,
    **aggregates: Column,
) -> DataFrame:
    """Find runs of consecutive rows (gaps and islands) and aggregate each run into one segment per slice.

    A run continues while the ``same`` columns are unchanged (null-safe equality) and the gap between rows is
    at most ``longest_step``. Timestamps must be unique within a key, and ``rows`` must have a ``date`` column.

    Each segment has the keys, ``same``, ``run_start``, ``piece_end``, ``length`` and the ``aggregates``. A run's
    first segment also has ``before_run``: the timestamp and ``same`` columns of the preceding row. Group by
    the keys and ``run_start`` to get complete runs. ``split_by`` columns subdivide the segments. Runs with
    fewer than ``shortest`` rows are filtered out early, unless they touch a slice boundary.
    """

    def is_run_break(earlier: Column, later: Column) -> Column:
        is_break = (
            F.lit(False)
            if longest_step is None
            else later[time_col] > earlier[time_col] + longest_step
        )
        for name in same:
            is_break |= ~earlier[name].eqNullSafe(later[name])
        return present(earlier, later) & is_break

    def build_state(timestamp_col: str) -> Column:
        return F.struct(F.col(timestamp_col).alias(time_col), *same)

    sliced = rows.withColumn("_slice", _slice_id(rows, time_col))
    window = Window.partitionBy("_slice", *keys).orderBy(time_col)
    state = build_state(time_col)
    prev_state = F.col("_before")
    next_state = F.col("_after")
    with_neighbours = sliced.withColumns(
        {"_before": F.lag(state).over(window), "_after": F.lead(state).over(window)}
    )
    if shortest > 1:
        with_neighbours = with_neighbours.where(
            ~(is_run_break(prev_state, state) & is_run_break(state, next_state))
        )
    segment_keys = ["_slice", *keys, "_piece"]
    segments = (
        with_neighbours.withColumn(
            "_piece",
            F.count_if(is_run_break(prev_state, state)).over(
                _cumulative_window(window)
            ),
        )
        .groupBy(*segment_keys, *same, *split_by)
        .agg(
            F.min(time_col).alias("_start"),
            F.max(time_col).alias("piece_end"),
            F.max(next_state.isNull()).alias("_ends_slice"),
            F.max(F.when(is_run_break(prev_state, state), prev_state)).alias("_before"),
            *alias_all(length=F.count("*"), _length=F.count("*"), **aggregates),
        )
    )
    if split_by:
        segment_aggs = {
            "_start": F.min,
            "piece_end": F.max,
            "_ends_slice": F.max,
            "_length": F.sum,
        }
        segments = segments.withColumns(
            {
                name: agg(name).over(Window.partitionBy(segment_keys))
                for name, agg in segment_aggs.items()
            }
        )

    starts_slice = F.col("_piece") == 0
    prev_segment_state = F.col("_slice_before")
    is_boundary = starts_slice | F.col("_ends_slice")
    cross_slice_window = Window.partitionBy(*keys, "_inner_slice").orderBy("_start")
    starts_run = (
        ~starts_slice
        | prev_segment_state.isNull()
        | is_run_break(prev_segment_state, build_state("_start"))
    )
    linked = (
        segments.where(is_boundary | (F.col("_length") >= shortest))
        .withColumn("_inner_slice", _interior_slice_id(F.col("_slice"), is_boundary))
        .withColumn(
            "_slice_before", F.lag(build_state("piece_end")).over(cross_slice_window)
        )
        .withColumn(
            "run_start",
            F.max(F.when(starts_run, F.col("_start"))).over(
                _cumulative_window(cross_slice_window)
            ),
        )
        .withColumn(
            "before_run",
            F.when(~starts_slice, prev_state).when(starts_run, prev_segment_state),
        )
        .select(
            *keys,
            *same,
            *split_by,
            "run_start",
            "piece_end",
            "length",
            "before_run",
            *aggregates,
        )
    )
    return with_slice_width(linked, "run_start", get_slice_width(rows, time_col))


def slice_window(rows: DataFrame, keys: Sequence[str], time_col: str) -> WindowSpec:
    """Return a window partitioned by slice and key, ordered by time. ``rows`` must have a ``date`` column."""
    return Window.partitionBy(_slice_id(rows, time_col), *keys).orderBy(time_col)


def _slice_id(rows: DataFrame, time_col: str) -> Column:
    """Return the slice ID. Daily slices use ``date``, as current readings are already partitioned and sorted by it."""
    width = get_slice_width(rows, time_col)
    return F.col("date") if width == DAY else time_bucket(time_col, width)


def _add_nulls_as_zero(left: Column, right: Column) -> Column:
    return null_to_zero(left) + null_to_zero(right)


def _exclusive_window(
    partition_cols: Sequence[str], order: Sequence[str], look_ahead: bool
) -> WindowSpec:
    """Return a window over all preceding rows. ``look_ahead`` reverses the sort, which keeps the cost linear."""
    direction = F.desc if look_ahead else F.asc
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _interior_slice_id(slice_id: Column, is_boundary: Column) -> Column:
    """Return the slice ID for interior rows and null for boundary rows, so those share one window partition."""
    return F.when(~is_boundary, slice_id)

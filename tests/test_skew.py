"""Tests that hot keys are split into narrower time slices without changing query results."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from millwright.catalog import QUERIES
from millwright.functions.times import DAY, HOUR, MINUTE, timestamp_literal, time_bucket
from millwright.maintenance.downtime import sweep_daily_intervals
from millwright.operators import spans
from millwright.operators.sequences import slice_window
from millwright.operators.skew import (
    SMALL_TASK_ROWS_CONF,
    TASK_ROWS_CONF,
    get_slice_width,
    with_balanced_slices,
)
from millwright.operators.versions import keep_latest, repartition_versions
from millwright.schemas import LINE_KEY
from millwright.sources.tables import (
    read_event_sequences,
    read_events,
    read_readings,
    sharing_readings,
)
from tests.support import (
    MONDAY,
    assert_matches_sql_spec,
    make_timestamp,
    make_maintenance_event,
    make_reading,
    to_sorted_rows,
    create_session,
    write_data,
)

ORDER_DEPENDENT_QUERIES = (
    "changeover_recovery",
    "delivery_lateness",
    "high_performance_runs",
    "machine_state_episodes",
    "maintenance_before_after",
    "maintenance_output_loss",
    "oee_sync_audit",
    "operator_assignment_audit",
    "sensor_gap_fill",
    "shift_maintenance_attribution",
    "stream_vibration_alerts",
    "stuck_sensor_runs",
    "telemetry_gaps",
    "time_since_maintenance",
)


def create_skewed_df(spark, span):
    """Create 3,000 rows, a third of which share one hot key and are spread over the given time span."""
    row_id, is_hot = F.col("id"), F.col("id") < 1000
    timestamp = timestamp_literal(MONDAY) + F.when(
        is_hot, row_id * (span / 1000)
    ).otherwise(row_id * HOUR)
    return spark.range(3000).select(
        F.when(is_hot, 0).otherwise(row_id).alias("key"), timestamp.alias("time")
    )


@pytest.mark.parametrize(
    ("span", "expected"),
    [(100 * DAY, DAY), (DAY, HOUR), (HOUR, MINUTE), (0 * HOUR, DAY)],
    ids=["months", "one_day", "one_hour", "copies"],
)
def test_slice_width_adapts_to_hottest_key(spark, span, expected):
    assert (
        get_slice_width(
            with_balanced_slices(create_skewed_df(spark, span), ["key"], "time"), "time"
        )
        == expected
    )


def test_skew_below_small_task_threshold_is_ignored(spark):
    skewed_df = create_skewed_df(
        create_session(spark, {SMALL_TASK_ROWS_CONF: "2000"}), HOUR
    )
    assert (
        get_slice_width(with_balanced_slices(skewed_df, ["key"], "time"), "time") == DAY
    )


@pytest.mark.parametrize("count", [3000, 9000])
@pytest.mark.parametrize("hot_share", [0, 1 / 3])
def test_partition_size_stays_bounded_as_version_count_grows(spark, count, hot_share):
    key = F.when(F.col("id") < count * hot_share, 0).otherwise(F.floor(F.col("id") / 2))
    versions_df = (
        create_session(spark, {TASK_ROWS_CONF: "300"})
        .range(count, numPartitions=1)
        .withColumn("key", key)
    )
    repartitioned_df = repartition_versions(versions_df, ["key"])
    partition_sizes = [
        size
        for _, size in repartitioned_df.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == count
    assert max(partition_sizes) < 400
    assert to_sorted_rows(
        keep_latest(repartitioned_df, ["key"]), "key", "id"
    ) == to_sorted_rows(versions_df.groupBy("key").max("id"))


def test_window_partitions_stay_small_for_materialized_skewed_readings(
    spark, flooded_data
):
    with sharing_readings():
        readings_df = read_readings(spark, flooded_data, "oee")
    row_numbers_df = readings_df.select(
        F.row_number()
        .over(slice_window(readings_df, LINE_KEY, "timestamp"))
        .alias("place")
    )
    assert row_numbers_df.agg(F.max("place") / F.count("*")).first()[0] < 0.02


@pytest.mark.parametrize("name", ORDER_DEPENDENT_QUERIES)
def test_slicing_does_not_change_query_results(spark, flooded_data, name):
    assert_matches_sql_spec(QUERIES[name](spark, flooded_data), flooded_data, name)


def test_interval_sweep_splits_skewed_factory_day_into_small_slices(spark, tmp_path):
    starts = [("hot", make_timestamp(minutes=1.3 * n)) for n in range(1000)] + [
        (f"F{n}", make_timestamp(n % 600)) for n in range(2000)
    ]
    events = [
        make_maintenance_event(
            str(start),
            factory_id=start[0],
            start_time=start[1],
            end_time=start[1] + HOUR,
        )
        for start in starts
    ]
    data_dir = write_data(tmp_path, maintenance=events)
    sweep_df = sweep_daily_intervals(
        read_events(spark, data_dir), ["factory_id"], running=F.lit(True)
    ).where("factory_id = 'hot'")
    slice_sizes = [
        size
        for _, size in sweep_df.groupBy(
            time_bucket("instant", get_slice_width(sweep_df, "instant"))
        )
        .count()
        .collect()
    ]
    assert max(slice_sizes) < sum(slice_sizes) / 10
    assert_matches_sql_spec(
        QUERIES["peak_concurrent_maintenance"](spark, data_dir),
        data_dir,
        "peak_concurrent_maintenance",
    )


def test_breakdowns_skewed_to_one_line_and_day_use_hourly_slices(spark, tmp_path):
    def make_breakdown(line, start):
        fields = {
            "reason": "Unplanned",
            "maintenance_type": "Repair",
            "technician_id": "T",
            "line_id": line,
        }
        return make_maintenance_event(
            f"{line} {start}",
            start_time=start,
            end_time=start + HOUR,
            next_due_date=start.date(),
            **fields,
        )

    events = [make_breakdown("hot", make_timestamp(minutes=4 * n)) for n in range(300)]
    events += [make_breakdown(f"L{n % 40}", make_timestamp(n)) for n in range(600)]
    data_dir = write_data(tmp_path, maintenance=events)
    assert get_slice_width(read_event_sequences(spark, data_dir), "start_time") == HOUR
    for name in ("line_reliability", "due_date_compliance", "technician_fix_rate"):
        assert_matches_sql_spec(QUERIES[name](spark, data_dir), data_dir, name)


def test_range_join_fallback_applies_only_to_line_with_long_event(spark, tmp_path):
    lines = [f"L{number}" for number in range(30)]
    readings = [
        make_reading(make_timestamp(8, day), line_id=line, planned_qty=5)
        for line in lines
        for day in range(20)
    ]
    events = [
        make_maintenance_event(
            line, line_id=line, end_time=make_timestamp(9, 33 * (line == "L1"))
        )
        for line in lines
    ]
    data_dir = write_data(tmp_path, readings, events)
    with patch.object(
        spans, "_summarize_without_pairs", wraps=spans._summarize_without_pairs
    ) as fallback_spy:
        assert_matches_sql_spec(
            QUERIES["maintenance_output_loss"](spark, data_dir),
            data_dir,
            "maintenance_output_loss",
        )
    assert [
        set(to_sorted_rows(df, "line_id")) for df in fallback_spy.call_args.args[:2]
    ] == 2 * [{("L1",)}]

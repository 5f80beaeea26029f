"""Tests for the physical plan properties required to run at scale."""

import re
from contextlib import redirect_stdout
from datetime import date
from io import StringIO

import pytest

from millwright.catalog import QUERIES
from millwright.facts.shifts import build_shift_facts, facts_from_feeds
from millwright.functions.times import in_time_range
from millwright.operators.lookups import BROADCAST_BYTES_CONF
from millwright.operators.skew import TASK_ROWS_CONF
from millwright.operators.versions import current_readings
from millwright.schemas import MAINTENANCE, TELEMETRY
from millwright.sources.tables import (
    read_feed,
    read_readings,
    read_roster,
    sharing_readings,
)
from tests.support import assert_matches_sql_spec, plans_run, create_session


@pytest.fixture
def planner(spark):
    """Return a session with auto-broadcast disabled to mimic large tables and AQE disabled to keep plans static."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "5000",
        "spark.sql.debug.maxToStringFields": "500",
    }
    return create_session(spark, settings)


def get_query_plan(df):
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


def test_fact_build_shuffles_each_feed_once(planner, plant_data):
    plan = get_query_plan(
        facts_from_feeds(
            *(read_feed(planner, plant_data, feed) for feed in (TELEMETRY, MAINTENANCE))
        )
    )
    assert (plan.count("FileScan"), count_shuffles(plan)) == (2, 2)


@pytest.mark.parametrize(
    ("name", "source", "scans"),
    [
        ("shift_facts", r"Location: .*telemetry\.parquet", 2),
        ("clean_readings", r"Location: .*telemetry\.parquet", 2),
        ("maintenance_csv_summary", r"\) Scan csv", 1),
    ],
)
def test_job_has_no_redundant_input_scans(planner, plant_data, name, source, scans):
    with plans_run(planner) as plans:
        QUERIES[name](planner, plant_data).collect()
    assert len(re.findall(source, "".join(plans))) == scans


def test_previous_row_lookup_shuffles_only_slice_boundary_rows(planner, plant_data):
    plan = get_query_plan(QUERIES["oee_sync_audit"](planner, plant_data))
    assert plan.count("FileScan") == 1
    assert re.search(
        r"Exchange hashpartitioning\(factory_id.*\n.*\n.*Filter .*isnull\(previous.*isnull\(_next",
        plan,
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("hourly_production_board", 1),
        ("missing_value_bias", 1),
        ("rolling_line_oee", 2),
        ("stuck_sensor_runs", 3),
    ],
)
def test_reports_reuse_readings_partitioning(planner, plant_data, name, expected):
    plan = get_query_plan(QUERIES[name](planner, plant_data))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, expected)


@pytest.mark.parametrize(
    "name", ["maintenance_before_after", "maintenance_output_loss"]
)
def test_event_join_does_not_reshuffle_readings(planner, plant_data, name):
    join_subplan = get_query_plan(QUERIES[name](planner, plant_data)).split(
        "SortMergeJoin [date"
    )[1]
    assert count_shuffles(join_subplan.split("telemetry.parquet")[0]) == 1


def test_reports_on_shared_readings_skip_initial_shuffle(planner, plant_data):
    expected = {
        "hourly_production_board": 0,
        "missing_value_bias": 0,
        "rolling_line_oee": 1,
        "stuck_sensor_runs": 2,
    }
    with sharing_readings():
        reports = {name: QUERIES[name](planner, plant_data) for name in expected}
    assert {
        name: count_shuffles(get_query_plan(report_df))
        for name, report_df in reports.items()
    } == expected
    assert (
        len({frozenset(report_df.inputFiles()) for report_df in reports.values()}) == 1
    )
    assert planner.catalog.listTables() == []
    for name, report_df in reports.items():
        assert_matches_sql_spec(report_df, plant_data, name)


def test_deduplication_uses_partial_aggregation_before_shuffle(planner, messy_data):
    plan = get_query_plan(read_readings(planner, messy_data, "oee"))
    assert "Window" not in plan
    assert plan.index("Exchange") < plan.index("partial_max")


@pytest.mark.parametrize(
    ("name", "data"),
    [
        ("stream_clean_readings", "messy_data"),
        ("stream_clean_readings", "flooded_data"),
        ("stream_line_status", "messy_data"),
        ("merge_csv_into_readings", "messy_data"),
        ("clean_readings", "flooded_data"),
    ],
)
def test_deduplication_does_not_sort_entire_input_splits(spark, request, name, data):
    session = create_session(spark, {TASK_ROWS_CONF: "100"})
    data = request.getfixturevalue(data)
    with plans_run(session) as plans:
        assert_matches_sql_spec(QUERIES[name](session, data), data, name)
    aggregate_inputs = [
        tree.split("SortAggregate")[-1]
        for plan in plans
        if "SortAggregate" in (tree := plan.split("\n\n")[0])
    ]
    assert aggregate_inputs
    assert all("Exchange" in subplan.split("Scan")[0] for subplan in aggregate_inputs)


def test_scan_uses_column_pruning_and_predicate_pushdown(planner, plant_data):
    week_df = read_feed(planner, plant_data, TELEMETRY).where(
        in_time_range("timestamp", date(2026, 3, 2), date(2026, 3, 9))
    )
    pushed_filters, read_schema = (
        get_query_plan(current_readings(week_df, "produced_qty"))
        .split("PushedFilters")[1]
        .split("ReadSchema")
    )
    assert "GreaterThanOrEqual(timestamp" in pushed_filters
    assert "IsNotNull(line_id)" in pushed_filters
    assert "produced_qty" in read_schema
    assert "scrap_qty" not in read_schema


def test_unused_roster_join_is_eliminated(planner, plant_data):
    readings_df = read_readings(planner, plant_data).join(
        read_roster(planner, plant_data, "team"), "operator_id", "left"
    )
    assert "operator_roster" not in get_query_plan(
        build_shift_facts(readings_df, read_feed(planner, plant_data, MAINTENANCE))
    )


def test_lookup_is_broadcast_only_below_size_threshold(planner, plant_data):
    assert "SortMergeJoin" not in get_query_plan(
        QUERIES["readings_with_operator"](planner, plant_data)
    )
    planner.conf.set(BROADCAST_BYTES_CONF, "1000")
    assert "SortMergeJoin" in get_query_plan(
        QUERIES["readings_with_operator"](planner, plant_data)
    )


def test_as_of_join_scans_inputs_once_without_cross_join(planner, plant_data):
    plan = get_query_plan(QUERIES["time_since_maintenance"](planner, plant_data))
    assert plan.count("FileScan") == 2
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan)

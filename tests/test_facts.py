"""Tests for the business rules of the shift fact table and its rollup."""

from datetime import date

import pytest

from millwright.facts.rollups import roll_up
from millwright.facts.shifts import MAINTENANCE_MEASURES, build_shift_facts
from millwright.maintenance.summary import compute_kpis, summarize_maintenance
from millwright.operators.versions import current_readings
from millwright.schemas import LINE_KEY, MAINTENANCE, SHIFT_FACTS_SCHEMA, TELEMETRY
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_maintenance_event,
    frame,
    make_reading,
    to_sorted_rows,
)


def facts(spark, readings, events=(), **options):
    current_df = current_readings(frame(spark, readings, TELEMETRY))
    return build_shift_facts(current_df, frame(spark, events, MAINTENANCE), **options)


def test_facts_match_published_schema(spark):
    assert facts(spark, []).dtypes == [
        (field.name, field.dataType.simpleString()) for field in SHIFT_FACTS_SCHEMA
    ]


def test_splits_shifts_at_midnight_and_keeps_null_shift_group(spark):
    shifts = [(22, "Night"), (23, "Night"), (24, "Night"), (25, None), (26, "night")]
    rows = [
        make_reading(make_timestamp(hour), shift=shift, produced_qty=10)
        for hour, shift in shifts
    ]
    monday = date(2026, 3, 2)
    tuesday = date(2026, 3, 3)
    assert_same_rows(
        facts(spark, rows).select("date", "shift", "total_produced"),
        [
            (monday, "Night", 20),
            (tuesday, "Night", 10),
            (tuesday, None, 10),
            (tuesday, "night", 10),
        ],
    )


def test_scrap_rate_and_efficiency(spark):
    cases = {
        "usual": (200, 10),
        "zero": (0, 3),
        "negative": (-5, 1),
        "unknown": (None, 1),
        "no scrap": (50, None),
    }
    rows = [
        make_reading(line_id=name, produced_qty=produced, scrap_qty=scrap, oee=0.8)
        for name, (produced, scrap) in cases.items()
    ]
    expected_without_output = [
        (name, 0.0, 0.8) for name in ("zero", "negative", "unknown")
    ]
    assert_same_rows(
        facts(spark, rows).select("line_id", "scrap_rate", "efficiency_score"),
        [("usual", 0.05, 0.76), ("no scrap", None, None), *expected_without_output],
    )


def test_sums_do_not_overflow_int32(spark):
    rows = [
        make_reading(make_timestamp(hour), produced_qty=2**31 - 1) for hour in range(2)
    ]
    assert to_sorted_rows(facts(spark, rows), "total_produced", "total_defects") == [
        (2**32 - 2, None)
    ]


@pytest.mark.parametrize(
    ("null_as_zero", "partly", "wholly"), [(True, 0.4, 0.0), (False, 0.8, None)]
)
def test_null_handling_in_averages(spark, null_as_zero, partly, wholly):
    rows = [
        make_reading(oee=0.8),
        make_reading(make_timestamp(1)),
        make_reading(line_id="L2"),
    ]
    assert_same_rows(
        facts(spark, rows, null_as_zero=null_as_zero).select(
            "line_id", "avg_oee", "min_oee", "avg_pressure_bar"
        ),
        [("L1", partly, 0.8, wholly), ("L2", wholly, None, wholly)],
    )


def test_maintenance_repeats_per_shift_without_double_counting_in_rollup(spark):
    rows = [
        make_reading(make_timestamp(7), shift="Early"),
        make_reading(make_timestamp(15), shift="Late"),
        make_reading(make_timestamp(31), shift="Early"),
    ]
    events = [
        make_maintenance_event(
            "over midnight",
            start_time=make_timestamp(23),
            end_time=make_timestamp(26),
            downtime_min=180,
            cost_eur=100.5,
        ),
        make_maintenance_event("no amounts"),
        make_maintenance_event(None, cost_eur=7.0),
        make_maintenance_event("no start", start_time=None, cost_eur=7.0),
        make_maintenance_event(
            "silent day", start_time=make_timestamp(days=3), cost_eur=7.0
        ),
        make_maintenance_event("elsewhere", factory_id="F2", cost_eur=7.0),
    ]
    facts_df = facts(spark, rows, events)
    assert_same_rows(
        facts_df.select(*MAINTENANCE_MEASURES),
        [(180, 2, 100.5), (180, 2, 100.5), (0, 0, 0.0)],
    )
    assert_same_rows(
        roll_up(facts_df, {"line": LINE_KEY, "all": ()}).select(
            "level", "line_id", *MAINTENANCE_MEASURES
        ),
        [("line", "L1", 180, 2, 100.5), ("all", None, 180, 2, 100.5)],
    )


def test_invalid_cost_excludes_row_from_summary_but_only_cost_from_kpis(spark):
    rows = [
        make_maintenance_event(
            cost_eur=10.0, downtime_min=10, reason="Unplanned Breakdown"
        ),
        make_maintenance_event(
            None, cost_eur=5.255, downtime_min=21, reason="jam, unplanned"
        ),
        make_maintenance_event(
            cost_eur=-1.0, downtime_min=60, reason="Unplanned Breakdown"
        ),
    ]
    events_df = frame(spark, rows, MAINTENANCE)
    assert_same_rows(
        summarize_maintenance(events_df), [(15.26, 31, 1, 2, 15.5, 15.5, 7.78)]
    )
    assert_same_rows(compute_kpis(events_df), [(15.26, 91, 3, 2, 30.33)])


def test_extreme_cost_is_included_in_total(spark):
    events_df = frame(
        spark,
        [make_maintenance_event(cost_eur=cost, downtime_min=0) for cost in (1.0, 1e40)],
        MAINTENANCE,
    )
    for result_df in (summarize_maintenance(events_df), compute_kpis(events_df)):
        assert to_sorted_rows(result_df, "total_maintenance_cost_eur") == [(1e40,)]


def test_stddev_is_null_for_single_event(spark):
    events_df = frame(
        spark,
        [make_maintenance_event(cost_eur=0.0, downtime_min=2**31 - 1)],
        MAINTENANCE,
    )
    assert to_sorted_rows(
        summarize_maintenance(events_df),
        "median_downtime_minutes",
        "downtime_stddev_minutes",
    ) == [(2.0**31 - 1, None)]

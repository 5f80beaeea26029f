"""Tests that check reports on small datasets against hand-calculated values."""

import math
from datetime import date, datetime

from millwright.maintenance import (
    spare_part_reorder_points,
    technician_daily_workload,
    unbooked_stoppages,
)
from millwright.models import repair_survival_curves
from millwright.production import work_order_costing
from millwright.quality import sensor_distribution_drift
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_maintenance_event,
    make_operator,
    make_reading,
    to_sorted_rows,
    write_data,
)


def test_open_or_inverted_event_uses_downtime_minutes_as_duration(spark, tmp_path):
    start_time = make_timestamp(8, minutes=20)
    event_fields_by_line = {
        "open": {"start_time": make_timestamp(7), "downtime_min": 100},
        "open without minutes": {"start_time": start_time},
        "inverted": {
            "start_time": make_timestamp(7),
            "end_time": make_timestamp(6),
            "downtime_min": 91,
        },
        "open but over": {"start_time": make_timestamp(7), "downtime_min": 90},
        "closed in time": {
            "start_time": start_time,
            "end_time": make_timestamp(8.5),
            "downtime_min": 600,
        },
    }
    stoppage_fields = {"machine_state": "down ", "planned_qty": 50, "produced_qty": 10}
    readings = [
        make_reading(make_timestamp(hour), line_id=line, **stoppage_fields)
        for line in event_fields_by_line
        for hour in (8.5, 9)
    ]
    data_dir = write_data(
        tmp_path,
        readings,
        [
            make_maintenance_event(line, line_id=line, **fields)
            for line, fields in event_fields_by_line.items()
        ],
    )
    expected = [
        ("F1", line, make_timestamp(8.5), make_timestamp(9.5), 2, 80)
        for line in ("closed in time", "open but over")
    ]
    assert to_sorted_rows(unbooked_stoppages(spark, data_dir)) == expected


def test_reorder_points_use_per_factory_date_range_and_ignore_outlier_dates(
    spark, tmp_path
):
    # F1 uses 6 and 4 units over ten days (mean 1, variance 4.2). F2 uses 2 and 2 over two days (mean 2, variance 0).
    events = [
        make_maintenance_event("first", parts_used="A,A,A,a, A,A"),
        make_maintenance_event(
            "middle", start_time=make_timestamp(days=4), parts_used="A,A,A,A"
        ),
        make_maintenance_event("last", start_time=make_timestamp(days=9)),
        *(
            make_maintenance_event(
                f"new {day}",
                factory_id="F2",
                start_time=make_timestamp(days=day),
                parts_used="A,A",
            )
            for day in (8, 9)
        ),
        *(
            make_maintenance_event(
                f"stray {factory}", factory_id=factory, start_time=datetime(1970, 1, 1)
            )
            for factory in ("F1", "F3")
        ),
    ]
    assert_same_rows(
        spare_part_reorder_points(spark, write_data(tmp_path, maintenance=events)),
        [("F1", "A", 10, 2, 1.0, math.sqrt(4.2), 16), ("F2", "A", 4, 2, 2.0, 0.0, 14)],
    )


def test_technician_workload_merges_overlapping_intervals_and_splits_at_midnight(
    spark, tmp_path
):
    hour_intervals = [(8, 10), (9, 11), (9.5, 10), (11, 12), (23, 25), (14, 13)]
    events = [
        make_maintenance_event(
            str(interval),
            technician_id="T",
            start_time=make_timestamp(interval[0]),
            end_time=make_timestamp(interval[1]),
        )
        for interval in hour_intervals
    ]
    assert_same_rows(
        technician_daily_workload(spark, write_data(tmp_path, maintenance=events)),
        [
            (date(2026, 3, 2), "T", 5, 3, 300.0, 60.0),
            (date(2026, 3, 3), "T", 1, 1, 60.0, 0.0),
        ],
    )


def test_survival_curve_counts_repair_at_risk_until_failure_or_censoring(
    spark, tmp_path
):
    def make_breakdown(line, start_hour, **fields):
        return make_maintenance_event(
            f"{line}{start_hour}",
            line_id=line,
            reason="Unplanned Breakdown",
            start_time=make_timestamp(start_hour),
            **fields,
        )

    # Two repairs fail after 2 and 5 hours; the other two are censored after 3 and 9 hours, when the log ends.
    end_hour_by_line = {"a": 1, "b": 1, "c": 7, "d": 1}
    repairs = [
        make_breakdown(line, 0, end_time=make_timestamp(end_hour), outcome="Stopgap")
        for line, end_hour in end_hour_by_line.items()
    ]
    later_events = [
        make_breakdown("a", 3),
        make_breakdown("b", 6),
        make_maintenance_event("last", start_time=make_timestamp(10)),
    ]
    curves_df = repair_survival_curves(
        spark, write_data(tmp_path, maintenance=repairs + later_events)
    )
    assert_same_rows(
        curves_df.select("hour", "failed", "censored", "at_risk", "survival"),
        [
            (2, 1, 0, 4, 0.75),
            (3, 0, 1, 3, 0.75),
            (5, 1, 0, 2, 0.375),
            (9, 0, 1, 1, 0.375),
        ],
    )


def test_drift_distance_is_zero_for_identical_and_one_for_disjoint_distributions(
    spark, tmp_path
):
    weekly_temperatures = [
        [40.2] * 40,
        [40.7] * 30,
        [40.0] * 10 + [45.0] * 30,
        [60.0] * 5,
    ]
    readings = [
        make_reading(
            make_timestamp(hour, 7 * week), produced_qty=1, temperature_c=temperature
        )
        for week, temperatures in enumerate(weekly_temperatures)
        for hour, temperature in enumerate(temperatures)
    ]
    drift_df = sensor_distribution_drift(spark, write_data(tmp_path, readings))
    assert_same_rows(
        drift_df.select("readings", "previous_readings", "distance", "has_drifted"),
        [
            (40, 0, None, False),
            (30, 40, 0.0, False),
            (40, 30, math.sqrt(0.5), True),
            (5, 40, 1.0, False),
        ],
    )


def test_costing_allocates_labor_and_maintenance_to_orders_and_remainder_to_null_order(
    spark, tmp_path
):
    readings = [
        make_reading(
            make_timestamp(8),
            order_id="A",
            operator_id="O1",
            produced_qty=12,
            scrap_qty=2,
        ),
        make_reading(
            make_timestamp(8, minutes=29),
            factory_id="F2",
            order_id="B",
            operator_id="O1",
            scrap_qty=3,
        ),
        make_reading(
            make_timestamp(8.5), order_id="A", operator_id="O1", produced_qty=10
        ),
        make_reading(
            make_timestamp(9), order_id="C", operator_id="KIOSK", produced_qty=5
        ),
    ]
    events = [
        make_maintenance_event(cost_eur=90.0),
        make_maintenance_event("E2", cost_eur=-5.0),
        make_maintenance_event("E3", start_time=None, cost_eur=7.0),
    ]
    assert_same_rows(
        work_order_costing(
            spark,
            write_data(
                tmp_path, readings, events, [make_operator(hourly_rate_eur=40.0)]
            ),
        ),
        [
            ("F1", "A", 2, 0, 20, 30.0, 60.0, 4.5),
            ("F2", "B", 1, 0, -3, 10.0, 0.0, None),
            ("F1", "C", 1, 1, 5, 0.0, 30.0, 6.0),
            ("F1", None, 0, 0, 0, 0.0, 7.0, None),
        ],
    )

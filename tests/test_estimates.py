"""Tests that approximate aggregates stay within their stated error bounds."""

import re
from collections import defaultdict

import pytest

from millwright.estimates.counts import DISTINCT_ID_COLUMNS, approx_distinct_activity
from millwright.estimates.quantiles import (
    RANK_ERROR,
    approx_maintenance_quantiles,
    approx_sensor_bands,
)
from millwright.functions.times import DAY
from millwright.schemas import READING_KEY, SENSORS
from tests.support import make_reading, to_sorted_rows, run_sql, write_data


def assert_percentiles(result_df, groups, key_columns):
    estimates = {
        tuple(row[name] for name in key_columns): row
        for row in result_df.toArrow().to_pylist()
    }
    assert estimates.keys() == groups.keys()
    for key, values in groups.items():
        row, count = estimates[key], len(values)
        assert row["value_count"] == count
        for name in (name for name in row if re.fullmatch(r"p\d\d", name)):
            rank = int(name[1:]) / 100 * count
            margin = RANK_ERROR * count + 1
            assert min(values) <= row[name] <= max(values)
            assert sum(value < row[name] for value in values) <= rank + margin
            assert sum(value <= row[name] for value in values) >= rank - margin
    return estimates


def read_rows_with_non_null_keys(data_dir):
    rows = run_sql(data_dir, "SELECT * FROM telemetry").to_pylist()
    return [row for row in rows if all(row[name] is not None for name in READING_KEY)]


def test_maintenance_quantiles(spark, any_data):
    groups = defaultdict(list)
    for row in run_sql(
        any_data, "FROM maintenance_events WHERE cost_eur >= 0 AND downtime_min >= 0"
    ).to_pylist():
        for measure in ("cost_eur", "downtime_min"):
            groups[row["maintenance_type"], measure].append(row[measure])
    assert_percentiles(
        approx_maintenance_quantiles(spark, any_data),
        groups,
        ["maintenance_type", "measure"],
    )


def test_sensor_bands(spark, any_data):
    groups = defaultdict(list)
    for row in read_rows_with_non_null_keys(any_data):
        for sensor in (sensor for sensor in SENSORS if row[sensor] is not None):
            groups[row["factory_id"], sensor].append(row[sensor])
    for key, row in assert_percentiles(
        approx_sensor_bands(spark, any_data), groups, ["factory_id", "sensor"]
    ).items():
        assert (row["min_value"], row["max_value"]) == (
            min(groups[key]),
            max(groups[key]),
        )


def test_distinct_activity(spark, any_data):
    groups = defaultdict(list)
    for row in read_rows_with_non_null_keys(any_data):
        factory = row["factory_id"]
        day = row["timestamp"].date()
        week_start = day - day.weekday() * DAY
        levels = {
            "factory_week": (factory, week_start),
            "factory": (factory, None),
            "week": (None, week_start),
        }
        for level, group_key in (levels | {"all": (None, None)}).items():
            groups[level, *group_key].append(row)

    estimates = {
        tuple(row[:3]): row
        for row in approx_distinct_activity(spark, any_data).collect()
    }
    assert estimates.keys() == groups.keys()
    for key, rows in groups.items():
        assert estimates[key].row_count == len(rows)
        for count_column, id_column in DISTINCT_ID_COLUMNS.items():
            assert estimates[key][count_column] == pytest.approx(
                len({row[id_column] for row in rows} - {None}), rel=0.03
            )


def test_distinct_counts_ignore_nulls_and_include_empty_strings(spark, tmp_path):
    activity_df = approx_distinct_activity(
        spark, write_data(tmp_path, 2 * [make_reading(order_id="")])
    )
    assert set(to_sorted_rows(activity_df, "row_count", "orders", "products")) == {
        (2, 1, 0)
    }

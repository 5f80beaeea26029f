"""Tests comparing iterative and statistical jobs with single-node reference implementations."""

import math
import statistics
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np

from millwright.functions.times import DAY, HOUR
from millwright.maintenance.parts import frequent_part_kits
from millwright.models.drift import detect_drift, vibration_drift_cusum
from millwright.models.forecasts import TRAINING_CUTOFF, energy_baseline_model
from millwright.models.lifetimes import breakdown_weibull_fit, fit_weibull
from millwright.operators.versions import current_readings
from millwright.schemas import BOOLEAN, DOUBLE, SENSORS, TEXT, schema
from millwright.sources.tables import read_readings
from millwright.sql_specs import resolve_sql
from millwright.workforce.assignments import shared_crew_groups
from tests.support import (
    assert_same_rows,
    make_timestamp,
    frame,
    make_reading,
    to_sorted_rows,
    run_sql,
    run_sql_spec,
    write_data,
)


def group_by_line(rows, order_by="timestamp"):
    rows_by_line = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order_by]):
        rows_by_line[row["factory_id"], row["line_id"]].append(row)
    return rows_by_line


def read_producing_rows_by_line(data_dir, *required_columns):
    rows = run_sql_spec(data_dir, "current_readings").to_pylist()
    return group_by_line(
        row
        for row in rows
        if (row["produced_qty"] or 0) > 0 and None not in map(row.get, required_columns)
    )


def reference_clipping(data_dir):
    for line, rows in read_producing_rows_by_line(data_dir).items():
        for sensor in SENSORS:
            values = inliers = [row[sensor] for row in rows if row[sensor] is not None]
            iterations = 0
            while len(set(inliers)) > 1:
                mean, stddev = statistics.fmean(inliers), statistics.stdev(inliers)
                next_inliers = [
                    value for value in inliers if abs(value - mean) <= 3 * stddev
                ]
                if next_inliers == inliers:
                    break
                inliers, iterations = next_inliers, iterations + 1
            if values:
                stddev = statistics.stdev(inliers) if len(inliers) > 1 else None
                yield *line, sensor, len(inliers), len(values) - len(
                    inliers
                ), iterations, statistics.fmean(inliers), stddev


def reference_cusum(data_dir):
    for line, rows in read_producing_rows_by_line(data_dir, "vibration_mm_s").items():
        baseline = [
            row["vibration_mm_s"]
            for row in rows
            if row["timestamp"] < rows[0]["timestamp"] + 7 * DAY
        ]
        if len(set(baseline)) < 2:
            continue
        mean, stddev, cusum, cusums_by_day = (
            statistics.fmean(baseline),
            statistics.stdev(baseline),
            0.0,
            defaultdict(dict),
        )
        for row in rows[len(baseline) :]:
            cusum = max(0.0, cusum + (row["vibration_mm_s"] - mean) / stddev - 0.5)
            cusums_by_day[row["timestamp"].date()][row["timestamp"]] = cusum
            cusum = 0.0 if cusum > 5 else cusum
        for day, cusums in cusums_by_day.items():
            alarms = [timestamp for timestamp, cusum in cusums.items() if cusum > 5]
            yield day, *line, len(cusums), len(alarms), max(cusums.values()), min(
                alarms, default=None
            )


def test_vibration_drift(spark, any_data):
    assert_same_rows(vibration_drift_cusum(spark, any_data), reference_cusum(any_data))


def test_nonzero_cusum_carries_across_chunks(spark, tmp_path):
    vibration_by_hour = {0: 1.0, 1: 2.0, 2: 3.0, **dict.fromkeys(range(168, 200), 2.93)}
    rows = [
        make_reading(make_timestamp(hour), produced_qty=1, vibration_mm_s=value)
        for hour, value in vibration_by_hour.items()
    ]
    data_dir = write_data(tmp_path, rows)
    assert_same_rows(
        detect_drift(read_readings(spark, data_dir), readings_per_chunk=7),
        reference_cusum(data_dir),
    )


def test_energy_baselines(spark, any_data):
    where_clause = (
        "WHERE temperature_c IS NOT NULL AND energy_kwh >= 0 AND produced_qty >= 0"
    )
    expected = []
    for line, rows in group_by_line(
        run_sql(
            any_data, f"FROM ({resolve_sql('current_readings')}) {where_clause}"
        ).to_pylist()
    ).items():
        features = np.array(
            [[1, row["produced_qty"], row["temperature_c"]] for row in rows]
        )
        energy = np.array([row["energy_kwh"] for row in rows])
        train_mask = np.array(
            [row["timestamp"].date() < TRAINING_CUTOFF for row in rows]
        )
        if train_mask.sum() >= 30 and np.linalg.matrix_rank(features[train_mask]) == 3:
            weights = np.linalg.lstsq(features[train_mask], energy[train_mask])[0]
            rmse = np.sqrt(np.mean((features @ weights - energy)[train_mask] ** 2))
            holdout_totals = (
                energy[~train_mask].sum(),
                (features @ weights)[~train_mask].sum(),
            )
            expected.append(
                (*line, int(train_mask.sum()), *weights, rmse, *holdout_totals)
            )
    assert_same_rows(energy_baseline_model(spark, any_data), expected, tolerance=1e-8)


def reference_weibull_fit(uncensored, censored):
    """Fit a Weibull distribution by bisection on the derivative of the profile likelihood."""
    max_hours = max(*uncensored, censored)
    scaled_hours = (
        np.array([*uncensored, censored] if censored else uncensored) / max_hours
    )
    low, high = 1e-3, 1e9
    for _ in range(200):
        shape = math.sqrt(low * high)
        slope = (
            1 / shape
            + np.log(scaled_hours[: len(uncensored)]).mean()
            - np.average(np.log(scaled_hours), weights=scaled_hours**shape)
        )
        low, high = (shape, high) if slope > 0 else (low, shape)
    return (
        len(uncensored),
        shape,
        max_hours * ((scaled_hours**shape).sum() / len(uncensored)) ** (1 / shape),
    )


def test_weibull_fits(spark, any_data):
    observation_end = max(
        filter(
            None, run_sql_spec(any_data, "current_events")["start_time"].to_pylist()
        ),
        default=None,
    )
    expected = []
    for line, rows in group_by_line(
        run_sql_spec(any_data, "current_breakdowns").to_pylist(), "start_time"
    ).items():
        start_times = sorted({row["start_time"] for row in rows})
        gaps = [(later - earlier) / HOUR for earlier, later in pairwise(start_times)]
        if len(gaps) >= 5 and len(set(gaps)) > 1:
            expected.append(
                (
                    *line,
                    *reference_weibull_fit(
                        gaps, (observation_end - start_times[-1]) / HOUR
                    ),
                )
            )
    assert_same_rows(breakdown_weibull_fit(spark, any_data), expected)


def test_weibull_fit_edge_cases(spark):
    valid_samples = {
        "clockwork": ([24, 24, 24, 24, 24.001], 3),
        "clockwork, then nothing": ([24, 24, 24, 24, 24.001], 5000),
        "wild": ([1e-6, 1e-3, 1, 50, 9000], 1),
        "one long gap": ([*[1] * 200, 90], 0.5),
    }
    invalid_samples = {"all equal": ([2] * 6, 9), "too few": ([1, 2, 3, 4], 5)}
    rows = [
        {
            "factory_id": "F1",
            "line_id": line,
            "hours": hours,
            "complete": index < len(uncensored),
        }
        for line, (uncensored, censored) in (valid_samples | invalid_samples).items()
        for index, hours in enumerate([*uncensored, censored])
    ]
    gaps_df = frame(
        spark,
        rows,
        schema(factory_id=TEXT, line_id=TEXT, hours=DOUBLE, complete=BOOLEAN),
    )
    expected = [
        ("F1", line, *reference_weibull_fit(*sample))
        for line, sample in valid_samples.items()
    ]
    assert_same_rows(fit_weibull(gaps_df), expected, tolerance=1e-7)


def test_part_kits(spark, any_data):
    raw_parts_lists = (
        row["parts_used"] or ""
        for row in run_sql_spec(any_data, "current_events").to_pylist()
        if "UNPLANNED" in (row["reason"] or "").upper()
    )
    parts_lists = (
        sorted({part.strip(" ").upper() for part in text.split(",")} - {""})
        for text in raw_parts_lists
    )
    baskets = [parts for parts in parts_lists if parts]
    kit_counts = Counter(
        kit
        for parts in baskets
        for size in range(2, len(parts) + 1)
        for kit in combinations(parts, size)
    )
    frequent_kits = {
        kit: count
        for kit, count in kit_counts.items()
        if count >= max(3, len(baskets) / 200)
    }
    expected = [
        (",".join(kit), len(kit), count, count / len(baskets))
        for kit, count in frequent_kits.items()
    ]
    assert_same_rows(frequent_part_kits(spark, any_data), expected)


def test_crew_groups(spark, any_data):
    roster_ids = set(
        run_sql_spec(any_data, "current_roster")["operator_id"].to_pylist()
    )
    non_null_key_filter = (
        "timestamp IS NOT NULL AND factory_id IS NOT NULL AND line_id IS NOT NULL"
    )
    statement = f"SELECT DISTINCT factory_id, line_id, operator_id FROM telemetry WHERE {non_null_key_filter}"
    assignments = to_sorted_rows(run_sql(any_data, statement))
    components = {row[:2]: {row[:2]} for row in assignments}
    for left, right in combinations(assignments, 2):
        if left[2] == right[2] and left[2] in roster_ids:
            merged = components[left[:2]] | components[right[:2]]
            components |= dict.fromkeys(merged, merged)
    expected = [
        (*line, *min(component), len(component), len(dict(component)))
        for line, component in components.items()
    ]
    assert_same_rows(shared_crew_groups(spark, any_data), expected)

"""Tests for ML models: holdout accuracy, absence of data leakage, and detection of injected effects."""

import random
from datetime import datetime
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans

from millwright.functions.times import in_time_range
from millwright.models.breakdown_risk import breakdown_risk_model, build_examples
from millwright.models.costs import estimate_costs, maintenance_cost_model
from millwright.models.forecasts import (
    TRAINING_CUTOFF,
    daily_output_forecast,
    forecast_week,
)
from millwright.models.regimes import (
    FEATURE_COLUMNS,
    cluster_regimes,
    operating_regime_clusters,
)
from millwright.models.root_causes import rank_patterns, scrap_root_causes
from millwright.operators.skew import TASK_ROWS_CONF
from millwright.operators.versions import current_readings
from millwright.schemas import LINE_KEY, LINE_DAY_KEY, MAINTENANCE, TELEMETRY
from millwright.sources.tables import read_events, read_readings
from millwright.sql_specs import resolve_sql
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_maintenance_event,
    frame,
    make_operator,
    make_reading,
    to_sorted_rows,
    run_sql,
    create_session,
    run_sql_spec,
    write_data,
)


def test_risk_model_discriminates_breakdowns_on_holdout_week(
    spark, plant_data, tmp_path
):
    scored = breakdown_risk_model(spark, plant_data, str(tmp_path)).toPandas()
    num_positives = scored.broke_down.sum()
    num_negatives = (~scored.broke_down).sum()
    roc_auc = (
        scored.risk.rank()[scored.broke_down].sum()
        - num_positives * (num_positives + 1) / 2
    ) / (num_positives * num_negatives)
    assert roc_auc >= 0.8
    assert 0.5 <= scored.risk.mean() / scored.broke_down.mean() <= 2
    assert (tmp_path / "breakdown_risk/metadata").exists()


@pytest.mark.parametrize("data", ["messy_data", "empty_data"])
def test_every_holdout_reading_has_label_and_risk_score(request, spark, data):
    data_dir = request.getfixturevalue(data)
    labels_sql = f"""
        SELECT timestamp, factory_id, line_id, EXISTS (
            FROM ({resolve_sql("current_breakdowns")}) b
            WHERE b.factory_id = r.factory_id AND b.line_id = r.line_id
                AND b.start_time > r.timestamp AND b.start_time <= r.timestamp + INTERVAL 4 HOUR
        )
        FROM ({resolve_sql("current_readings")}) r
        WHERE timestamp >= '{TRAINING_CUTOFF}'
    """
    scored = breakdown_risk_model(spark, data_dir).toArrow()
    assert_same_rows(scored.drop("risk"), run_sql(data_dir, labels_sql))
    assert all(0 <= risk <= 1 for risk in scored["risk"].to_pylist())


def test_risk_features_do_not_leak_future_data(spark, messy_data):
    readings_df = read_readings(spark, messy_data)
    events_df = read_events(spark, messy_data)
    as_of_filter = in_time_range("timestamp", None, datetime(2026, 3, 10, 11))
    full_history_df = build_examples(readings_df, events_df, TRAINING_CUTOFF).where(
        as_of_filter
    )
    point_in_time_df = build_examples(
        readings_df.where(as_of_filter), events_df.limit(0), TRAINING_CUTOFF
    )
    assert_same_rows(
        full_history_df.drop("broke_down"), point_in_time_df.drop("broke_down")
    )


def test_forecast_outperforms_per_line_mean_baseline(spark, plant_data):
    readings = run_sql_spec(plant_data, "clean_readings").to_pandas()
    daily_output = readings.groupby([*LINE_DAY_KEY], as_index=False).produced_qty.sum()
    line_means = (
        daily_output[daily_output.date < TRAINING_CUTOFF]
        .groupby([*LINE_KEY])
        .produced_qty.mean()
        .rename("usual")
        .reset_index()
    )
    forecast = (
        daily_output_forecast(spark, plant_data)
        .toPandas()
        .merge(line_means)
        .merge(daily_output, how="left")
    )
    assert len(forecast) == 7 * len(line_means)
    assert (forecast.actual_produced == forecast.produced_qty.fillna(0)).all()
    errors = (
        forecast[["forecast_produced", "usual"]]
        .sub(forecast.actual_produced, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_produced <= 0.8 * errors.usual


def test_forecast_handles_edge_case_lines_and_ignores_readings_after_cutoff(spark):
    history = {
        "long gone": (-400, 50),
        "negative": (6, -9),
        "one day": (6, 30),
        "unknown": (0, None),
    }
    rows = [
        make_reading(make_timestamp(days=day), line_id=line, produced_qty=quantity)
        for line, (day, quantity) in history.items()
    ]
    rows += [
        make_reading(make_timestamp(days=8), line_id=line, produced_qty=999)
        for line in (*history, "new")
    ]
    forecast_df = forecast_week(
        current_readings(frame(spark, rows, TELEMETRY)), TRAINING_CUTOFF
    )
    expected = [
        ("long gone", 50.0),
        ("negative", 0.0),
        ("one day", 30.0),
        ("unknown", 0.0),
    ]
    assert_same_rows(forecast_df.select("line_id", "forecast_produced"), 7 * expected)


def test_forecast_uses_full_history_and_is_robust_to_outlier_date(spark):
    rows = [
        make_reading(make_timestamp(days=day), produced_qty=100 if day < -49 else 10)
        for day in range(-119, 7)
    ]
    rows.append(make_reading(datetime(1970, 1, 1), produced_qty=1))
    forecast_df = forecast_week(
        current_readings(frame(spark, rows, TELEMETRY)), TRAINING_CUTOFF
    )
    assert to_sorted_rows(forecast_df, "forecast_produced") == 7 * [(100.0,)]


def train_test_split_jobs(data_dir):
    events = run_sql_spec(data_dir, "current_events").to_pandas()
    jobs = events[events.start_time.notna() & (events.downtime_min >= 0)]
    train_mask = (jobs.start_time < pd.Timestamp(TRAINING_CUTOFF)) & (
        jobs.cost_eur >= 0
    )
    return jobs[train_mask], jobs[~train_mask]


def test_cost_model_halves_mae_of_median_baseline(spark, plant_data):
    predictions = (
        maintenance_cost_model(spark, plant_data).where("cost_eur >= 0").toPandas()
    )
    median_cost = train_test_split_jobs(plant_data)[0].cost_eur.median()
    assert (
        predictions.predicted_cost_eur - predictions.cost_eur
    ).abs().mean() <= 0.5 * (predictions.cost_eur - median_cost).abs().mean()


def test_cost_model_scores_every_job_outside_training_set(spark, any_data):
    predictions = maintenance_cost_model(spark, any_data).toPandas()
    assert sorted(predictions.event_id) == sorted(
        train_test_split_jobs(any_data)[1].event_id
    )
    assert predictions.predicted_cost_eur.between(0, 1e9).all()


@pytest.mark.parametrize("costs", [[], [40.0], [40.0, 40.0], [0.0, 0.0]])
def test_cost_model_handles_little_or_no_training_data(spark, costs):
    rows = [
        make_maintenance_event(f"E{i}", downtime_min=30, cost_eur=cost)
        for i, cost in enumerate(costs)
    ]
    unseen_categories = {"maintenance_type": "X", "parts_used": "Y"}
    rows.append(
        make_maintenance_event(
            "new",
            start_time=make_timestamp(days=9),
            downtime_min=5,
            cost_eur=1e6,
            **unseen_categories,
        )
    )
    predictions_df = estimate_costs(frame(spark, rows, MAINTENANCE), TRAINING_CUTOFF)
    assert_same_rows(predictions_df, [("new", 1e6, max(costs, default=0.0))])


def test_cost_model_learns_rare_categories_of_high_cardinality_features(spark):
    def make_job(event_id, part, maintenance_type, cost, day=0):
        features = {
            "parts_used": part,
            "maintenance_type": maintenance_type,
            "downtime_min": 60,
        }
        return make_maintenance_event(
            event_id, start_time=make_timestamp(days=day), cost_eur=cost, **features
        )

    rows = [make_job(f"E{i}", f"P{i % 1200}", f"T{i % 60}", 100.0) for i in range(4800)]
    rows += [make_job(f"part {i}", "DEAR", f"T{i}", 900.0) for i in range(2)]
    rows += [make_job(f"type {i}", f"P{i}", "rare", 500.0) for i in range(7, 9)]
    holdout_jobs = {
        "dear part": ("DEAR", "T5", 900.0),
        "rare type": ("P20", "rare", 500.0),
        "usual": ("P30", "T30", 100.0),
    }
    rows += [
        make_job(event_id, *values, day=9) for event_id, values in holdout_jobs.items()
    ]
    predictions_df = estimate_costs(frame(spark, rows, MAINTENANCE), TRAINING_CUTOFF)
    assert_same_rows(
        predictions_df,
        [(event_id, cost, cost) for event_id, (*_, cost) in holdout_jobs.items()],
        tolerance=0.05,
    )


def test_regime_clusters_are_compact_and_consistent_with_centroids(spark, plant_data):
    readings = (
        run_sql_spec(plant_data, "current_readings")
        .to_pandas()
        .dropna(subset=FEATURE_COLUMNS)
    )
    clustered = readings.merge(
        operating_regime_clusters(spark, plant_data).toPandas(),
        how="outer",
        validate="1:1",
    )
    features = clustered[[*FEATURE_COLUMNS]]
    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(clustered.regime).mean()
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.allclose(
        clustered.distance, distances[np.arange(len(scaled_features)), clustered.regime]
    )
    assert (distances.argmin(axis=1) == clustered.regime).mean() >= 0.98
    assert (clustered.distance**2).sum() <= 0.55 * (
        scaled_features.to_numpy() ** 2
    ).sum()


@pytest.mark.parametrize(
    "vibrations", [[], [1.0], [1.1] * 9 + [2.0], [1.0] * 300 + [1.0001, 1.0002, 90.0]]
)
def test_up_to_k_distinct_points_form_separate_clusters(spark, vibrations):
    constant_features = {"temperature_c": 0.1, "pressure_bar": 5.0, "performance": 1.0}
    rows = [
        make_reading(make_timestamp(hour), vibration_mm_s=value, **constant_features)
        for hour, value in enumerate([*vibrations, None])
    ]
    clustered = to_sorted_rows(
        cluster_regimes(frame(spark, rows, TELEMETRY)), "regime", "distance"
    )
    assert len(clustered) == len(vibrations)
    assert {regime for regime, _ in clustered} == set(range(len(set(vibrations))))
    assert all(distance < 1e-9 for _, distance in clustered)


def test_kmeans_fits_all_readings_with_bounded_partition_size(spark):
    session = create_session(spark, {TASK_ROWS_CONF: "200"})
    constant_features = {"temperature_c": 0.1, "pressure_bar": 5.0, "performance": 1.0}
    vibrations = [1.0, 9.0, 1.0, 5.0, 1.0, 3.0] * 400
    rows = [
        make_reading(make_timestamp(hour), vibration_mm_s=value, **constant_features)
        for hour, value in enumerate(vibrations)
    ]
    with patch.object(KMeans, "fit", autospec=True, side_effect=KMeans.fit) as fit_spy:
        clustered_df = cluster_regimes(frame(session, rows, TELEMETRY).coalesce(1))
    partitions = [
        [row.features[0] for row in partition]
        for partition in fit_spy.call_args.args[1].rdd.glom().collect()
    ]

    assert sum(map(len, partitions)) == len(rows)
    assert max(map(len, partitions)) < 250
    assert all(partition == sorted(partition) for partition in partitions)
    assert sorted(
        size for _, size in clustered_df.groupBy("regime").count().collect()
    ) == [400, 400, 400, 1200]


def test_injected_scrap_root_causes_rank_highest(spark, tmp_path):
    rng, rows = random.Random(2), []
    for hour in range(1500):
        product = rng.choice(["P1", "P2", "P3", None])
        shift = rng.choice(["Early", "Late", "Night"])
        operator_id = rng.choice(["O1", "O2", "O2", "KIOSK"])
        scrap = (
            2 + 20 * (product == "P2" and shift == "Night") + 6 * (operator_id == "O1")
        )
        features = {
            "product_id": product,
            "shift": shift,
            "operator_id": operator_id,
            "pressure_bar": rng.random(),
        }
        rows.append(
            make_reading(
                make_timestamp(hour), produced_qty=100, scrap_qty=scrap, **features
            )
        )
    roster = [
        make_operator("O1", skill_level="Trainee"),
        make_operator("O2", skill_level="Master"),
    ]

    causes_df = scrap_root_causes(
        spark,
        write_data(
            tmp_path, rows, [make_maintenance_event(end_time=make_timestamp(9))], roster
        ),
    )
    assert {row.pattern for row in causes_df.where("position <= 4").collect()} == {
        "product_id=P2 & shift=Night",
        "product_id=P2",
        "shift=Night",
        "skill_level=Trainee",
    }


def test_every_pattern_with_evidence_is_ranked(spark):
    rows = [
        (f"L{i:03d}", "P", 50, 5000, 1500 + i if i < 300 else 50) for i in range(900)
    ]
    totals_df = spark.createDataFrame(
        rows, "line string, product_id string, readings long, produced long, scrap long"
    )
    expected = [(300 - i, f"line=L{i:03d}") for i in range(300)]
    assert_same_rows(rank_patterns(totals_df).select("position", "pattern"), expected)


def test_root_causes_are_ranked_by_evidence_and_exceed_expected_scrap_rate(
    spark, any_data
):
    causes = scrap_root_causes(spark, any_data).toPandas().sort_values("position")
    assert list(causes.position) == list(range(1, len(causes) + 1))
    assert causes.evidence.round(6).is_monotonic_decreasing
    assert (causes.scrap_rate > causes.expected_rate).all()

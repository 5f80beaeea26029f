"""Tests comparing generic operators with brute-force implementations on random data with a hot key and edge cases."""

import math
import random
import statistics
from datetime import datetime
from itertools import pairwise
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from millwright.functions.columns import present
from millwright.functions.times import DAY, HOUR, MINUTE, time_bucket
from millwright.operators.components import connected_components
from millwright.operators.lookups import join_lookup
from millwright.operators.quantiles import median, percentile, with_positions
from millwright.operators.ranking import with_rank
from millwright.operators.sequences import (
    greatest_before,
    least_after,
    aggregate_run_segments,
    sum_after,
    sum_before,
    with_previous,
    with_running_aggregates,
)
from millwright.operators.skew import with_slice_width
from millwright.operators.spans import summarize_spans, with_window_totals
from millwright.operators.staging import stage
from millwright.operators.temporal import join_as_of, join_in_range
from millwright.schemas import DATE, DOUBLE, LONG, TEXT, TIME, extend_schema, schema
from millwright.session import run_concurrently
from millwright.sources.folders import (
    CHECKPOINT_DIR_CONF,
    scratch_path,
    short_lived_scratch,
)
from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_same_rows,
    make_timestamp,
    frame,
    to_sorted_rows,
    create_session_with_shared_dir,
    create_session,
)

POINTS_SCHEMA = schema(key=TEXT, time=TIME, date=DATE, value=LONG)


def generate_points(seed, count=150):
    """Generate random rows on a half-hour grid over one week, unique by key and time."""
    rng = random.Random(seed)
    key_steps = {
        (rng.choice(["hot", "hot", "hot", "cold", ""]), rng.randrange(7 * 48))
        for _ in range(count)
    }
    return [
        {
            "key": key,
            "time": make_timestamp(step / 2),
            "date": make_timestamp(step / 2).date(),
            "value": rng.choice([1, 1, 1, 2, -3, None]),
        }
        for key, step in sorted(key_steps)
    ]


def filter_values(rows, key, time_predicate):
    return [
        row["value"]
        for row in rows
        if row["key"] == key
        and row["value"] is not None
        and time_predicate(row["time"])
    ]


@pytest.mark.parametrize("width", [HOUR, DAY, 30 * DAY])
def test_running_aggregates_are_independent_of_slice_width(spark, width):
    rows = generate_points(1)
    result_df = with_running_aggregates(
        frame(spark, rows, POINTS_SCHEMA),
        ["key"],
        ["time"],
        time_bucket("time", width),
        before=sum_before("value"),
        after=sum_after("value"),
        greatest=greatest_before("value"),
        least=least_after("value"),
    )
    expected = []
    for row in rows:
        preceding = filter_values(rows, row["key"], row["time"].__gt__)
        following = filter_values(rows, row["key"], row["time"].__lt__)
        expected.append(
            (
                *row.values(),
                sum(preceding),
                sum(following),
                max(preceding, default=None),
                min(following, default=None),
            )
        )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("width", [MINUTE, 5 * HOUR, DAY])
def test_previous_rows_are_found_across_slices(spark, width):
    rows = generate_points(2, count=60)
    result_df = with_previous(
        with_slice_width(frame(spark, rows, POINTS_SCHEMA), "time", width),
        ["key"],
        "time",
        "value",
    )
    expected = [
        (
            row["key"],
            row["time"],
            *(
                (prev_row["time"], prev_row["value"])
                if prev_row.get("key") == row["key"]
                else (None, None)
            ),
        )
        for prev_row, row in pairwise([{}, *rows])
    ]
    assert_same_rows(
        result_df.select(
            "key", "time", F.col("previous.time").alias("then"), "previous.value"
        ),
        expected,
    )


@pytest.mark.parametrize(("step", "shortest"), [(None, 1), (None, 3), (2 * HOUR, 2)])
@pytest.mark.parametrize("width", [3 * HOUR, DAY])
def test_runs_are_merged_across_slices(spark, step, shortest, width):
    rows, runs = generate_points(3), []
    for prev_row, row in pairwise([{}, *rows]):
        matches_previous = (prev_row.get("key"), prev_row.get("value")) == (
            row["key"],
            row["value"],
        )
        if not matches_previous or (step and row["time"] - prev_row["time"] > step):
            runs.append([])
        runs[-1].append(row)

    sliced_df = with_slice_width(frame(spark, rows, POINTS_SCHEMA), "time", width)
    segments_df = aggregate_run_segments(
        sliced_df, ["key"], "time", ["value"], step, shortest=shortest
    )
    runs_df = segments_df.groupBy("key", "run_start").agg(
        F.max("piece_end"), F.sum("length").alias("length")
    )
    assert_same_rows(
        runs_df.where(F.col("length") >= shortest),
        [
            (run[0]["key"], run[0]["time"], run[-1]["time"], len(run))
            for run in runs
            if len(run) >= shortest
        ],
    )


@pytest.mark.parametrize(
    ("pick", "inclusive", "choose", "reaches"),
    [
        (greatest_before, True, max, datetime.__ge__),
        (greatest_before, False, max, datetime.__gt__),
        (least_after, True, min, datetime.__le__),
        (least_after, False, min, datetime.__lt__),
    ],
)
def test_as_of_join_preserves_all_left_rows(spark, pick, inclusive, choose, reaches):
    right_rows = generate_points(4)
    left_rows = [
        *generate_points(5),
        *right_rows[:9],
        *right_rows[:9],
        {"key": None, "time": make_timestamp(50)},
        {"key": "hot", "time": None},
    ]
    input_dfs = frame(spark, left_rows, POINTS_SCHEMA), frame(
        spark, [*right_rows, {"key": None, "time": make_timestamp(50)}], POINTS_SCHEMA
    )

    def find_expected_match(left_row):
        times = (
            right_row["time"]
            for right_row in right_rows
            if right_row["key"] == left_row["key"]
        )
        return choose(
            (
                time
                for time in times
                if left_row["time"] and reaches(left_row["time"], time)
            ),
            default=None,
        )

    result_df = join_as_of(*input_dfs, ["key"], "time", "time", pick("time"), inclusive)
    assert_same_rows(
        result_df.select("key", "time", "match"),
        [(row["key"], row["time"], find_expected_match(row)) for row in left_rows],
    )


@pytest.mark.parametrize(
    ("slices", "crowd"),
    [(DAY, 0), (DAY, 90), (2 * HOUR, 0)],
    ids=["few", "crowded", "hot"],
)
def test_window_totals_and_range_join_match_brute_force_sums(spark, slices, crowd):
    rows, width = generate_points(6), 5 * HOUR
    starts = generate_points(7, count=60) + [
        {"key": "hot", "time": make_timestamp(20, minutes=step + 0.5)}
        for step in range(crowd)
    ]
    windows_df = frame(spark, starts, POINTS_SCHEMA).select(
        "key", F.col("time").alias("start")
    )
    expected = []
    for key, start in to_sorted_rows(windows_df):
        values = filter_values(
            rows, key, lambda time, start=start: start <= time < start + width
        )
        expected.append((key, start, sum(values) if values else None))

    inputs = (
        windows_df,
        with_slice_width(frame(spark, rows, POINTS_SCHEMA), "time", slices),
        ["key"],
    )
    assert_same_rows(
        with_window_totals(*inputs, "start", width, "time", total=F.col("value")),
        expected,
    )
    joined_df = join_in_range(
        *inputs, F.col("start"), F.col("start") + width, "time"
    ).where(present("value"))
    assert_same_rows(
        joined_df.groupBy("key", "start").sum("value"),
        [row for row in expected if row[2] is not None],
    )


@pytest.mark.parametrize(
    ("count", "longest"),
    [(40, 50), (900, 50), (40, 10**6)],
    ids=["few", "crowded", "endless"],
)
def test_span_summaries_match_brute_force_aggregates(spark, count, longest):
    rng = random.Random(count)
    rows = [
        row | {"label": rng.choice([None, *"aabbcdefgh"])}
        for row in generate_points(10, count=400)
    ]
    starts = [
        (
            rng.choice(["hot", "hot", "cold", "unseen"]),
            make_timestamp(rng.randrange(336) / 2),
        )
        for _ in range(count)
    ]
    spans = [
        {
            "key": key,
            "span": span_id,
            "start": start,
            "end": start + rng.choice([0.1, 0.5, 3, longest]) * HOUR,
        }
        for span_id, (key, start) in enumerate(starts)
    ]
    expected = []
    for span in spans:
        rows_in_span = [
            row
            for row in rows
            if row["key"] == span["key"] and span["start"] <= row["time"] < span["end"]
        ]
        labels = {row["label"] for row in rows_in_span} - {None}
        expected.append(
            (span["span"], sum(row["value"] or 0 for row in rows_in_span), len(labels))
        )

    spans_df = frame(spark, spans, schema(key=TEXT, span=LONG, start=TIME, end=TIME))
    summary_df = summarize_spans(
        spans_df,
        frame(spark, rows, extend_schema(POINTS_SCHEMA, label=TEXT)),
        ["key"],
        ["value"],
    )
    assert_same_rows(
        spans_df.select("span").join(summary_df, "span", "left").fillna(0), expected
    )


def test_scratch_space_does_not_grow_with_iteration_count(spark, tmp_path):
    def count_remaining_staged_tables(chain_length):
        session = create_session_with_shared_dir(spark, tmp_path / str(chain_length))
        edges_df = session.range(chain_length).withColumn("next", F.col("id") + 1)
        assert to_sorted_rows(
            connected_components(edges_df, "id", "next").select("root").distinct()
        ) == [(0,)]
        return len(list((tmp_path / str(chain_length)).rglob("stage-*")))

    assert count_remaining_staged_tables(1) == count_remaining_staged_tables(12)


def test_exact_quantiles(spark):
    rng = random.Random(8)
    sizes = {None: 100, "one": 1, "two": 2, "odd": 301}
    groups = {
        key: sorted(rng.randrange(-40, 40) for _ in range(size))
        for key, size in sizes.items()
    }
    df = frame(
        spark,
        [
            {"key": key, "value": value}
            for key, values in groups.items()
            for value in values
        ],
        POINTS_SCHEMA,
    )
    positions_df = with_positions(
        df.groupBy("key", "value").count(), ["key"], "value", "count", slice_width=7
    )
    assert_same_rows(
        positions_df.groupBy("key").agg(median("value"), percentile("value", 99)),
        [
            (
                key,
                float(statistics.median(values)),
                values[math.ceil(len(values) * 99 / 100) - 1],
            )
            for key, values in groups.items()
        ],
    )


def test_scores_equal_up_to_rounding_share_a_rank(spark):
    scores = [("a", 0.3), ("a", 0.1 + 0.2), ("a", 0.9), ("a", -2.0), ("b", 0.0)]
    df = frame(
        spark,
        [{"key": key, "score": score} for key, score in scores],
        schema(key=TEXT, score=DOUBLE),
    )
    ranks = to_sorted_rows(with_rank(df, ["key"], "score", "rank"), "key", "rank")
    assert ranks == [("a", 1), ("a", 2), ("a", 2), ("a", 4), ("b", 1)]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_SETTINGS], ids=["small", "large"]
)
def test_lookup_join_matches_standard_join(spark, how, settings):
    session = create_session(spark, settings)
    keys = 40 * ["hot", "hot unlisted", None] + ["cold", "cold unlisted", ""]
    df = frame(session, [{"key": key} for key in keys], schema(key=TEXT))
    lookup_rows = [
        {"key": key, "value": i}
        for i, key in enumerate(["hot", "cold", "", None, "unused"])
    ]
    lookup_df = frame(session, lookup_rows, schema(key=TEXT, value=LONG))
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], how, costly_rows=True),
        df.join(lookup_df, "key", how),
    )


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = random.Random(9).sample(range(100), 100)
    star = range(100, 160)
    cycle = [200, 202, 201, 200]
    edges = [
        *pairwise(chain),
        *((130, node) for node in star),
        *pairwise(cycle),
        (200, 201),
        (300, 300),
    ]
    edges_df = frame(
        spark, [{"a": a, "b": b} for a, b in edges], schema(a=LONG, b=LONG)
    )
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(connected_components(edges_df, "a", "b"), expected)


def test_stage_writes_to_configured_scratch_directory(spark, tmp_path):
    staged_df = stage(create_session_with_shared_dir(spark, tmp_path).range(3))
    assert all(str(tmp_path) in file for file in staged_df.inputFiles())
    assert staged_df.count() == 3


def test_short_lived_scratch_deletes_only_its_own_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the job's")
    staged_df = stage(create_session_with_shared_dir(spark, tmp_path).range(3))
    paths_before = set(tmp_path.rglob("*"))
    with short_lived_scratch(staged_df.sparkSession):
        assert stage(staged_df).count() == 3
        assert run_concurrently(
            spark, lambda: stage(staged_df).count(), staged_df.isEmpty
        ) == [3, False]
        assert set(tmp_path.rglob("*")) > paths_before
    assert set(tmp_path.rglob("*")) == paths_before
    assert stage(staged_df).count() == 3


def test_scratch_path_raises_on_cluster_without_shared_directory():
    mock_session = MagicMock()
    mock_session.conf.get.return_value = (
        mock_session.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        scratch_path(mock_session, "stage")

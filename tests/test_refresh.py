"""Tests for full refresh, incremental refresh, audit and backfill, including reruns and failure recovery."""

import re
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from millwright.facts.shifts import facts_from_feeds
from millwright.plans.audit import audit_facts, fact_table_audit
from millwright.plans.backfill import FIRST_PUBLICATION_DATE, Backfill
from millwright.plans.incremental import IncrementalFacts
from millwright.plans.lineage import fact_source_lineage
from millwright.plans.refresh import (
    get_fact_table,
    refresh_from_files,
    report_recent_days,
)
from millwright.schemas import FEEDS, MAINTENANCE, ROSTER, SHIFT_FACTS_SCHEMA, TELEMETRY
from millwright.sources.exports import export_csv
from millwright.sources.folders import Folder
from millwright.sources.store import PartitionedTable
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_maintenance_event,
    to_csv_line,
    list_files_by_partition,
    frame,
    make_operator,
    make_reading,
    find_rewritten_partitions,
    to_sorted_rows,
    run_sql,
    rows_match,
    create_session,
    run_sql_spec,
    stopped_at,
    write_csv,
    write_data,
)


def write_input_batch(input_dir, readings, events=(), operators=()):
    rows_by_feed = {TELEMETRY: readings, MAINTENANCE: events, ROSTER: operators}
    for feed in FEEDS:
        write_csv(input_dir / feed.name / "1.csv", feed, *rows_by_feed[feed])
    return str(input_dir)


def create_feed_dfs(spark, readings=(), events=()):
    return frame(spark, readings, TELEMETRY), frame(spark, events, MAINTENANCE)


def make_daily_readings(days, produced_qty):
    return [
        make_reading(make_timestamp(days=day), produced_qty=produced_qty)
        for day in days
    ]


def test_refresh_publishes_table_export_and_counts(spark, tmp_path):
    readings = [
        make_reading(shift=" a,b ", produced_qty=90, operator_id="O1"),
        make_reading(make_timestamp(days=1)),
        make_reading(None),
        "short",
    ]
    input_dir = write_input_batch(
        tmp_path,
        readings,
        2 * [make_maintenance_event(cost_eur=2.5)],
        [make_operator(team="A"), make_operator(team="B")],
    )
    correction = make_reading(
        shift=" a,b ", produced_qty=10, performance=1.3, operator_id="O1"
    )
    write_csv(tmp_path / "telemetry/2.csv", TELEMETRY, correction)

    result = refresh_from_files(spark, input_dir, str(tmp_path / "out"))

    assert_same_rows(
        result.facts.select("total_produced", "total_maintenance_cost_eur"),
        [(10, 5.0), (None, 0.0)],
    )
    assert set(list_files_by_partition(tmp_path / "out/shift_facts")) == {
        "2026-03-02",
        "2026-03-03",
    }
    (export_file,) = (tmp_path / "out/shift_facts_csv").glob("*.csv")
    assert export_file.read_text().splitlines()[0] == ",".join(SHIFT_FACTS_SCHEMA.names)
    assert_same_rows(
        spark.read.csv(str(export_file), SHIFT_FACTS_SCHEMA, header=True), result.facts
    )
    counts_by_stage = {stage: counts for stage, *counts in result.stages}
    assert [
        counts_by_stage[stage]
        for stage in ("telemetry_lines", "telemetry_keys", "dedup", "oee", "facts")
    ] == [
        [5, 4, 0],
        [4, 3, 0],
        [3, 2, 0],
        [2, 2, 1],
        [2, 2, 0],
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/run_log")).drop("finished_at"),
        result.stages,
    )


def test_refresh_overwrites_output_of_failed_refresh(spark, tmp_path):
    session = create_session(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    )
    output_dir = tmp_path / "out"
    with stopped_at(DataFrameWriter, "csv"):
        refresh_from_files(
            session,
            write_input_batch(
                tmp_path / "old", [*make_daily_readings([0, 1], 1), "short"]
            ),
            str(output_dir),
        )
    (output_dir / "notes.txt").write_text("not the job's")

    result = refresh_from_files(
        session,
        write_input_batch(tmp_path / "new", make_daily_readings([1], 2)),
        str(output_dir),
    )
    assert to_sorted_rows(result.facts, "date", "total_produced") == [
        (date(2026, 3, 3), 2)
    ]
    assert session.read.parquet(str(output_dir / "telemetry_quarantine")).isEmpty()
    assert (output_dir / "notes.txt").exists()


def test_export_writes_single_file_regardless_of_row_count(spark, tmp_path):
    session = create_session(spark, {"spark.sql.files.maxRecordsPerFile": "1000"})
    export_csv(
        session.range(5_000_001).select(F.lit(1).alias("a")), str(tmp_path), "ones"
    )
    assert [file.stat().st_size for file in tmp_path.glob("ones_csv/*.csv")] == [
        2 * 5_000_002
    ]


def test_export_writes_requested_number_of_files_with_headers(spark, tmp_path):
    export_csv(spark.range(0, 25, 1, 1), str(tmp_path), "numbers", files=3)
    file_contents = [
        file.read_text().split() for file in tmp_path.glob("numbers_csv/*.csv")
    ]
    assert [lines[0] for lines in file_contents] == 3 * ["id"]
    assert sorted(int(line) for lines in file_contents for line in lines[1:]) == list(
        range(25)
    )


def test_refresh_logs_row_count_and_first_five_rows(spark, tmp_path, caplog):
    with caplog.at_level("INFO", "millwright"):
        refresh_from_files(
            spark,
            write_input_batch(tmp_path, make_daily_readings(range(7), 1)),
            str(tmp_path / "out"),
        )
    assert f"published 7 fact rows to {tmp_path}/out/shift_facts" in caplog.messages
    assert re.findall(r"'date': datetime.date\(2026, 3, (\d)\)", caplog.text) == list(
        "23456"
    )


def test_lineage_attributes_fact_measures_to_source_files(spark, tmp_path):
    def make_archive_rows(feed, rows_by_file):
        lines_by_file = {
            name: [feed.header, *(to_csv_line(feed, row) for row in rows)]
            for name, rows in rows_by_file.items()
        }
        numbered_lines = (
            (name, *line)
            for name, lines in lines_by_file.items()
            for line in enumerate(lines, 1)
        )
        return [
            {"source_file": name, "line_no": line_no, "raw_line": line}
            for name, line_no, line in numbered_lines
        ]

    initial_readings = [
        make_reading(make_timestamp(1), produced_qty=5),
        make_reading(make_timestamp(2), produced_qty=7),
        make_reading(make_timestamp(3), shift="gone"),
    ]
    archives = {
        TELEMETRY: make_archive_rows(
            TELEMETRY,
            {
                "a": initial_readings,
                "b": [
                    make_reading(make_timestamp(2), produced_qty=-1),
                    make_reading(make_timestamp(3)),
                ],
            },
        ),
        MAINTENANCE: make_archive_rows(
            MAINTENANCE,
            {
                "m": [
                    *2 * [make_maintenance_event(cost_eur=2.5)],
                    make_maintenance_event(start_time=make_timestamp(days=1)),
                ]
            },
        ),
    }
    for _ in range(2):
        lineage_df = fact_source_lineage(
            spark, write_data(tmp_path, archives=archives), str(tmp_path / "out")
        )
        assert [row[3:] for row in to_sorted_rows(lineage_df)] == [
            (None, "maintenance", "m", 2, 2, 0, 5.0),
            (None, "telemetry", "a", 2, 1, 5, 0.0),
            (None, "telemetry", "b", 2, 2, -1, 0.0),
        ]
    assert (
        spark.read.parquet(str(tmp_path / "out/fact_lineage"))
        .dropna(subset="loaded_at")
        .count()
        == 3
    )


def test_incremental_run_rebuilds_only_affected_lines(spark, tmp_path):
    table = IncrementalFacts(spark, str(tmp_path))
    table.apply(
        1,
        *create_feed_dfs(
            spark,
            [
                make_reading(make_timestamp(hour), line_id=f"L{line}")
                for hour in range(3)
                for line in range(20)
            ],
        ),
    )
    with patch(
        "millwright.plans.incremental.facts_from_feeds", wraps=facts_from_feeds
    ) as build_facts_spy:
        table.apply(2, *create_feed_dfs(spark, [], [make_maintenance_event()]))
    assert to_sorted_rows(
        build_facts_spy.call_args.args[0].dropna(subset="timestamp"), "line_id"
    ) == 3 * [("L1",)]
    assert to_sorted_rows(
        table.facts.read().groupBy("maintenance_events", "last_run").count()
    ) == [(0, 2, 19), (1, 2, 1)]


def test_incremental_run_rewrites_only_affected_partitions(spark, tmp_path):
    table = IncrementalFacts(spark, str(tmp_path))
    table.apply(
        1,
        *create_feed_dfs(
            spark,
            [make_reading(make_timestamp(days=day), shift="Early") for day in range(3)],
        ),
    )
    files_before = list_files_by_partition(Path(table.facts.path))
    batch_dfs = create_feed_dfs(
        spark,
        [make_reading(shift="Late", received_at=make_timestamp(days=5))],
        [make_maintenance_event(start_time=make_timestamp(days=1))],
    )

    table.apply(2, *batch_dfs)

    assert find_rewritten_partitions(files_before, Path(table.facts.path)) == {
        "2026-03-02",
        "2026-03-03",
    }
    assert_same_rows(
        table.facts.read().select(
            F.day("date"), "shift", "maintenance_events", "last_run"
        ),
        [(2, "Late", 0, 2), (3, "Early", 1, 2), (4, "Early", 0, 1)],
    )
    assert table.apply(2, *batch_dfs) == set()


def test_incremental_runs_can_be_applied_out_of_order(spark, tmp_path):
    table = IncrementalFacts(spark, str(tmp_path))
    table.apply(2, *create_feed_dfs(spark, [], [make_maintenance_event()]))
    table.apply(1, *create_feed_dfs(spark, make_daily_readings([0, 1], 5)))
    assert_same_rows(
        table.facts.read().select(F.day("date"), "maintenance_events", "last_run"),
        [(2, 1, 2), (3, 0, 1)],
    )


@pytest.mark.parametrize(
    "stop", [(PartitionedTable, "replace"), (Folder, "write_note")]
)
def test_retrying_failed_run_does_not_double_count_events(spark, tmp_path, stop):
    batch_dfs = create_feed_dfs(spark, [make_reading()], [make_maintenance_event()])
    with stopped_at(*stop):
        IncrementalFacts(spark, str(tmp_path)).apply(1, *batch_dfs)
    table = IncrementalFacts(spark, str(tmp_path))
    assert not table.is_finished(1)
    table.apply(1, *batch_dfs)
    assert to_sorted_rows(table.facts.read(), "maintenance_events") == [(1,)]


def test_backfill_resumes_and_preserves_partitions_outside_date_range(spark, tmp_path):
    table = get_fact_table(spark, str(tmp_path))
    table_dir = tmp_path / "shift_facts"
    table.replace_all(
        facts_from_feeds(
            *create_feed_dfs(spark, make_daily_readings([0, 1, 2, 4, 5], 1))
        )
    )
    corrected_dfs = create_feed_dfs(spark, make_daily_readings([0, 1, 2, 3, 5, 6], 2))
    backfill = Backfill(str(tmp_path), "fix", date(2026, 3, 3), date(2026, 3, 6))

    with stopped_at(PartitionedTable, "replace", call=2):
        backfill.run(*corrected_dfs, days_per_step=2)
    files_before_resume = list_files_by_partition(table_dir)
    backfill.run(*corrected_dfs)

    assert find_rewritten_partitions(files_before_resume, table_dir) == {
        "2026-03-05",
        "2026-03-06",
    }
    assert to_sorted_rows(table.read().select(F.day("date"), "total_produced")) == [
        (2, 1),
        (3, 2),
        (4, 2),
        (5, 2),
        (7, 1),
    ]
    assert backfill.run(*corrected_dfs) == []


def test_audit_matches_row_by_row_comparison(spark, tmp_path, any_data):
    snapshot_queries = (
        f"FROM {feed.table} WHERE received_at < '{FIRST_PUBLICATION_DATE}'"
        for feed in (TELEMETRY, MAINTENANCE)
    )
    snapshot_dir = write_data(
        tmp_path, *(run_sql(any_data, query).to_pylist() for query in snapshot_queries)
    )
    tables = [
        to_sorted_rows(run_sql_spec(data_dir, "shift_facts"))
        for data_dir in (snapshot_dir, any_data)
    ]
    expected = []
    for day in {row[0] for table in tables for row in table}:
        old, new = (
            {row[:4]: row[4:] for row in table if row[0] == day} for table in tables
        )
        changed_count = sum(
            not rows_match(old[key], new[key]) for key in old.keys() & new.keys()
        )
        mismatch_counts = (
            len(new.keys() - old.keys()),
            len(old.keys() - new.keys()),
            changed_count,
        )
        old_units, new_units = (
            sum(measures[0] or 0 for measures in facts.values()) for facts in (old, new)
        )
        expected.append(
            (
                day,
                len(old),
                *mismatch_counts,
                new_units - old_units,
                any(mismatch_counts),
            )
        )
    assert_same_rows(fact_table_audit(spark, any_data), expected)


def test_audit_passes_after_backfilling_stale_dates(spark, tmp_path):
    table = get_fact_table(spark, str(tmp_path))
    table.replace_all(
        facts_from_feeds(*create_feed_dfs(spark, make_daily_readings([0, 1, 2], 1)))
    )
    corrected_dfs = create_feed_dfs(
        spark,
        make_daily_readings([0, 1, 3], 1),
        [make_maintenance_event(start_time=make_timestamp(days=1))],
    )

    def find_stale_dates():
        return [
            day
            for (day,) in to_sorted_rows(
                audit_facts(table.read(), *corrected_dfs).where("is_stale"), "date"
            )
        ]

    stale_dates = find_stale_dates()
    assert [day.day for day in stale_dates] == [3, 4, 5]
    Backfill(str(tmp_path), "fix", min(stale_dates), max(stale_dates)).run(
        *corrected_dfs
    )
    assert find_stale_dates() == []


def test_weekly_report_reads_only_partitions_in_date_range(spark, tmp_path):
    table = get_fact_table(spark, str(tmp_path))
    table.replace_all(
        facts_from_feeds(*create_feed_dfs(spark, make_daily_readings([0, 1, 7, 20], 1)))
    )
    table.replace(["2026-03-22"], frame(spark, [], SHIFT_FACTS_SCHEMA))
    report_df = report_recent_days(table)
    assert {file.split("/")[-2] for file in report_df.inputFiles()} == {
        "date=2026-03-03",
        "date=2026-03-09",
    }
    assert to_sorted_rows(report_df, "days") == [(2,)]

"""End-to-end CLI tests, from input files to output tables on disk."""

import re
import shlex

import pyarrow.parquet as pq
import pytest

from millwright.catalog import QUERIES
from millwright.cli import main
from millwright.schemas import MAINTENANCE, ROSTER, TELEMETRY
from tests.support import (
    make_maintenance_event,
    make_operator,
    make_reading,
    to_sorted_rows,
    write_csv,
    write_data,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda command: main(shlex.split(command.format(folder=tmp_path)))


def test_refresh_with_malformed_row_fails_only_in_strict_mode(run, tmp_path):
    write_csv(
        tmp_path / "machines.csv",
        TELEMETRY,
        make_reading(produced_qty=5),
        "made up and too short",
    )
    write_csv(tmp_path / "maintenance/log.csv", MAINTENANCE, make_maintenance_event())
    write_csv(tmp_path / "roster/staff.csv", ROSTER, make_operator())
    command = "refresh --input {folder} --telemetry machines.csv --output {folder}/out"

    assert run(command + " --strict") == 1
    assert not (tmp_path / "out").exists()
    assert run(command) == 0
    assert to_sorted_rows(
        pq.read_table(tmp_path / "out/shift_facts"),
        "total_produced",
        "maintenance_events",
    ) == [(5, 1)]


def test_maintenance_summary_with_default_and_custom_sql(run, tmp_path, capsys):
    write_csv(
        tmp_path / "log.csv",
        MAINTENANCE,
        make_maintenance_event(cost_eur=12.34, downtime_min=5, outcome="Stopgap"),
    )
    run("maintenance-summary --input {folder}")
    assert "12.34" in capsys.readouterr().out
    run(
        "maintenance-summary --input {folder} --sql 'SELECT outcome FROM maintenance_events'"
    )
    assert "Stopgap" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("increment --run 1", "incremental_shift_facts"),
        ("backfill --name fix --first 2026-03-01 --last 2026-03-03", "shift_facts"),
        ("live readings", "live_readings/readings"),
        ("query rolling_line_oee", "results/rolling_line_oee"),
        (
            "query weakest_shifts oee_sync_audit rolling_line_oee",
            "results/rolling_line_oee",
        ),
        ("query clean_readings", "clean_readings"),
    ],
)
def test_jobs_on_stored_feeds(run, tmp_path, command, table):
    write_data(tmp_path / "data", [make_reading(), make_reading()])
    assert run(command + " --data {folder}/data --output {folder}/out") == 0
    assert pq.read_table(tmp_path / "out" / table).num_rows == 1


def test_audit_lists_mismatched_dates_until_backfilled(run, tmp_path, capsys):
    write_data(tmp_path, [make_reading()])
    run("audit --data {folder} --output {folder}/out")
    run(
        "backfill --name fix --first 2026-03-02 --last 2026-03-02 --data {folder} --output {folder}/out"
    )
    run("audit --data {folder} --output {folder}/out")
    assert (
        capsys.readouterr().out == "2026-03-02: 1 rows missing, 0 surplus, 0 changed\n"
    )


def test_merge_and_recover(run, tmp_path, capsys):
    swapped_header = TELEMETRY.header.replace(
        "factory_id,line_id", "line_id,factory_id"
    )
    write_csv(tmp_path / "in/1.csv", TELEMETRY, make_reading())
    write_csv(
        tmp_path / "in/2.csv",
        TELEMETRY,
        make_reading(factory_id="L2", line_id="F1"),
        header=swapped_header,
    )
    run("merge --input {folder}/in --output {folder}")
    run("recover --output {folder}")
    assert "inserted" in capsys.readouterr().out
    assert to_sorted_rows(pq.read_table(tmp_path / "readings"), "line_id") == [("L1",)]
    assert to_sorted_rows(
        pq.read_table(tmp_path / "telemetry_recovered/verdict=loaded"), "line_id"
    ) == [("L2",)]


def test_ingest(run, tmp_path):
    write_csv(tmp_path / "in/1.csv", TELEMETRY, make_reading())
    run("ingest --input {folder}/in --output {folder}")
    assert (
        pq.read_table(
            tmp_path / "telemetry_ingest/telemetry_lines/batch=0/verdict=loaded"
        ).num_rows
        == 1
    )


def test_lists_every_query_with_description(run, capsys):
    run("list-queries")
    assert set(
        re.findall(r"^  (\w+): \S.*\.$", capsys.readouterr().out, re.MULTILINE)
    ) == set(QUERIES)

"""Tests that streaming tables converge to exact results regardless of batching, arrival order and restarts."""

import os
import shutil
import uuid
from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from millwright.functions.columns import present
from millwright.schemas import LONG, MAINTENANCE, TELEMETRY, schema
from millwright.sources.batch_log import MIN_WRITES_TO_COMPACT, BatchLog
from millwright.sources.csv_feeds import stream_lines
from millwright.sources.store import PartitionedTable
from millwright.sources.tables import stream_feed
from millwright.streaming.alerts import LiveVibrationAlerts
from millwright.streaming.breakdowns import LiveBreakdownContext
from millwright.streaming.facts import LiveReadings, LiveShiftFacts, LiveSpend
from millwright.streaming.health import LiveLineStatus
from millwright.streaming.ingest import TelemetryIngest, stream_csv_ingest
from millwright.streaming.windows import LiveSensorWindows
from tests.support import (
    Stop,
    to_arrow_table,
    assert_matches_sql_spec,
    assert_same_rows,
    make_timestamp,
    make_maintenance_event,
    to_csv_line,
    list_files_by_partition,
    make_reading,
    find_rewritten_partitions,
    count_rows_by_file,
    to_sorted_rows,
    create_session_with_shared_dir,
    split_feed_into_batches,
    stopped_at,
    write_csv,
    write_data,
)

JOBS = {
    "stream_clean_readings": (LiveReadings, [TELEMETRY]),
    "stream_shift_facts": (LiveShiftFacts, [TELEMETRY, MAINTENANCE]),
    "stream_maintenance_spend": (LiveSpend, [MAINTENANCE]),
    "stream_sensor_windows": (LiveSensorWindows, [TELEMETRY]),
    "stream_vibration_alerts": (LiveVibrationAlerts, [TELEMETRY]),
    "stream_breakdown_context": (LiveBreakdownContext, [TELEMETRY, MAINTENANCE]),
    "stream_line_status": (LiveLineStatus, [TELEMETRY]),
}


def append_stream_input(data_dir, feed, rows):
    table_dir = data_dir / f"{feed.table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(rows, feed.table_schema), table_dir / f"{uuid.uuid4()}.parquet"
    )


def crash_before_commit(job, *streams):
    """Write a micro-batch, then fail before Spark commits it so that it is replayed on restart."""
    original_apply = job.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise Stop

    with patch.object(job, "apply", apply_then_fail), pytest.raises(
        StreamingQueryException, match=r"support\.Stop"
    ):
        job.catch_up(*streams)


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_and_replayed_batches_match_sql_spec(
    spark, tmp_path, messy_data, name
):
    job_class, feeds = JOBS[name]
    for batch_id in range(3):
        for feed in feeds:
            append_stream_input(
                tmp_path, feed, split_feed_into_batches(messy_data, feed, 3)[batch_id]
            )
        streams = [stream_feed(spark, str(tmp_path), feed) for feed in feeds]
        if batch_id == 1:
            crash_before_commit(job_class(spark, str(tmp_path / "out")), *streams)
        else:
            result_df = job_class(spark, str(tmp_path / "out")).catch_up(*streams)
    assert_matches_sql_spec(result_df, messy_data, name)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name != "stream_line_status"]
)
def test_compaction_preserves_results(spark, tmp_path, messy_data, name):
    job_class, feeds = JOBS[name]
    for batch_id in range(2):
        for feed in feeds:
            append_stream_input(
                tmp_path, feed, split_feed_into_batches(messy_data, feed, 2)[batch_id]
            )
        with patch("millwright.sources.batch_log.MOST_WRITES", 1):
            result_df = job_class(spark, str(tmp_path / "out")).catch_up(
                *(stream_feed(spark, str(tmp_path), f) for f in feeds)
            )
    assert_matches_sql_spec(result_df, messy_data, name)


def test_batch_log_compacts_and_discards_partial_writes(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), "log", schema(id=LONG, day=LONG, batch=LONG), "day"
    )
    for batch_id in [*range(10), 9]:
        BatchLog(table).add(spark.range(3).withColumn("day", F.lit(0)), batch_id)
        assert len(count_rows_by_file(tmp_path / "log")) <= MIN_WRITES_TO_COMPACT

    # Simulate the output of a task that finished just before its job was killed.
    orphaned_task_dir = tmp_path / "log/_temporary/0/task_202603020000_0001_m_000000"
    shutil.copytree(tmp_path / "log/day=0", orphaned_task_dir / "day=1")
    BatchLog(table).add(spark.range(3).withColumn("day", F.lit(0)), 10)
    assert_same_rows(
        table.read().groupBy("batch").count(), [(batch_id, 3) for batch_id in range(11)]
    )


@pytest.mark.parametrize(
    ("name", "most_rows"),
    [
        ("stream_clean_readings", 1),
        ("stream_sensor_windows", 2),
        ("stream_vibration_alerts", 1),
        ("stream_shift_facts", 2 + 2 * 21),
        ("stream_maintenance_spend", 2 + 2 * 21),
    ],
)
def test_late_row_causes_bounded_write_to_one_date_partition(
    spark, tmp_path, name, most_rows
):
    def process_batch(row_specs):
        readings = [
            make_reading(
                make_timestamp(8 + n / 2, day), line_id=line, vibration_mm_s=5.0
            )
            for line, day, n in row_specs
        ]
        events = [
            make_maintenance_event(
                f"{line}/{day}", line_id=line, start_time=make_timestamp(8, day)
            )
            for line, day, n in row_specs
            if not n
        ]
        for feed in feeds:
            append_stream_input(
                tmp_path, feed, readings if feed == TELEMETRY else events
            )
        job_class(spark, str(tmp_path / "out")).catch_up(
            *(stream_feed(spark, str(tmp_path), feed) for feed in feeds)
        )
        return count_rows_by_file(tmp_path / "out")

    job_class, feeds = JOBS[name]
    files_before = process_batch(
        [
            (f"L{line}", day, n)
            for line in range(20)
            for day in range(28)
            for n in range(3)
        ]
    )
    new_file_row_counts = {
        file: row_count
        for file, row_count in process_batch([("new", 3, 0)]).items()
        if file not in files_before
    }
    assert 0 < sum(new_file_row_counts.values()) <= most_rows
    assert {
        file.parent.name for file in new_file_row_counts if "date=" in file.parent.name
    } == {"date=2026-03-05"}


def test_late_reading_merges_alerts_across_days_without_rewriting_old_alerts(
    spark, tmp_path
):
    job = LiveVibrationAlerts(spark, str(tmp_path))
    alerts_dir = tmp_path / "live_vibration_alerts/alerts"

    def process_batch(half_hours, vibration=5.0):
        append_stream_input(
            tmp_path,
            TELEMETRY,
            [
                make_reading(make_timestamp(step / 2), vibration_mm_s=vibration)
                for step in half_hours
            ],
        )
        return to_sorted_rows(
            job.catch_up(stream_feed(spark, str(tmp_path), TELEMETRY)),
            "hits",
            "peak_vibration",
        )

    assert_same_rows(
        process_batch([0, 1, 2, *range(10, 240), 241, 242]), [(3, 5.0), (230, 5.0)]
    )
    files_before = list_files_by_partition(alerts_dir)
    assert_same_rows(process_batch([240, 241], 9.0), [(3, 5.0), (233, 9.0)])
    assert "2026-03-02" not in find_rewritten_partitions(files_before, alerts_dir)


@pytest.mark.parametrize("call", [1, 2])
def test_rescheduled_event_is_removed_from_old_date_after_batch_retry(
    spark, tmp_path, call
):
    job = LiveSpend(spark, str(tmp_path))
    append_stream_input(tmp_path, MAINTENANCE, [make_maintenance_event(cost_eur=5.0)])
    stream = stream_feed(spark, str(tmp_path), MAINTENANCE)
    job.catch_up(stream)
    append_stream_input(
        tmp_path,
        MAINTENANCE,
        [
            make_maintenance_event(
                start_time=make_timestamp(30),
                end_time=make_timestamp(31),
                cost_eur=7.0,
                received_at=make_timestamp(40),
            )
        ],
    )
    with stopped_at(PartitionedTable, "replace", call):
        job.catch_up(stream)
    assert to_sorted_rows(
        job.catch_up(stream), "date", "open_events", "total_cost_eur"
    ) == [(date(2026, 3, 3), 0, 7.0)]


def test_silent_line_recovers_and_last_seen_is_monotonic(spark, tmp_path):
    job = LiveLineStatus(spark, str(tmp_path))

    def process_batch(*rows):
        append_stream_input(tmp_path, TELEMETRY, rows)
        return to_sorted_rows(
            job.catch_up(stream_feed(spark, str(tmp_path), TELEMETRY)),
            "line_id",
            "last_seen",
            "silent",
        )

    assert process_batch(
        make_reading(make_timestamp(1)), make_reading(make_timestamp(4), line_id="L2")
    ) == [("L1", make_timestamp(1), True), ("L2", make_timestamp(4), False)]
    assert process_batch(
        make_reading(make_timestamp(2)), make_reading(make_timestamp(3), line_id="L2")
    ) == [("L1", make_timestamp(2), False), ("L2", make_timestamp(4), False)]


def test_batch_cleans_up_temporary_files(spark, tmp_path):
    session = create_session_with_shared_dir(spark, tmp_path / "shared")
    append_stream_input(tmp_path, MAINTENANCE, [make_maintenance_event()])
    assert (
        LiveSpend(session, str(tmp_path))
        .catch_up(stream_feed(session, str(tmp_path), MAINTENANCE))
        .count()
        == 1
    )
    assert list((tmp_path / "shared").iterdir()) == []


def test_each_file_is_ingested_exactly_once(spark, tmp_path):
    job = TelemetryIngest(spark, str(tmp_path))
    write_csv(
        tmp_path / "in/1.csv",
        TELEMETRY,
        make_reading(make_timestamp(1)),
        make_reading(make_timestamp(2)),
        make_reading(None),
        "short",
    )
    stream = stream_lines(spark, str(tmp_path / "in"))
    job.catch_up(stream)
    write_csv(
        tmp_path / "in/2.csv", TELEMETRY, make_reading(make_timestamp(3)), "short"
    )
    crash_before_commit(job, stream)
    write_csv(
        tmp_path / "in/3.csv",
        TELEMETRY,
        make_reading(make_timestamp(4)),
        header="wrong",
    )

    assert to_sorted_rows(job.catch_up(stream)) == [
        ("1.csv", 4, 1, 1, 2, make_timestamp(1), make_timestamp(2)),
        ("2.csv", 2, 1, 0, 1, make_timestamp(3), make_timestamp(3)),
        ("3.csv", 1, 1, 0, 0, None, None),
    ]
    assert job.loaded().where(present("loaded_at")).count() == 3


def test_file_with_old_modification_time_is_ingested(spark, tmp_path):
    job = TelemetryIngest(spark, str(tmp_path))
    write_csv(tmp_path / "in/new.csv", TELEMETRY, make_reading())
    job.catch_up(stream_lines(spark, str(tmp_path / "in")))
    os.utime(
        write_csv(tmp_path / "in/old.csv", TELEMETRY, make_reading()), (86_400, 86_400)
    )
    assert job.catch_up(stream_lines(spark, str(tmp_path / "in"))).count() == 2


def test_reingesting_archive_loads_only_new_files(spark, tmp_path):
    lines = [TELEMETRY.header, to_csv_line(TELEMETRY, make_reading()), "," * 100_000]
    for file_names in (["a"], ["a"], ["a", "завод" * 40]):
        archive = [
            {"source_file": name, "line_no": n + 1, "raw_line": lines[n]}
            for name in file_names
            for n in range(3)
        ]
        ingest_log_df = stream_csv_ingest(
            spark,
            write_data(tmp_path, archives={TELEMETRY: archive}),
            str(tmp_path / "out"),
        )
        assert to_sorted_rows(
            ingest_log_df, "source_file", "loaded", "quarantined"
        ) == [(name, 1, 1) for name in file_names]
    assert TelemetryIngest(spark, str(tmp_path / "out")).loaded().count() == 2

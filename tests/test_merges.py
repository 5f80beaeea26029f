"""Tests for repeated, out-of-order and interrupted merges of readings, events and roster history."""

from pyspark.sql import functions as F

from millwright.plans.roster import RosterHistory
from millwright.plans.upserts import EventStore, ReadingStore
from millwright.schemas import MAINTENANCE, ROSTER, TELEMETRY, TEXT, extend_schema
from millwright.sources.folders import Folder
from millwright.sources.store import PartitionedTable
from tests.support import (
    assert_matches_sql_spec,
    assert_same_rows,
    make_timestamp,
    make_maintenance_event,
    list_files_by_partition,
    frame,
    make_operator,
    make_reading,
    find_rewritten_partitions,
    to_sorted_rows,
    split_feed_into_batches,
    stopped_at,
)


def test_reading_merge_reports_actions_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    store = ReadingStore(spark, str(tmp_path))
    store.replace_all(
        frame(
            spark,
            [make_reading(make_timestamp(hour), oee=0.5) for hour in (0, 1, 2, 28)],
            TELEMETRY,
        )
    )
    files_before = list_files_by_partition(tmp_path / "readings")
    rows = [(1, 0.5, "a"), (2, 0.9, "a"), (2, None, "b"), (3, 0.1, "a")]
    updates_df = frame(
        spark,
        [
            make_reading(make_timestamp(hour), oee=oee, source_file=file)
            for hour, oee, file in rows
        ],
        extend_schema(TELEMETRY.fields, source_file=TEXT),
    )

    assert_same_rows(
        store.merge(updates_df).select(F.hour("timestamp"), "oee", "action"),
        [
            (0, 0.5, "kept"),
            (1, 0.5, "unchanged"),
            (2, None, "updated"),
            (3, 0.1, "inserted"),
            (4, 0.5, "kept"),
        ],
    )
    assert find_rewritten_partitions(files_before, tmp_path / "readings") == {
        "2026-03-02"
    }
    merged_rows = to_sorted_rows(store.table.read())
    assert set(to_sorted_rows(store.merge(updates_df), "action")) == {
        ("kept",),
        ("unchanged",),
    }
    assert to_sorted_rows(store.table.read()) == merged_rows


def test_event_merge_is_idempotent_and_order_independent(spark, tmp_path, messy_data):
    store = EventStore(spark, str(tmp_path))
    batches = split_feed_into_batches(messy_data, MAINTENANCE, 3)
    for rows in [*batches, batches[0]]:
        store.merge(frame(spark, rows, MAINTENANCE))
    assert_matches_sql_spec(store.read(), messy_data, "upsert_maintenance_events")


def test_merge_interrupted_during_partition_overwrite_loses_no_events(spark, tmp_path):
    store = EventStore(spark, str(tmp_path))
    store.merge(
        frame(
            spark,
            [
                make_maintenance_event("bystander"),
                make_maintenance_event("moved"),
                make_maintenance_event("alone", start_time=None),
            ],
            MAINTENANCE,
        )
    )
    updates = [
        make_maintenance_event(
            event_id,
            start_time=make_timestamp(days=1),
            received_at=make_timestamp(days=2),
        )
        for event_id in ("moved", "alone")
    ]
    with stopped_at(PartitionedTable, "replace"):
        store.merge(frame(spark, updates, MAINTENANCE))
    # Simulate the worst-case failure: a partition's old rows are deleted but the new rows are not yet written.
    store.table.replace(["2026-03-02"], frame(spark, [], store.table.schema))

    store.merge(
        frame(
            spark,
            [make_maintenance_event("next", start_time=make_timestamp(days=3))],
            MAINTENANCE,
        )
    )

    assert to_sorted_rows(store.read(), "event_id", "start_time") == [
        ("alone", make_timestamp(days=1)),
        ("bystander", make_timestamp(8)),
        ("moved", make_timestamp(days=1)),
        ("next", make_timestamp(days=3)),
    ]


def test_event_merge_scans_only_affected_partitions(spark, tmp_path):
    store = EventStore(spark, str(tmp_path))
    store.merge(
        frame(
            spark,
            [
                make_maintenance_event(f"E{day}", start_time=make_timestamp(days=day))
                for day in range(3)
            ],
            MAINTENANCE,
        )
    )
    # Add a corrupt file so that any scan of the last date partition fails.
    (tmp_path / "current_events/date=2026-03-04/part-damaged.parquet").write_text(
        "not Parquet"
    )
    store.merge(
        frame(
            spark,
            [
                make_maintenance_event(
                    "E0",
                    start_time=make_timestamp(days=1),
                    received_at=make_timestamp(days=5),
                )
            ],
            MAINTENANCE,
        )
    )
    assert to_sorted_rows(
        store.table.read(["2026-03-02", "2026-03-03"]).select(F.day("date"))
    ) == [(3,), (3,)]


def test_recovery_ignores_incomplete_journal(spark, tmp_path):
    store = EventStore(spark, str(tmp_path))
    store.merge(frame(spark, [make_maintenance_event("first")], MAINTENANCE))
    with stopped_at(Folder, "write_note"):
        store.merge(frame(spark, [make_maintenance_event("second")], MAINTENANCE))
    store.table.recover()
    assert to_sorted_rows(store.read(), "event_id") == [("first",)]


def test_late_arriving_export_splits_scd2_version_spanning_unchanged_exports(
    spark, tmp_path
):
    history = RosterHistory(spark, str(tmp_path), buckets=1)
    unchanged_rows = [
        make_operator(
            team="A", received_at=make_timestamp(days=day), name=f"untracked {day}"
        )
        for day in (0, 4)
    ]
    history.merge(
        frame(
            spark,
            [*unchanged_rows, make_operator("O2", received_at=make_timestamp())],
            ROSTER,
        )
    )
    assert history.read().count() == 2

    for _ in range(2):
        history.merge(
            frame(
                spark,
                [make_operator(team="B", received_at=make_timestamp(days=2))],
                ROSTER,
            )
        )
    assert to_sorted_rows(
        history.read(),
        "operator_id",
        "version",
        "team",
        "valid_from",
        "valid_to",
        "is_current",
    ) == [
        ("O1", 1, "A", make_timestamp(), make_timestamp(days=2), False),
        ("O1", 2, "B", make_timestamp(days=2), make_timestamp(days=4), False),
        ("O1", 3, "A", make_timestamp(days=4), None, True),
        ("O2", 1, None, make_timestamp(), None, True),
    ]

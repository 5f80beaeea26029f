"""Tests for key validation, deduplication, and the derived OEE and calendar columns."""

import logging
from datetime import date

import pytest

from millwright.facts.readings import clean, clean_readings, with_calendar_columns
from millwright.operators.versions import current_readings, keep_latest
from millwright.schemas import OEE_FACTORS, READING_KEY, TELEMETRY
from millwright.sources.tables import read_feed
from tests.support import (
    assert_same_rows,
    make_timestamp,
    frame,
    make_reading,
    to_sorted_rows,
    create_session,
    write_data,
)


@pytest.fixture(params=["1", "8"], ids=["by_line_day", "hot_key"])
def session(request, spark):
    """Cover both deduplication strategies. With a single shuffle partition, no key is treated as hot."""
    return create_session(spark, {"spark.sql.shuffle.partitions": request.param})


def test_removes_exact_duplicates_and_keeps_distinct_keys(session):
    rows = [
        make_reading(make_timestamp(1)),
        make_reading(make_timestamp(1)),
        make_reading(make_timestamp(2)),
        make_reading(make_timestamp(1), line_id="L2"),
        make_reading(make_timestamp(1), line_id="l1"),
    ]
    assert current_readings(frame(session, rows, TELEMETRY)).count() == 4


def test_keeps_latest_received_row_including_nulls(session):
    rows = [
        make_reading(produced_qty=90, oee=0.9),
        make_reading(produced_qty=10, received_at=make_timestamp(days=2)),
    ]
    assert to_sorted_rows(
        current_readings(frame(session, rows, TELEMETRY)), "produced_qty", "oee"
    ) == [(10, None)]


def test_breaks_ties_in_schema_order_including_unselected_columns(session):
    rows = [
        make_reading(shift=None, oee=0.9),
        make_reading(shift="Late", oee=0.1),
        make_reading(shift="Early", oee=0.5),
    ]
    for ordered_rows in (rows, rows[::-1]):
        assert to_sorted_rows(
            current_readings(frame(session, ordered_rows, TELEMETRY), "oee"), "oee"
        ) == [(0.1,)]


def test_drops_null_keys_and_keeps_empty_strings(session):
    rows = [
        make_reading(None),
        make_reading(factory_id=None),
        make_reading(line_id=None),
        make_reading(line_id=""),
    ]
    assert to_sorted_rows(
        current_readings(frame(session, rows, TELEMETRY)), "line_id"
    ) == [("",)]


def test_telemetry_without_audit_timestamp_is_ordered_by_values(session):
    telemetry_df = frame(
        session,
        [make_reading(produced_qty=1), make_reading(produced_qty=2)],
        TELEMETRY.fields,
    )
    assert to_sorted_rows(clean(telemetry_df, order_by=[]), "produced_qty") == [(2,)]


def test_keep_latest_rejects_ordering_by_key_column(spark):
    with pytest.raises(ValueError, match="cannot order"):
        keep_latest(frame(spark, [], TELEMETRY), READING_KEY, ["timestamp"])


def test_recomputes_oee_and_preserves_reported_value(spark):
    factors = [
        (0.5, 1.2, 0.5),
        (1.0, 1.5, 1.0),
        (None, 1.21, 1.0),
        (1.0, None, 1.0),
        (1.0, 1.0, None),
    ]
    rows = [
        make_reading(
            make_timestamp(hour), oee=0.7, **dict(zip(OEE_FACTORS, values, strict=True))
        )
        for hour, values in enumerate(factors)
    ]
    assert_same_rows(
        clean(frame(spark, rows, TELEMETRY)).select(
            "hour", "oee", "oee_calculated", "is_high_performance"
        ),
        [
            (0, 0.7, 0.3, False),
            (1, 0.7, 1.5, True),
            (2, 0.7, 0.0, True),
            (3, 0.7, 0.0, False),
            (4, 0.7, 0.0, False),
        ],
    )


def test_day_of_week_starts_on_sunday(spark):
    telemetry_df = frame(
        spark,
        [
            make_reading(make_timestamp(minutes=-1)),
            make_reading(make_timestamp()),
            make_reading(make_timestamp(12, days=5)),
        ],
        TELEMETRY,
    )
    assert to_sorted_rows(
        with_calendar_columns(telemetry_df), "date", "hour", "day_of_week"
    ) == [
        (date(2026, 3, 1), 23, 1),
        (date(2026, 3, 2), 0, 2),
        (date(2026, 3, 7), 12, 7),
    ]


def test_cleaning_is_idempotent(session, messy_data):
    cleaned_df = clean(read_feed(session, messy_data, TELEMETRY))
    assert clean(cleaned_df).columns == cleaned_df.columns
    assert_same_rows(clean(cleaned_df), cleaned_df)


def test_cleaning_logs_duplicate_and_high_performance_counts(spark, tmp_path, caplog):
    rows = [
        make_reading(performance=1.3),
        make_reading(performance=1.3),
        make_reading(),
        make_reading(make_timestamp(1)),
        make_reading(None),
    ]
    with caplog.at_level(logging.INFO, "millwright"):
        clean_readings(spark, write_data(tmp_path, rows))
    assert "2 duplicate readings removed" in caplog.text
    assert "1 of 2 readings show high performance" in caplog.text

"""Tests for CSV loading. The malformed lines are synthetic."""

import csv
import gzip
import random
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from millwright.maintenance.summary import summarize_files
from millwright.plans.loads import (
    RejectedDelivery,
    load_feeds,
    recover_reordered_files,
    recover_reordered_telemetry,
    validate_feeds,
)
from millwright.schemas import MAINTENANCE, TELEMETRY
from millwright.sources.archives import ARCHIVE_SCHEMA, restore_files
from millwright.sources.csv_feeds import (
    BAD_CELL,
    BAD_HEADER,
    CELL_COUNT,
    NULL_KEY,
    read_lenient,
)
from tests.support import (
    assert_matches_sql_spec,
    assert_same_rows,
    make_maintenance_event,
    to_csv_line,
    to_sorted_rows,
    create_session,
    run_sql_spec,
    write_csv,
    write_data,
)

VALID_CSV_LINE = to_csv_line(
    MAINTENANCE,
    make_maintenance_event(parts_used="A,B", reason=" back\\slash ", cost_eur=-1.5),
)


def load_maintenance_feed(spark, tmp_path, strict=False):
    return load_feeds(
        spark, {MAINTENANCE: str(tmp_path / "in")}, str(tmp_path / "out"), strict
    )[MAINTENANCE]


def test_lines_are_loaded_or_quarantined_with_first_matching_reason(spark, tmp_path):
    rejected_lines = {
        VALID_CSV_LINE + ",": CELL_COUNT,
        "E2,F1": CELL_COUNT,
        " ": CELL_COUNT,
        MAINTENANCE.header: BAD_CELL,
        to_csv_line(
            MAINTENANCE, make_maintenance_event(None, cost_eur="NaN")
        ): BAD_CELL,
        to_csv_line(
            MAINTENANCE, make_maintenance_event(next_due_date="2026-02-30")
        ): BAD_CELL,
        to_csv_line(MAINTENANCE, make_maintenance_event(downtime_min=2**31)): BAD_CELL,
        to_csv_line(MAINTENANCE, make_maintenance_event(None)): NULL_KEY,
    }
    write_csv(
        tmp_path / "in/a b+c%.csv",
        MAINTENANCE,
        VALID_CSV_LINE,
        "",
        *rejected_lines,
        VALID_CSV_LINE,
    )
    write_csv(
        tmp_path / "in/late/upper.csv",
        MAINTENANCE,
        VALID_CSV_LINE,
        "x",
        header=MAINTENANCE.header.upper(),
    )

    for _ in range(2):
        result = load_maintenance_feed(spark, tmp_path)
        assert to_sorted_rows(
            result.rows, "parts_used", "reason", "cost_eur", "outcome", "source_file"
        ) == 2 * [("A,B", " back\\slash ", -1.5, None, "a b+c%.csv")]
        assert_same_rows(
            result.quarantine.select("raw_line", "reason"),
            [*rejected_lines.items(), (VALID_CSV_LINE, BAD_HEADER), ("x", BAD_HEADER)],
        )
        assert (result.loaded, result.malformed, result.null_key) == (2, 9, 1)


def test_loaded_rows_include_source_file_and_load_timestamp(spark, tmp_path):
    write_csv(tmp_path / "in/a.csv", MAINTENANCE, VALID_CSV_LINE)
    started_at = datetime.now(UTC).replace(tzinfo=None)
    load_maintenance_feed(spark, tmp_path, strict=True)
    (row,) = pq.read_table(
        tmp_path / "out/maintenance_lines/verdict=loaded"
    ).to_pylist()
    assert row["source_file"] == "a.csv"
    assert started_at <= row["loaded_at"] <= datetime.now(UTC).replace(tzinfo=None)


def test_header_is_detected_once_per_file_across_input_splits(spark, tmp_path):
    session = create_session(spark, {"spark.sql.files.maxPartitionBytes": "400"})
    write_csv(
        tmp_path / "in/right.csv",
        MAINTENANCE,
        *[VALID_CSV_LINE, MAINTENANCE.header] * 12,
    )
    write_csv(
        tmp_path / "in/wrong.csv",
        MAINTENANCE,
        *[MAINTENANCE.header, VALID_CSV_LINE] * 6,
        header="event_id",
    )
    assert_same_rows(
        load_maintenance_feed(session, tmp_path).quarantine.groupBy("reason").count(),
        [(BAD_CELL, 12), (BAD_HEADER, 12)],
    )
    assert to_sorted_rows(
        validate_feeds(session, {MAINTENANCE: str(tmp_path / "in")})
    ) == [
        ("maintenance", "right.csv", True, 24, 12, False),
        ("maintenance", "wrong.csv", False, 12, 6, False),
    ]


def test_load_supports_bom_crlf_and_gzip(spark, tmp_path):
    (tmp_path / "in").mkdir()
    content = f"{MAINTENANCE.header}\r\n{VALID_CSV_LINE}\r\n"
    (tmp_path / "in/a.csv").write_bytes(content.encode("utf-8-sig"))
    (tmp_path / "in/b.csv.gz").write_bytes(gzip.compress(content.encode()))
    assert load_maintenance_feed(spark, tmp_path, strict=True).loaded == 2


@pytest.mark.parametrize(
    ("header", "line"), [("id", VALID_CSV_LINE), (None, VALID_CSV_LINE + "soon")]
)
def test_strict_load_with_invalid_file_writes_nothing(spark, tmp_path, header, line):
    write_csv(tmp_path / "in/fine.csv", MAINTENANCE, VALID_CSV_LINE)
    write_csv(tmp_path / "in/bad.csv", MAINTENANCE, line, header=header)
    with pytest.raises(RejectedDelivery, match=r"bad\.csv$"):
        load_maintenance_feed(spark, tmp_path, strict=True)
    assert not (tmp_path / "out").exists()


def test_files_restored_in_chunks_load_like_unsplit_files(spark, tmp_path, messy_data):
    archive_df = spark.read.parquet(f"{messy_data}/maintenance_csv.parquet")
    restore_files(archive_df, str(tmp_path / "in"), lines_per_piece=7)
    result = load_maintenance_feed(spark, tmp_path)
    assert_matches_sql_spec(result.rows, messy_data, "load_maintenance_csv")
    expected_quarantine = to_sorted_rows(run_sql_spec(messy_data, "csv_quarantine"))
    assert_same_rows(
        result.quarantine,
        [row for row in expected_quarantine if row[0] == "maintenance"],
    )
    assert_matches_sql_spec(
        summarize_files(spark, str(tmp_path / "in")),
        messy_data,
        "maintenance_csv_summary",
    )


def permute_csv_fields(record):
    """Reorder the fields of an archived telemetry line, using one permutation per source file."""
    fields = next(csv.reader([record["raw_line"]]))
    random.Random(record["source_file"]).shuffle(fields)
    return record | {
        "raw_line": ",".join(
            f'"{field}"' if "," in field else field for field in fields
        )
    }


def test_recovery_handles_any_column_order(spark, tmp_path, any_data):
    archive = pq.read_table(f"{any_data}/telemetry_csv.parquet").to_pylist()
    valid_header_files = {
        line["source_file"]
        for line in archive
        if (line["line_no"], line["raw_line"]) == (1, TELEMETRY.header)
    }
    permuted_lines = [
        permute_csv_fields(line)
        for line in archive
        if line["source_file"] in valid_header_files
    ]
    recovered_df = recover_reordered_telemetry(
        spark, write_data(tmp_path, archives={TELEMETRY: permuted_lines})
    )
    assert_matches_sql_spec(recovered_df, any_data, "load_telemetry_csv")


def test_recovery_requires_exact_column_names_and_preserves_load_output(
    spark, tmp_path
):
    swapped_header = MAINTENANCE.header.replace(
        "factory_id,line_id", "line_id,factory_id"
    )
    headers = {
        "right": MAINTENANCE.header,
        "swapped": swapped_header,
        "upper": swapped_header.upper(),
        "doubled": swapped_header.replace("factory_id", "line_id"),
        "longer": swapped_header + ",note",
    }
    for name, header in headers.items():
        write_csv(
            tmp_path / f"in/{name}",
            MAINTENANCE,
            VALID_CSV_LINE,
            VALID_CSV_LINE + ",",
            "E2,L1",
            header,
            header=header,
        )
    load_result = load_maintenance_feed(spark, tmp_path)

    for _ in range(2):
        recovered_df = recover_reordered_files(
            spark, MAINTENANCE, str(tmp_path / "out")
        )
        assert to_sorted_rows(
            recovered_df, "source_file", "factory_id", "parts_used"
        ) == [("swapped", "L1", "A,B")]
    assert (load_result.rows.count(), load_result.quarantine.count()) == (1, 19)


def test_lenient_read_keeps_parsable_fields_and_registers_view(spark, tmp_path):
    lines = [
        "short,F1",
        VALID_CSV_LINE + ",extra",
        make_maintenance_event("unfit", downtime_min="1.5", cost_eur=3),
    ]
    summarize_files(
        spark,
        write_csv(tmp_path / "a.csv", MAINTENANCE, *lines, header="anything"),
        view="bookings",
    )
    assert_same_rows(
        spark.sql("SELECT event_id, downtime_min, cost_eur FROM bookings"),
        [("short", None, None), ("E1", None, -1.5), ("unfit", None, 3.0)],
    )


@pytest.mark.parametrize(
    "surplus", ["," * 100_000, ',a"b,"c""' * 50_000, ',"' + "," * 100_000], ids=len
)
def test_very_wide_lines_do_not_fail_the_job(spark, tmp_path, surplus):
    wide_line = VALID_CSV_LINE + surplus
    long_field_line = to_csv_line(
        MAINTENANCE, make_maintenance_event("E2", parts_used="A," * 100_000)
    )
    write_csv(tmp_path / "in/a.csv", MAINTENANCE, wide_line, long_field_line)
    write_csv(tmp_path / "in/b.csv", MAINTENANCE, VALID_CSV_LINE, header=wide_line)

    result = load_maintenance_feed(spark, tmp_path)
    assert to_sorted_rows(result.rows, "event_id", "parts_used") == [
        ("E2", "A," * 100_000)
    ]
    assert_same_rows(
        result.quarantine.select("raw_line", "reason"),
        [(wide_line, CELL_COUNT), (VALID_CSV_LINE, BAD_HEADER)],
    )
    validation_df = validate_feeds(spark, {MAINTENANCE: str(tmp_path / "in")})
    assert to_sorted_rows(
        validation_df, "source_file", "data_lines", "malformed_lines"
    ) == [("a.csv", 2, 1), ("b.csv", 1, 0)]
    lenient_df = read_lenient(spark, str(tmp_path / "in"), MAINTENANCE)
    assert to_sorted_rows(lenient_df, "event_id", "cost_eur") == [
        ("E1", -1.5),
        ("E1", -1.5),
        ("E2", None),
    ]


def test_restore_supports_arbitrary_file_names(spark, tmp_path):
    names = [
        "Нижегородский-сборочный-завод-" * 7 + ".csv",
        "工場🏭" * 2000,
        "../a/b %2F+.csv",
        "_hidden",
        "",
    ]
    lines = [
        (name, line_no, line)
        for name in names
        for line_no, line in enumerate([MAINTENANCE.header, VALID_CSV_LINE], 1)
    ]
    restore_files(
        spark.createDataFrame(lines, ARCHIVE_SCHEMA), str(tmp_path / "in/a b%")
    )
    assert_same_rows(
        load_maintenance_feed(spark, tmp_path).rows.select("source_file"),
        [(name,) for name in names],
    )

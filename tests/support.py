"""Helpers for building small test inputs and comparing results regardless of row order."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millwright.operators.lookups import BROADCAST_BYTES_CONF
from millwright.schemas import FEEDS, MAINTENANCE, ROSTER, TELEMETRY, Feed
from millwright.sources.archives import ARCHIVE_SCHEMA
from millwright.sources.folders import CHECKPOINT_DIR_CONF
from millwright.sql_specs import resolve_sql

MONDAY = datetime(2026, 3, 2)
NO_BROADCAST_SETTINGS = {
    BROADCAST_BYTES_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class Stop(Exception):
    """Raised to simulate a killed job."""


def create_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def create_session_with_shared_dir(
    spark: SparkSession, shared_dir: Path
) -> SparkSession:
    """Create a session with a shared checkpoint directory configured, as on a cluster."""
    settings = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        CHECKPOINT_DIR_CONF: str(shared_dir),
    }
    return create_session(spark, settings)


@contextmanager
def stopped_at(owner: object, method: str, call: int = 1) -> Iterator[None]:
    """Raise ``Stop`` in place of the given call to a method, and assert that it aborts the enclosed block."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) == call:
            raise Stop
        return original(*args, **kwargs)

    with patch.object(owner, method, inject_failure), pytest.raises(
        (Stop, StreamingQueryException)
    ) as exc_info:
        yield
    assert isinstance(exc_info.value, Stop) or "tests.support.Stop" in str(
        exc_info.value
    )


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every action run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_recent_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().takeRight(100)
        return [executions.apply(index) for index in range(executions.size())]

    previous_ids = {execution.executionId() for execution in get_recent_executions()}
    yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution in get_recent_executions()
        if execution.executionId() > max(previous_ids, default=-1)
    ]


def count_rows_by_file(directory: Path) -> dict[Path, int]:
    return {
        file: pq.read_metadata(file).num_rows
        for file in directory.rglob("part-*.parquet")
    }


def list_files_by_partition(table_path: Path) -> dict[str, set[str]]:
    """Return the data file names in each partition. Every write generates new file names."""
    return {
        partition_dir.name.split("=")[1]: {
            file.name for file in partition_dir.glob("*.parquet")
        }
        for partition_dir in table_path.glob("*=*")
    }


def find_rewritten_partitions(
    files_before: Mapping[str, set[str]], table_path: Path
) -> set[str]:
    return {
        partition
        for partition, files in list_files_by_partition(table_path).items()
        if files != files_before.get(partition)
    }


def make_timestamp(hours: float = 0, days: int = 0, **kwargs: float) -> datetime:
    """Return a timestamp offset from midnight on ``MONDAY``."""
    return MONDAY + timedelta(days=days, hours=hours, **kwargs)


def make_reading(timestamp: datetime | None = MONDAY, **overrides) -> dict:
    return {
        "timestamp": timestamp,
        "factory_id": "F1",
        "line_id": "L1",
        "received_at": make_timestamp(days=1),
        **overrides,
    }


def make_maintenance_event(event_id: str | None = "E1", **overrides) -> dict:
    base_fields = {"factory_id": "F1", "line_id": "L1", "start_time": make_timestamp(8)}
    return {
        "event_id": event_id,
        **base_fields,
        "received_at": make_timestamp(days=1),
        **overrides,
    }


def make_operator(operator_id: str | None = "O1", **overrides) -> dict:
    return {
        "operator_id": operator_id,
        "received_at": make_timestamp(days=-7),
        **overrides,
    }


def to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from dictionaries, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | Feed
) -> DataFrame:
    schema = schema.table_schema if isinstance(schema, Feed) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def to_csv_line(feed: Feed, row: Mapping) -> str:
    cells = ("" if row.get(name) is None else str(row[name]) for name in feed.columns)
    return ",".join(f'"{cell}"' if "," in cell else cell for cell in cells)


def write_csv(
    path: Path, feed: Feed, *lines: Mapping | str, header: str | None = None
) -> str:
    """Write a source CSV file from row mappings and raw lines."""
    csv_lines = [
        line if isinstance(line, str) else to_csv_line(feed, line) for line in lines
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join([feed.header if header is None else header, *csv_lines]) + "\n",
        encoding="utf-8",
    )
    return str(path)


def write_data(
    data_dir: Path,
    telemetry: Iterable[Mapping] = (),
    maintenance: Iterable[Mapping] = (),
    roster: Iterable[Mapping] = (),
    archives: Mapping[Feed, Iterable[Mapping]] | None = None,
) -> str:
    """Write a complete data directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for feed, rows in (
        (TELEMETRY, telemetry),
        (MAINTENANCE, maintenance),
        (ROSTER, roster),
    ):
        pq.write_table(
            to_arrow_table(rows, feed.table_schema), data_dir / f"{feed.table}.parquet"
        )
        pq.write_table(
            to_arrow_table((archives or {}).get(feed, ()), ARCHIVE_SCHEMA),
            data_dir / f"{feed.name}_csv.parquet",
        )
    return str(data_dir)


def split_feed_into_batches(
    data_dir: str, feed: Feed, num_batches: int
) -> list[list[dict]]:
    """Split a stored feed into batches round-robin, ignoring when its rows were received."""
    rows = pq.read_table(f"{data_dir}/{feed.table}.parquet").to_pylist()
    return [rows[index::num_batches] for index in range(num_batches)]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a data directory."""
    with duckdb.connect() as connection:
        for table in (
            name for feed in FEEDS for name in (feed.table, f"{feed.name}_csv")
        ):
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return pa.table(connection.sql(statement))


def run_sql_spec(data_dir: str, spec_name: str) -> pa.Table:
    """Run one of the library's SQL specs and return the result."""
    return run_sql(data_dir, resolve_sql(spec_name))


def to_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence], *columns: str
) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(
            *(result[name].to_pylist() for name in columns or result.column_names),
            strict=True,
        )
    return sorted(map(tuple, result), key=_row_sort_key)


def rows_match(
    actual_row: Sequence, expected_row: Sequence, tolerance: float = 1e-9
) -> bool:
    """Return whether two rows are equal, comparing floats within ``tolerance``."""
    return all(
        (
            math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
            if isinstance(actual, float) and expected is not None
            else actual == expected
        )
        for actual, expected in zip(actual_row, expected_row, strict=True)
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, counting duplicates and comparing floats within ``tolerance``."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert rows_match(
            actual_row, expected_row, tolerance
        ), f"found  {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql_spec(
    result_df: DataFrame, data_dir: str, spec_name: str
) -> None:
    """Assert that the result has the same columns, types and rows as the named SQL spec."""
    actual = result_df.toArrow()
    expected = run_sql_spec(data_dir, spec_name)
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"found  {actual_schema}\nwanted {expected_schema}"
    assert_same_rows(actual, expected)


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that rounding errors cannot reorder rows that have a key."""
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_values,
        [value is None for value in row],
        [value for value in row if isinstance(value, float)],
    )

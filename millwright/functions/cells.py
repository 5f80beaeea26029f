"""Parse raw CSV lines into cells and cast them to their column types.

Spark's typed CSV reader is too permissive here: it accepts ``NaN`` and ``1d`` as numbers and a bare date
as a timestamp, and it validates only the columns that a query selects. Cells are read as strings instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from millwright.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    TEXT,
    TIME,
    Feed,
    extend_schema,
    schema,
)

# Standard CSV: a quote is escaped by doubling it, and a backslash is an ordinary character.
CSV_DIALECT = {"escape": '"'}
CORRUPT_RECORD_FIELD = "_miscounted"

# Spark's CSV parser fails the job at 20,480 columns. Lines up to this length cannot reach that limit.
SHORT_LINE_BYTES = 16_384
QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'

# Regex that a cell must match, by column data type.
CELL_PATTERNS = {
    INT: r"[-+]?\d+",
    DOUBLE: r"[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d{1,2})?",
    DATE: r"(?!0000)\d{4}-\d\d-\d\d",
    TIME: r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    BOOLEAN: r"(?i:true|false)",
}


def build_string_schema(feed: Feed) -> StructType:
    """Return the feed's schema with every column typed as a string."""
    return schema(**dict.fromkeys(feed.columns, TEXT))


def parse_csv_line(line: Column, feed: Feed) -> Column:
    """Parse a CSV line into a struct of strings, setting ``CORRUPT_RECORD_FIELD`` if the cell count is wrong."""
    csv_schema = extend_schema(
        build_string_schema(feed), **{CORRUPT_RECORD_FIELD: TEXT}
    )
    bounded_line = F.when(F.octet_length(line) <= SHORT_LINE_BYTES, line).otherwise(
        _truncate_cells(line, len(csv_schema))
    )
    return F.from_csv(
        bounded_line,
        csv_schema.simpleString(),
        {**CSV_DIALECT, "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD},
    )


def cast_cell(cell: Column, data_type: DataType) -> Column:
    """Cast a cell to ``data_type``, returning null if it is empty or invalid. String columns pass through unchanged."""
    if data_type == TEXT:
        return cell
    return F.when(
        cell.rlike(rf"\A{CELL_PATTERNS[data_type]}\z"), cell.try_cast(data_type)
    )


def _truncate_cells(line: Column, max_cells: int) -> Column:
    """Truncate a line to ``max_cells`` cells, escaping stray quotes so that a parser cannot split it into more."""

    def quote_if_malformed(cell: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(
            cell.rlike(rf'\A(?:{QUOTED_CELL_PATTERN}|[^"]*+)\z'), cell
        ).otherwise(quoted)

    cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({QUOTED_CELL_PATTERN}|[^,]*+),")
    )
    return F.array_join(
        F.transform(F.slice(cells, 1, max_cells), quote_if_malformed), ","
    )

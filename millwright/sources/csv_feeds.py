"""Read source CSV files with line-level validation, file-level validation or lenient parsing.

Files are read as splittable text, so a single large file is processed in parallel like any other input.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.cells import CORRUPT_RECORD_FIELD, parse_csv_line, cast_cell
from millwright.functions.columns import any_of, null_to_false, present
from millwright.operators.lookups import join_lookup
from millwright.schemas import FEEDS, TEXT, Feed
from millwright.sources.archives import with_source_file
from millwright.sources.tables import BATCH_BYTES, build_file_stream_reader

# Line rejection reasons, in order of precedence.
BAD_HEADER = "bad_header"
CELL_COUNT = "cell_count"
BAD_CELL = "bad_cell"
NULL_KEY = "null_key"


def resolve_feed_paths(
    input_dir: str, feeds: Sequence[Feed] = FEEDS, **names: str
) -> dict[Feed, str]:
    """Map each feed to its input path: the file, folder or glob in ``names``, or a subfolder named after the feed."""
    return {feed: f"{input_dir}/{names.get(feed.name, feed.name)}" for feed in feeds}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines and their file metadata from a file, folder or glob."""
    return _with_file_metadata(spark.read.text(path, recursiveFileLookup=True))


def stream_lines(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream lines from a landing folder that receives complete files, with the same columns as ``read_lines``."""
    return _with_file_metadata(
        build_file_stream_reader(spark, batch_bytes).text(
            folder, recursiveFileLookup=True
        )
    )


def read_lenient(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Parse data lines by position, ignoring the header and extra cells. Invalid or missing cells become null."""
    # The CSV reader is only used to skip headers. A delimiter that appears in no file keeps the lines unsplit.
    line_reader = spark.read.schema("raw_line string").options(
        sep=uuid.uuid4().hex, quote="", header=True
    )
    lines = line_reader.csv(path, recursiveFileLookup=True)
    typed_columns = (
        cast_cell(F.col("cells")[field.name], field.dataType).alias(field.name)
        for field in feed.fields
    )
    return lines.select(parse_csv_line(F.col("raw_line"), feed).alias("cells")).select(
        *typed_columns
    )


def parse_lines(
    lines: DataFrame, feed: Feed, layout_column: str | None = None
) -> DataFrame:
    """Parse ``raw_line`` into the feed's typed columns and add ``defect``, which is null for valid lines.

    Cells follow the feed's column order unless ``layout_column`` gives an array of column names for each line.
    """
    positional_cells = F.col("_split")
    cells = F.col("_cells")
    typed_columns = {
        field.name: cast_cell(cells[field.name], field.dataType)
        for field in feed.fields
    }
    non_string_columns = [field.name for field in feed.fields if field.dataType != TEXT]
    rejection_reason = (
        F.when(positional_cells[CORRUPT_RECORD_FIELD].isNotNull(), CELL_COUNT)
        .when(
            any_of(
                cells[name].isNotNull() & F.col(name).isNull()
                for name in non_string_columns
            ),
            BAD_CELL,
        )
        .when(~present(*feed.key), NULL_KEY)
    )
    cells_by_name = (
        _map_cells_by_name(positional_cells, feed, layout_column)
        if layout_column
        else positional_cells
    )
    parsed = lines.withColumn(
        "_split", parse_csv_line(F.col("raw_line"), feed)
    ).withColumn("_cells", cells_by_name)
    return (
        parsed.withColumns(typed_columns)
        .withColumn("defect", rejection_reason)
        .drop("_split", "_cells")
    )


def validate_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse and validate non-empty lines, rejecting every line of a file with an invalid header.

    A task cannot distinguish a file's first line from a later duplicate, so all occurrences are rejected,
    each with a unique ID in ``header_copy``. Materialize the result before applying ``drop_headers``.
    """
    line = F.col("raw_line")
    files = (
        _with_position(lines.where("in_first_split"))
        .groupBy("path")
        .agg(
            _first_line_value(line == feed.header).alias("header_ok"),
            _first_line_value(F.xxhash64(line)).alias("first_line_hash"),
        )
    )
    return parse_lines(
        join_lookup(lines.where(line != ""), with_source_file(files), ["path"]), feed
    ).select(
        *feed.columns,
        "source_file",
        "path",
        "raw_line",
        F.when(F.col("header_ok"), F.col("defect"))
        .otherwise(BAD_HEADER)
        .alias("defect"),
        F.when(
            F.xxhash64(line) == F.col("first_line_hash"),
            F.monotonically_increasing_id(),
        ).alias("header_copy"),
    )


def drop_headers(rejected: DataFrame) -> DataFrame:
    """Drop each file's first line from the lines rejected by ``validate_lines``, keeping headers repeated mid-file."""
    headers = rejected.where(present("header_copy"))
    first_headers = headers.groupBy("path").agg(
        F.min("header_copy").alias("header_copy")
    )
    return rejected.where(~present("header_copy")).unionByName(
        headers.join(first_headers, "header_copy", "anti")
    )


def revalidate_reordered_lines(rejected: DataFrame, feed: Feed) -> DataFrame:
    """Revalidate rejected lines by column name for files that have the expected columns in a different order."""
    column_names = F.split("raw_line", ",")
    lines = rejected.where(F.col("defect") == BAD_HEADER).select(
        "source_file", "path", "raw_line", "header_copy"
    )
    headers = lines.where(
        present("header_copy")
        & (F.sort_array(column_names) == F.lit(sorted(feed.columns)))
    )
    layouts = headers.select("path", column_names.alias("layout")).distinct()
    data_lines = join_lookup(lines.where(~present("header_copy")), layouts, ["path"])
    return parse_lines(data_lines, feed, "layout").drop("layout")


def validate_files(lines: DataFrame, feed: Feed) -> DataFrame:
    """Validate each source file in a single scan, accepting those with a valid header and no malformed lines."""
    is_non_empty = F.col("raw_line") != ""
    is_malformed = is_non_empty & null_to_false(
        F.col("defect").isin(CELL_COUNT, BAD_CELL)
    )

    def count_excluding_header(condition: Column) -> Column:
        return F.count_if(condition) - _first_line_value(condition).cast("long")

    chunk_stats = (
        parse_lines(_with_position(lines), feed)
        .groupBy("path")
        .agg(
            _first_line_value(F.col("raw_line") == feed.header).alias("header_ok"),
            count_excluding_header(is_non_empty).alias("data_lines"),
            count_excluding_header(is_malformed).alias("malformed_lines"),
        )
    )
    file_stats = (
        with_source_file(chunk_stats)
        .frame.groupBy("source_file")
        .agg(
            F.bool_and("header_ok").alias("header_ok"),
            F.sum("data_lines").alias("data_lines"),
            F.sum("malformed_lines").alias("malformed_lines"),
        )
    )
    is_accepted = F.col("header_ok") & (F.col("malformed_lines") == 0)
    return file_stats.select(
        F.lit(feed.name).alias("feed"), "*", is_accepted.alias("accepted")
    )


def _map_cells_by_name(cells: Column, feed: Feed, layout_column: str) -> Column:
    """Map each name in ``layout_column`` to the cell at the same position."""
    return F.map_from_arrays(
        layout_column, F.array(*(cells[name] for name in feed.columns))
    )


def _with_file_metadata(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("_metadata.file_path").alias("path"),
        (F.col("_metadata.file_block_start") == 0).alias("in_first_split"),
        F.col("value").alias("raw_line"),
    )


def _with_position(lines: DataFrame) -> DataFrame:
    """Add an increasing ``position`` to lines in each file's first split, which a single task reads in order."""
    numbered = lines.withColumn("position", F.monotonically_increasing_id())
    return numbered.withColumn(
        "position", F.when(F.col("in_first_split"), F.col("position"))
    )


def _first_line_value(value: Column) -> Column:
    return F.min_by(value, "position")

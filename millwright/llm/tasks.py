"""Helpers for running NumPy and Arrow code inside Spark tasks on size-bounded chunks of text."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millwright.llm.rows import with_struct_fields
from millwright.sources.folders import ScratchFolder

# Intermediate arrays use roughly 30 times as much memory as the input text.
CHUNK_BYTES = 2 * 1024 * 1024
PACKAGE_DIR = Path(__file__).parents[1]

Batches = Iterator[pa.RecordBatch]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[dict]], schema_ddl: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields its results as dictionaries of arrays or lists."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_batches(batches: Batches) -> Batches:
        for result in func(batch for batch in batches if len(batch)):
            yield pa.RecordBatch.from_pydict(result, arrow_schema)

    return df.mapInArrow(process_batches, schema_ddl)


def with_computed_columns(
    df: DataFrame, func: Callable[..., dict], schema_ddl: str, *input_cols: Column | str
) -> DataFrame:
    """Add or replace the columns in ``schema_ddl`` by applying ``func`` to Arrow arrays of ``input_cols``.

    The first input must be the text column, which is passed in size-bounded chunks. Only ``input_cols`` leave the JVM.
    """
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_columns(*arrays: pa.Array) -> pa.Array:
        results = (
            func(*(array[chunk] for array in arrays))
            for chunk in chunk_slices(arrays[0])
        )
        structs = [
            pa.RecordBatch.from_pydict(result, arrow_schema).to_struct_array()
            for result in results
        ]
        return pa.chunked_array(structs, pa.struct(arrow_schema)).combine_chunks()

    return with_struct_fields(df, compute_columns(*input_cols), spark_schema.names)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of consecutive rows with about ``chunk_bytes`` of text each. A single text is never split."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // chunk_bytes
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*chunk_starts, len(texts)])]


def split_batches(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES, column: str = "text"
) -> Batches:
    """Split each batch into chunks based on the byte size of a text column."""
    for batch in batches:
        for chunk in chunk_slices(batch[column], chunk_bytes):
            yield batch[chunk]


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that executors, including replacements, can import it without installing it."""
    sc = spark.sparkContext
    if sc in _contexts_with_package or not PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    archive_name = f"{PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                path.relative_to(PACKAGE_DIR.parent).as_posix(), path.read_bytes()
            )
    folder = ScratchFolder(spark)
    folder.write_file(archive_name, buffer.getvalue())
    sc.addPyFile(f"{folder.uri}/{archive_name}")
    _contexts_with_package.add(sc)

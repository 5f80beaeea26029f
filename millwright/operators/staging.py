"""Staging DataFrames to shared storage to truncate lineage, with metrics collected during the write."""

import uuid
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from millwright.functions.columns import alias_all, null_to_zero, quoted, total
from millwright.operators.skew import get_shuffle_partitions
from millwright.sources.folders import ScratchFolder, scratch_in, scratch_path

# Estimated bytes of overhead per hash table row, and per fixed-width slot in that row.
ROW_OVERHEAD_BYTES = 48
SLOT_BYTES = 8
VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


@dataclass(frozen=True)
class Measured:
    """A staged DataFrame with its estimated in-memory size in bytes and its observed metrics."""

    frame: DataFrame
    size: int
    metrics: dict

    def where(self, condition: Column) -> "Measured":
        """Filter the rows, keeping the unfiltered size as an upper bound."""
        return replace(self, frame=self.frame.where(condition))


def stage(rows: DataFrame) -> DataFrame:
    """Materialize the rows to shared storage and read them back, so the result survives executor loss."""
    spark = rows.sparkSession
    path = scratch_path(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_bucketed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stage the rows bucketed by ``keys``, so aggregates, windows and joins on the keys need no further shuffle.

    Spark reads bucketing metadata only from the catalog, so a table is registered and dropped once it is resolved.
    """
    spark = rows.sparkSession
    table_name = f"millwright_{uuid.uuid4().hex}"
    num_buckets = min(
        get_shuffle_partitions(rows),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    writer = rows.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
    writer.saveAsTable(
        table_name, format="parquet", path=scratch_path(spark, "buckets")
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def stage_with_metrics(rows: DataFrame, **metrics: Column) -> Measured:
    """Stage the rows, computing their estimated size and the given metrics in the same pass."""
    observed_df, get_metrics = observe_metrics(
        rows, _size=total(_estimate_row_bytes(rows.schema)), **metrics
    )
    staged_df = stage(observed_df)
    metric_values = get_metrics()
    return Measured(staged_df, metric_values.pop("_size"), metric_values)


class IterationStaging(ExitStack):
    """Context manager providing scratch space that does not grow with the number of loop iterations."""

    def __init__(self, spark: SparkSession):
        super().__init__()
        self._spark = spark
        self._within = scratch_path(spark, "passes")
        self._folder = None

    def carry(self, rows: DataFrame, **metrics: Column) -> Measured:
        """Stage the complete input of the next iteration and delete everything the loop staged before it."""
        previous_folder, self._folder = self._folder, ScratchFolder(
            self._spark, self._within
        )
        self.enter_context(scratch_in(self._folder))
        staged = stage_with_metrics(rows, **metrics)
        if previous_folder:
            previous_folder.remove()
        return staged


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return the observed DataFrame and a function that fetches its metrics after it has been written.

    Do not shuffle before the write: retried tasks are counted exactly once only in a job's final stage.
    """
    if not metrics:
        return rows, dict
    observation = Observation()
    return rows.observe(observation, *alias_all(**metrics)), lambda: dict(
        observation.get
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    field_sizes = (
        _variable_width_bytes(quoted(field.name), field.dataType) for field in schema
    )
    return sum(
        field_sizes, F.lit(ROW_OVERHEAD_BYTES + SLOT_BYTES * len(schema)).cast("long")
    )


def _variable_width_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StructType):
        return (
            sum(
                SLOT_BYTES + _variable_width_bytes(value[field.name], field.dataType)
                for field in data_type
            )
            + SLOT_BYTES
        )
    if isinstance(data_type, ArrayType) and not isinstance(
        data_type.elementType, VARIABLE_WIDTH_TYPES
    ):
        return null_to_zero(F.array_size(value)).cast("long") * SLOT_BYTES
    return (
        null_to_zero(F.octet_length(value.cast("string")))
        if isinstance(data_type, VARIABLE_WIDTH_TYPES)
        else 0
    )

"""Partitioned Parquet tables with full overwrite, partition overwrite and crash recovery."""

import json
import secrets
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millwright.operators.staging import observe_metrics
from millwright.sources.folders import Folder
from millwright.sources.tables import create_literal_df

# The folder name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PENDING_MARKER = "_PENDING"
APPLIED_MARKER = "_APPLIED"
# Hadoop commits all files under a write's attempt ID, including any left by a killed write.
ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer Parquet table with one partition column.

    Partitions are identified by their value as a string. Only these values are collected to the driver,
    so the column must have low cardinality, such as a date or bucket number.
    """

    spark: SparkSession
    output_dir: str
    name: str
    schema: StructType
    partition_column: str = "date"

    @property
    def path(self) -> str:
        """The table's root path. Overwrites do not affect other data in the output folder."""
        return f"{self.output_dir}/{self.name}"

    def partition_path(self, partition: str) -> str:
        return f"{self.path}/{self.partition_column}={partition}"

    def partitions(self) -> set[str]:
        """Return the existing partition values, using folder names only."""
        prefix = f"{self.partition_column}="
        names = Folder(self.spark, self.path).names()
        return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values in ``rows``."""
        names = (
            rows.select(self.partition_column).distinct().select(self._partition_name())
        )
        return {name for (name,) in names.collect()}

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing or opening files in other partitions."""
        existing = self.partitions()
        selected = existing if partitions is None else existing.intersection(partitions)
        if not selected:
            return create_literal_df(self.spark, [], self.schema)
        paths = (
            [self.path]
            if selected == existing
            else map(self.partition_path, sorted(selected))
        )
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(self.schema.fieldNames())

    def replace_all(self, rows: DataFrame, **metrics: Column) -> dict:
        """Overwrite the entire table and return the ``metrics`` aggregated during the write."""
        self.recover()
        return self._write(
            self._balanced(rows),
            metrics,
            mode="overwrite",
            partitionOverwriteMode="static",
        )

    def replace(self, partitions: Iterable[str], rows: DataFrame) -> None:
        """Overwrite the given partitions with rows that can be recomputed without reading this table."""
        stale_partitions = self.partitions().intersection(partitions)
        for partition in stale_partitions - self._write_partitions(
            self._balanced(rows), "overwrite"
        ):
            empty_df = create_literal_df(self.spark, [], self.schema).drop(
                self.partition_column
            )
            empty_df.write.parquet(self.partition_path(partition), mode="overwrite")

    def rewrite(self, partitions: Iterable[str], rows: DataFrame) -> DataFrame:
        """Overwrite the given partitions with rows derived from them, without losing data if interrupted.

        Rows are first written to a journal next to the table, after which ``recover`` can complete the rewrite.
        Call ``recover`` before reading the partitions. Returns the rows, valid until the next rewrite.
        """
        partitions = sorted(partitions)
        if self.partitions().isdisjoint(partitions):
            self.replace(partitions, rows)
            return rows
        rows.write.parquet(self._journal, mode="overwrite")
        Folder(self.spark, self._journal).write_note(
            PENDING_MARKER, json.dumps(partitions)
        )
        self.recover()
        return self.spark.read.schema(rows.schema).parquet(self._journal)

    def recover(self) -> None:
        """Complete a pending rewrite if its journal was fully written."""
        journal = Folder(self.spark, self._journal)
        if journal.has(PENDING_MARKER):
            rows = self.spark.read.schema(self.schema).parquet(self._journal)
            self.replace(json.loads(journal.read_note(PENDING_MARKER)), rows)
            journal.rename(PENDING_MARKER, APPLIED_MARKER)

    def land(self, rows: DataFrame, batch_id: int) -> set[str]:
        """Write a batch to a table with a ``batch`` column and return the affected partitions.

        The table is partitioned by that column, so writing the same batch again is idempotent.
        """
        return self._write_partitions(
            rows.withColumn("batch", F.lit(batch_id)), "overwrite"
        )

    def append(self, rows: DataFrame) -> set[str]:
        """Append rows to a table that tolerates duplicates and return the affected partitions."""
        return self._write_partitions(self._balanced(rows), "append")

    @property
    def _journal(self) -> str:
        return f"{self.path}_journal"

    def _partition_name(self) -> Column:
        return F.coalesce(
            F.col(self.partition_column).cast("string"), F.lit(NULL_PARTITION)
        )

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance so that small partitions produce one file each and large ones are split across tasks."""
        return rows.hint("rebalance", self.partition_column)

    def _write_partitions(self, rows: DataFrame, mode: str) -> set[str]:
        metrics = {"written": F.collect_set(self._partition_name())}
        return set(
            self._write(rows, metrics, mode=mode, partitionOverwriteMode="dynamic")[
                "written"
            ]
        )

    def _write(
        self, rows: DataFrame, metrics: dict[str, Column], **options: str
    ) -> dict:
        observed_df, get_metrics = observe_metrics(rows, **metrics)
        writer = observed_df.select(self.schema.fieldNames()).write.partitionBy(
            self.partition_column
        )
        writer.option(ATTEMPT_OPTION, secrets.randbits(31)).save(
            self.path, format="parquet", **options
        )
        return get_metrics()


def offset_date_partition(partition: str, offset_days: int) -> str:
    """Shift a date partition by ``offset_days``, clamped to the valid range as faulty clocks can give extreme dates."""
    ordinal = date.fromisoformat(partition).toordinal() + offset_days
    return date.fromordinal(min(max(ordinal, 1), date.max.toordinal())).isoformat()

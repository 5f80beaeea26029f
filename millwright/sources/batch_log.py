"""A table of numbered batches with write cost proportional to batch size."""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.sources.folders import Folder
from millwright.sources.store import PartitionedTable

# Compact a partition after this many writes if it is at least 1.5x its largest write, or after MOST_WRITES regardless.
MIN_WRITES_TO_COMPACT = 8
MOST_WRITES = 64
WRITE_ID_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")


@dataclass(frozen=True)
class BatchLog:
    """Appends batches to a table with a ``batch`` column and compacts partitions as they grow.

    Compaction is triggered by proportional growth, so each row is rewritten only a few times however many batches
    follow. ``combine`` may merge rows during compaction, but must be transparent to readers and keep ``batch`` set.
    """

    table: PartitionedTable
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def add(self, rows: DataFrame, batch_id: int) -> set[str]:
        """Write a batch idempotently, replacing rows from any earlier attempt, and return the affected partitions."""
        table = self.table
        batch_markers = Folder(self.table.spark, f"{self.table.path}_batches")
        table.recover()
        existing_partitions = table.partitions()
        partitions_to_rewrite = (
            existing_partitions & table.partitions_of(rows)
            if existing_partitions
            else set()
        )
        if not batch_markers.has(str(batch_id)):
            partitions_to_rewrite = find_fragmented_partitions(
                table, partitions_to_rewrite
            )
            batch_markers.write_note(str(batch_id))
        if partitions_to_rewrite:
            table.rewrite(
                partitions_to_rewrite,
                self.combine(
                    table.read(partitions_to_rewrite).where(F.col("batch") != batch_id)
                ),
            )
        return table.append(rows.withColumn("batch", F.lit(batch_id).cast("long")))


def find_fragmented_partitions(
    table: PartitionedTable, partitions: set[str]
) -> set[str]:
    """Filter the given existing partitions to those that need compaction, based on file names and sizes."""

    def needs_compaction(partition: str) -> bool:
        bytes_per_write = Counter()
        for name, size in (
            Folder(table.spark, table.partition_path(partition)).file_sizes().items()
        ):
            if match := WRITE_ID_PATTERN.match(name):
                bytes_per_write[match[1]] += size
        has_grown = 2 * bytes_per_write.total() >= 3 * max(
            bytes_per_write.values(), default=0
        )
        return len(bytes_per_write) >= (
            MIN_WRITES_TO_COMPACT if has_grown else MOST_WRITES
        )

    return set(filter(needs_compaction, partitions))

"""Base class for live tables.

Data can arrive days late and must never be dropped, so no watermark can be used to evict state.
To avoid an unbounded state store, history is kept in date-partitioned tables,
and each micro-batch reads only the affected partitions.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millwright.sources.folders import scratch_path, short_lived_scratch
from millwright.sources.store import PartitionedTable


class LiveTable(ABC):
    """A table maintained by a streaming query. Restarting in the same directory resumes from the checkpoint."""

    name: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = f"{output_dir or scratch_path(spark, 'live')}/{self.name}"

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Combine the input streams into a single stream whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, because Spark may replay the batch after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def table(
        self, name: str, schema: StructType, partition_column: str = "date"
    ) -> PartitionedTable:
        """Return the named partitioned table in this job's output directory."""
        return PartitionedTable(self.spark, self.folder, name, schema, partition_column)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. "5 minutes"), or with ``availableNow`` if omitted."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_and_tidy_up)
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the table."""
        self.start(*streams).awaitTermination()
        return self.read()

    def _apply_and_tidy_up(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(self.spark):
            self.apply(batch_df, batch_id)

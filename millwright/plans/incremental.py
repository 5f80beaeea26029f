"""Update the fact table incrementally, rewriting only the date partitions affected by each delivery."""

import logging
from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.facts.shifts import MAINTENANCE_INPUT_COLUMNS, facts_from_feeds
from millwright.functions.times import date_of, in_time_range
from millwright.operators.lookups import join_lookup
from millwright.operators.staging import stage_with_metrics
from millwright.operators.versions import drop_null_keys
from millwright.schemas import (
    DATE,
    INT,
    LINE_DAY_KEY,
    LONG,
    MAINTENANCE,
    SHIFT_FACTS_SCHEMA,
    TELEMETRY,
    Feed,
    extend_schema,
    schema,
)
from millwright.sources.batch_log import BatchLog
from millwright.sources.folders import Folder, scratch_path
from millwright.sources.store import PartitionedTable
from millwright.sources.tables import read_feed

log = logging.getLogger(__name__)

DELIVERY_CUTOFFS = (date(2026, 3, 2), date(2026, 3, 9))
LANDING_SCHEMA = schema(
    **TELEMETRY.types() | MAINTENANCE.types(*MAINTENANCE_INPUT_COLUMNS),
    date=DATE,
    batch=LONG,
)


def combine_feeds(telemetry: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Add event dates and union both feeds for a single write. Each row has only its own feed's key set."""
    events = _with_event_date(
        maintenance.select(*MAINTENANCE_INPUT_COLUMNS), MAINTENANCE, "start_time"
    )
    return _with_event_date(telemetry, TELEMETRY, "timestamp").unionByName(
        events, allowMissingColumns=True
    )


class IncrementalFacts:
    """An incremental fact table that tracks each date's ``last_run``, backed by a landing table of source rows.

    Each run writes its rows to the landing table by date, then rebuilds the affected line and date combinations
    from all their landed rows. Both steps are idempotent, so an interrupted run can be retried.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.facts = PartitionedTable(
            spark,
            output_dir,
            "incremental_shift_facts",
            extend_schema(SHIFT_FACTS_SCHEMA, last_run=INT),
        )
        self._landed = PartitionedTable(
            spark, output_dir, "landed_rows", LANDING_SCHEMA
        )
        self._ledger = Folder(spark, f"{output_dir}/finished_runs")

    def is_finished(self, run_id: int) -> bool:
        return self._ledger.has(str(run_id))

    def apply(
        self, run_id: int, telemetry: DataFrame, maintenance: DataFrame
    ) -> set[str]:
        """Ingest a delivery unless its run has already finished, and return the rebuilt dates."""
        return self.apply_delivery(run_id, combine_feeds(telemetry, maintenance))

    def apply_delivery(self, run_id: int, delivery: DataFrame) -> set[str]:
        """Like ``apply``, but for feeds already combined by ``combine_feeds``."""
        if self.is_finished(run_id):
            return set()
        self.facts.recover()
        dates = BatchLog(self._landed).add(delivery, run_id)
        landed = self._landed.read(dates)
        # Safe to broadcast: there is only one row per affected date.
        last_runs = F.broadcast(
            landed.groupBy("date").agg(F.max("batch").cast("int").alias("last_run"))
        )
        self.facts.rewrite(
            dates, self._renewed(dates, landed, run_id).join(last_runs, "date")
        )
        self._ledger.write_note(str(run_id))
        log.info("run %d rebuilt %d dates", run_id, len(dates))
        return dates

    def _renewed(self, dates: set[str], landed: DataFrame, run_id: int) -> DataFrame:
        """Return the facts for ``dates``, rebuilding lines affected by the run and reusing stored rows for the rest."""
        if self.facts.partitions().isdisjoint(dates):
            return _build_facts_from_landed(landed)
        batch_keys = landed.where(F.col("batch") == run_id).select(
            *LINE_DAY_KEY, F.lit(True).alias("touched")
        )
        affected_keys = stage_with_metrics(batch_keys.distinct())
        unaffected = join_lookup(
            self.facts.read(dates), affected_keys, LINE_DAY_KEY, "left"
        ).where("touched IS NULL")
        return _build_facts_from_landed(
            join_lookup(landed, affected_keys, LINE_DAY_KEY)
        ).unionByName(unaffected.select(SHIFT_FACTS_SCHEMA.names))


def incremental_shift_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Build the fact table by replaying the stored feeds in arrival order, split into runs at ``cutoffs``."""
    table = IncrementalFacts(spark, output_dir or scratch_path(spark, "incremental"))
    telemetry = read_feed(spark, data_dir, TELEMETRY)
    maintenance = read_feed(spark, data_dir, MAINTENANCE)
    for run_id, (start, end) in enumerate(pairwise([None, *cutoffs, None]), start=1):
        in_batch = in_time_range("received_at", start, end)
        table.apply(run_id, telemetry.where(in_batch), maintenance.where(in_batch))
    return table.facts.read()


def _build_facts_from_landed(landed: DataFrame) -> DataFrame:
    return facts_from_feeds(
        landed.select(*TELEMETRY.types()), landed.select(*MAINTENANCE_INPUT_COLUMNS)
    )


def _with_event_date(df: DataFrame, feed: Feed, time_column: str) -> DataFrame:
    return drop_null_keys(df, [*feed.key, time_column]).withColumn(
        "date", date_of(time_column)
    )

"""Backfill a date range of the published fact table in checkpointed, resumable steps."""

import logging
import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millwright.facts.shifts import facts_from_feeds
from millwright.functions.times import DAY, in_time_range
from millwright.plans.refresh import get_fact_table
from millwright.schemas import MAINTENANCE, TELEMETRY
from millwright.sources.folders import Folder, scratch_path
from millwright.sources.store import PartitionedTable
from millwright.sources.tables import read_feed

log = logging.getLogger(__name__)

DAYS_PER_STEP = 7
FIRST_PUBLICATION_DATE = date(2026, 3, 9)


@dataclass(frozen=True)
class Backfill:
    """A request to rebuild the dates from ``first`` to ``last``, inclusive.

    Progress is checkpointed under ``name``: reuse the name to resume, or use a new one to start over.
    """

    output_dir: str
    name: str
    first: date
    last: date

    def pending_dates(self, spark: SparkSession) -> list[date]:
        completed_dates = set(self._ledger(spark).names())
        dates = (
            self.first + offset * DAY
            for offset in range((self.last - self.first).days + 1)
        )
        return [day for day in dates if str(day) not in completed_dates]

    def run(
        self,
        telemetry: DataFrame,
        maintenance: DataFrame,
        days_per_step: int = DAYS_PER_STEP,
        max_days: int | None = None,
    ) -> list[date]:
        """Rebuild pending dates in order, up to ``max_days`` if given, and return the rebuilt dates."""
        spark = telemetry.sparkSession
        table = get_fact_table(spark, self.output_dir)
        checkpoints = self._ledger(spark)
        dates = self.pending_dates(spark)[:max_days]
        for offset in range(0, len(dates), days_per_step):
            step_dates = dates[offset : offset + days_per_step]
            start, end = step_dates[0], step_dates[-1] + DAY
            rebuilt = facts_from_feeds(
                telemetry.where(in_time_range("timestamp", start, end)),
                maintenance.where(in_time_range("start_time", start, end)),
            )
            table.replace(map(str, step_dates), rebuilt)
            for day in step_dates:
                checkpoints.write_note(str(day))
            log.info(
                "backfill %s rebuilt %s to %s", self.name, step_dates[0], step_dates[-1]
            )
        return dates

    def _ledger(self, spark: SparkSession) -> Folder:
        return Folder(
            spark, f"{self.output_dir}/backfills/{self.name}_{self.first}_{self.last}"
        )


def publish_as_of(
    as_of_date: date, telemetry: DataFrame, maintenance: DataFrame, output_dir: str
) -> PartitionedTable:
    """Overwrite the fact table with facts built from rows received before the start of ``as_of_date``."""
    received_before_cutoff = in_time_range("received_at", None, as_of_date)
    table = get_fact_table(telemetry.sparkSession, output_dir)
    table.replace_all(
        facts_from_feeds(
            telemetry.where(received_before_cutoff),
            maintenance.where(received_before_cutoff),
        )
    )
    return table


def backfill_shift_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    published_on: date = FIRST_PUBLICATION_DATE,
    first: date = date(2026, 3, 8),
    last: date = date(2026, 3, 12),
) -> DataFrame:
    """Publish the facts as of ``published_on``, then backfill a date range from all rows, split over two runs."""
    output_dir = output_dir or scratch_path(spark, "backfill")
    telemetry = read_feed(spark, data_dir, TELEMETRY)
    maintenance = read_feed(spark, data_dir, MAINTENANCE)
    table = publish_as_of(published_on, telemetry, maintenance, output_dir)

    backfill = Backfill(output_dir, uuid.uuid4().hex, first, last)
    backfill.run(telemetry, maintenance, max_days=(last - first).days // 2)
    backfill.run(telemetry, maintenance)
    return table.read()

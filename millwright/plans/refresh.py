"""Run a full refresh of the fact table and its CSV export from delivered files or stored feeds."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.facts.readings import clean
from millwright.facts.rollups import summarize_lines
from millwright.facts.shifts import build_shift_facts, facts_from_feeds
from millwright.functions.columns import present, total
from millwright.functions.times import utc_now
from millwright.operators.versions import keep_latest, collect_reading_stats
from millwright.plans.loads import load_feeds
from millwright.schemas import (
    FEEDS,
    LONG,
    MAINTENANCE,
    ROSTER,
    SHIFT_FACTS_SCHEMA,
    SHIFT_GRAIN,
    TELEMETRY,
    TEXT,
    Feed,
    schema,
)
from millwright.session import run_concurrently
from millwright.sources.archives import restore_deliveries
from millwright.sources.csv_feeds import resolve_feed_paths
from millwright.sources.exports import export_csv
from millwright.sources.folders import scratch_path
from millwright.sources.store import PartitionedTable, offset_date_partition
from millwright.sources.tables import create_literal_df, read_feed
from millwright.workforce.assignments import OPERATOR_DETAIL_COLUMNS

log = logging.getLogger(__name__)

STAGE_COUNTS_SCHEMA = schema(stage=TEXT, rows_in=LONG, rows_out=LONG, rows_flagged=LONG)
PREVIEW_ROWS = 5


class StageCount(NamedTuple):
    stage: str
    rows_in: int
    rows_out: int
    rows_flagged: int = 0


@dataclass(frozen=True)
class RefreshResult:
    """The published fact table and per-stage row counts of a completed refresh."""

    facts: DataFrame
    stages: list[StageCount]


def get_fact_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the date-partitioned fact table published in ``output_dir``."""
    return PartitionedTable(spark, output_dir, "shift_facts", SHIFT_FACTS_SCHEMA)


def refresh_from_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    strict: bool = False,
    **names: str,
) -> RefreshResult:
    """Load the three CSV feeds (see ``resolve_feed_paths``) and publish their facts, overwriting previous output.

    Readings are deduplicated by keeping the version whose file name sorts last. Invalid lines and files
    are quarantined or, in ``strict`` mode, fail the run before anything is published.
    """
    loads = load_feeds(
        spark, resolve_feed_paths(input_dir, **names), output_dir, strict
    )
    stages = []
    for feed, result in loads.items():
        well_formed_count = result.loaded + result.null_key
        stages.append(
            StageCount(
                f"{feed.name}_lines",
                well_formed_count + result.malformed,
                well_formed_count,
            )
        )
        stages.append(StageCount(f"{feed.name}_keys", well_formed_count, result.loaded))

    # Deduplicate to one row per operator so the join cannot fan out. This also lets Spark eliminate
    # the join unless a fact references a roster column.
    roster = keep_latest(
        loads[ROSTER].rows, ROSTER.key, ["source_file"], OPERATOR_DETAIL_COLUMNS
    )
    readings = clean(loads[TELEMETRY].rows, order_by=["source_file"]).join(
        roster, "operator_id", "left"
    )
    table = get_fact_table(spark, output_dir)
    return _log_run(table, stages, _publish(readings, loads[MAINTENANCE].rows, table))


def refresh_from_tables(
    feeds: Mapping[Feed, DataFrame], output_dir: str
) -> RefreshResult:
    """Publish facts from the three already loaded feeds, overwriting previous output."""
    table = get_fact_table(feeds[TELEMETRY].sparkSession, output_dir)
    reading_stats = collect_reading_stats(feeds[TELEMETRY])
    stages, counts = run_concurrently(
        table.spark,
        lambda: _count_keys(
            {feed: df for feed, df in feeds.items() if feed != TELEMETRY}
        ),
        lambda: _publish(
            clean(feeds[TELEMETRY], census=reading_stats), feeds[MAINTENANCE], table
        ),
    )
    return _log_run(
        table,
        [
            StageCount("telemetry_keys", reading_stats.rows, reading_stats.keyed),
            *stages,
        ],
        counts,
    )


def report_recent_days(table: PartitionedTable, days: int = 7) -> DataFrame:
    """Summarize each line over the fact table's last ``days`` calendar days, without reading older partitions."""
    partitions_desc = sorted(table.partitions(), reverse=True)
    latest_date = next(
        (day for day in partitions_desc if not table.read([day]).isEmpty()), None
    )
    return summarize_lines(
        table.read(
            [offset_date_partition(latest_date, -offset) for offset in range(days)]
            if latest_date
            else []
        )
    )


def csv_to_shift_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a full refresh from the archived CSV files and return the published fact table."""
    input_dir = restore_deliveries(spark, data_dir)
    return refresh_from_files(
        spark, input_dir, output_dir or scratch_path(spark, "refresh")
    ).facts


def shift_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish output, OEE, machine health and maintenance per date, factory, line and shift."""
    return _refresh_stored_feeds(spark, data_dir, output_dir).facts


def run_stage_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the facts and return the input, output and flagged row counts for each stage."""
    return create_literal_df(
        spark,
        _refresh_stored_feeds(spark, data_dir, output_dir).stages,
        STAGE_COUNTS_SCHEMA,
    )


def last_week_line_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the facts, then summarize each line's performance over the last seven days."""
    table = get_fact_table(spark, output_dir or scratch_path(spark, "refresh"))
    table.replace_all(
        facts_from_feeds(
            read_feed(spark, data_dir, TELEMETRY),
            read_feed(spark, data_dir, MAINTENANCE),
        )
    )
    return report_recent_days(table)


def _refresh_stored_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> RefreshResult:
    feeds = {feed: read_feed(spark, data_dir, feed) for feed in FEEDS}
    return refresh_from_tables(feeds, output_dir or scratch_path(spark, "refresh"))


def _count_keys(feeds: Mapping[Feed, DataFrame]) -> list[StageCount]:
    key_counts = (
        df.select(
            F.lit(f"{feed.name}_keys"), F.count("*"), F.count_if(present(*feed.key))
        )
        for feed, df in feeds.items()
    )
    return [StageCount(*row) for row in reduce(DataFrame.union, key_counts).collect()]


def _publish(
    readings: DataFrame, maintenance: DataFrame, table: PartitionedTable
) -> dict[str, int]:
    """Write the facts and their CSV export, and return the ``facts``, ``readings`` and ``flagged`` counts.

    The cleaning counts are computed in the shift aggregation. This avoids a second scan and, unlike
    counters in earlier stages, stays exact when tasks are retried.
    """
    count_aggs = {
        "readings": F.count("*"),
        "flagged": F.count_if("is_high_performance"),
    }
    facts = build_shift_facts(readings, maintenance, **count_aggs)
    counts = table.replace_all(
        facts, facts=F.count("*"), **{name: total(name) for name in count_aggs}
    )
    log.info("published %d fact rows to %s", counts["facts"], table.path)
    run_concurrently(
        table.spark,
        lambda: export_csv(table.read(), table.output_dir, table.name),
        lambda: _log_first_rows(table),
    )
    return counts


def _log_first_rows(table: PartitionedTable) -> None:
    preview = table.read(sorted(table.partitions())[:PREVIEW_ROWS])
    for row in preview.orderBy(*SHIFT_GRAIN).take(PREVIEW_ROWS):
        log.info("%s", row.asDict())


def _log_run(
    table: PartitionedTable,
    upstream_stages: list[StageCount],
    counts: Mapping[str, int],
) -> RefreshResult:
    """Append the stage counts of a completed refresh to the run log."""
    valid_key_count = next(
        stage.rows_out for stage in upstream_stages if stage.stage == "telemetry_keys"
    )
    stages = [
        *upstream_stages,
        StageCount("dedup", valid_key_count, counts["readings"]),
        StageCount("oee", counts["readings"], counts["readings"], counts["flagged"]),
        StageCount("facts", counts["readings"], counts["facts"]),
    ]
    run_log = create_literal_df(table.spark, stages, STAGE_COUNTS_SCHEMA).withColumn(
        "finished_at", utc_now()
    )
    run_log.write.parquet(f"{table.output_dir}/run_log", mode="append")
    for stage in stages:
        log.info("%s: %d rows in, %d out, %d flagged", *stage)
    return RefreshResult(table.read(), stages)

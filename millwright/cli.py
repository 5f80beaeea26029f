"""Run the library's jobs and reports from the command line."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame

from millwright.catalog import PACKAGES, QUERIES
from millwright.maintenance.summary import summarize_files
from millwright.plans.audit import audit_facts
from millwright.plans.backfill import DAYS_PER_STEP, Backfill
from millwright.plans.incremental import IncrementalFacts
from millwright.plans.loads import RejectedDelivery, load_feeds, recover_reordered_files
from millwright.plans.refresh import get_fact_table, refresh_from_files
from millwright.plans.upserts import ReadingStore
from millwright.schemas import FEEDS, MAINTENANCE, TELEMETRY
from millwright.session import build_session
from millwright.sources.csv_feeds import stream_lines
from millwright.sources.tables import read_feed, sharing_readings, stream_feed
from millwright.streaming.alerts import LiveVibrationAlerts
from millwright.streaming.breakdowns import LiveBreakdownContext
from millwright.streaming.facts import LiveReadings, LiveShiftFacts, LiveSpend
from millwright.streaming.health import LiveLineStatus
from millwright.streaming.ingest import TelemetryIngest
from millwright.streaming.windows import LiveSensorWindows

log = logging.getLogger(__name__)

LIVE_TABLES = {
    "readings": (LiveReadings, [TELEMETRY]),
    "shift-facts": (LiveShiftFacts, [TELEMETRY, MAINTENANCE]),
    "maintenance-spend": (LiveSpend, [MAINTENANCE]),
    "sensor-windows": (LiveSensorWindows, [TELEMETRY]),
    "vibration-alerts": (LiveVibrationAlerts, [TELEMETRY]),
    "breakdown-context": (LiveBreakdownContext, [TELEMETRY, MAINTENANCE]),
    "line-status": (LiveLineStatus, [TELEMETRY]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command; returns the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("millwright").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except RejectedDelivery as rejection:
        log.error("nothing was published: %s", rejection)
        return 1
    return 0


def refresh(arguments: argparse.Namespace) -> None:
    """Load the three CSV feeds and publish the fact table and its CSV export."""
    names = {feed.name: getattr(arguments, feed.name) for feed in FEEDS}
    refresh_from_files(
        build_session(), arguments.input, arguments.output, arguments.strict, **names
    )


def recover(arguments: argparse.Namespace) -> None:
    """Win back the rows of files that the last load rejected for the order of their columns."""
    for feed in FEEDS:
        recover_reordered_files(build_session(), feed, arguments.output)


def merge(arguments: argparse.Namespace) -> None:
    """Upsert telemetry CSV files into the stored readings, and count what happened to the keys."""
    spark = build_session()
    loaded = load_feeds(spark, {TELEMETRY: arguments.input}, arguments.output)[
        TELEMETRY
    ].rows
    ReadingStore(spark, arguments.output).merge(loaded).groupBy(
        "action"
    ).count().orderBy("action").show()


def maintenance_summary(arguments: argparse.Namespace) -> None:
    """Summarize maintenance CSV files, or run SQL on them as the view maintenance_events."""
    spark = build_session()
    summary = summarize_files(spark, arguments.input)
    (spark.sql(arguments.sql) if arguments.sql else summary).show(truncate=False)


def increment(arguments: argparse.Namespace) -> None:
    """Bring the fact table up to date with one delivery of telemetry and maintenance rows."""
    IncrementalFacts(build_session(), arguments.output).apply(
        arguments.run, *_read_fact_feeds(arguments.data)
    )


def audit(arguments: argparse.Namespace) -> None:
    """Check the published fact table against the stored feeds, and list the dates that need a backfill."""
    dates = audit_facts(
        get_fact_table(build_session(), arguments.output).read(),
        *_read_fact_feeds(arguments.data),
    )
    for day in sorted(dates.where("is_stale").collect()):
        print(
            f"{day.date}: {day.missing_rows} rows missing, {day.surplus_rows} surplus, {day.changed_rows} changed"
        )


def backfill(arguments: argparse.Namespace) -> None:
    """Rebuild a range of dates of the published fact table; repeat the command to resume."""
    request = Backfill(
        arguments.output, arguments.name, arguments.first, arguments.last
    )
    request.run(
        *_read_fact_feeds(arguments.data), days_per_step=arguments.days_per_step
    )


def ingest(arguments: argparse.Namespace) -> None:
    """Load telemetry CSV files as they land in a folder, each exactly once."""
    spark = build_session()
    job = TelemetryIngest(spark, arguments.output)
    job.start(
        stream_lines(spark, arguments.input), every=arguments.every
    ).awaitTermination()


def live(arguments: argparse.Namespace) -> None:
    """Keep a live table current as files are added to the stored feeds."""
    spark = build_session()
    job, feeds = LIVE_TABLES[arguments.table]
    streams = (stream_feed(spark, arguments.data, feed) for feed in feeds)
    job(spark, arguments.output).start(
        *streams, every=arguments.every
    ).awaitTermination()


def query(arguments: argparse.Namespace) -> None:
    """Run queries on the stored feeds, cleaned once for all of them, and show first rows or store whole results."""
    with sharing_readings() if len(arguments.names) > 1 else nullcontext():
        for name in arguments.names:
            _run_query(name, arguments.data, arguments.output)


def list_queries(arguments: argparse.Namespace) -> None:
    """List the queries and what each returns."""
    for package in PACKAGES:
        print(f"\n{package.__doc__}")
        for name in package.__all__:
            print(f"  {name}: {inspect.getdoc(QUERIES[name]).splitlines()[0]}")


def _run_query(name: str, data_dir: str, output_dir: str | None) -> None:
    keeps_tables = "output_dir" in inspect.signature(QUERIES[name]).parameters
    result = QUERIES[name](
        build_session(),
        data_dir,
        **({"output_dir": output_dir} if keeps_tables else {}),
    )
    if output_dir:
        result.write.parquet(f"{output_dir}/results/{name}", mode="overwrite")
    else:
        result.show(truncate=False)


def _read_fact_feeds(data_dir: str) -> list[DataFrame]:
    return [
        read_feed(build_session(), data_dir, feed) for feed in (TELEMETRY, MAINTENANCE)
    ]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millwright", description=__doc__)
    commands = parser.add_subparsers(required=True)
    folders = {
        "input": "where the CSV files are",
        "data": "folder of stored feeds",
        "output": "folder for the tables",
    }

    def add(function, *needed: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            function.__name__.replace("_", "-"), help=function.__doc__
        )
        command.set_defaults(command=function)
        for name in needed:
            command.add_argument(f"--{name}", required=True, help=folders[name])
        return command

    command = add(refresh, "input", "output")
    command.add_argument(
        "--strict",
        action="store_true",
        help="stop on any bad line instead of quarantining it",
    )
    for feed in FEEDS:
        command.add_argument(
            f"--{feed.name}",
            default=feed.name,
            help="file, folder or pattern within the input",
        )

    add(recover, "output")
    add(merge, "input", "output")
    add(audit, "data", "output")
    add(maintenance_summary, "input").add_argument(
        "--sql", help="a statement to run instead of the summary"
    )
    add(increment, "data", "output").add_argument(
        "--run", required=True, type=int, help="the delivery's number"
    )

    command = add(backfill, "data", "output")
    command.add_argument("--name", required=True, help="under which progress is kept")
    command.add_argument("--first", required=True, type=date.fromisoformat)
    command.add_argument("--last", required=True, type=date.fromisoformat)
    command.add_argument("--days-per-step", type=int, default=DAYS_PER_STEP)

    streams = add(ingest, "input", "output"), add(live, "data", "output")
    streams[1].add_argument("table", choices=LIVE_TABLES)
    for command in streams:
        command.add_argument(
            "--every", help='such as "5 minutes"; without it, stop once caught up'
        )

    command = add(query, "data")
    command.add_argument("names", nargs="+", choices=QUERIES, metavar="name")
    command.add_argument("--output", help=folders["output"])

    add(list_queries)
    return parser

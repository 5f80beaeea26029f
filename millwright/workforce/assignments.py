"""Operator assignments: roster enrichment of readings, assignment audits, and lines that share operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import null_to_false, sum_columns
from millwright.functions.times import HOUR, date_of
from millwright.operators.components import connected_components
from millwright.operators.lookups import join_lookup, with_group_aggregates
from millwright.operators.sequences import greatest_before
from millwright.operators.skew import with_slice_width
from millwright.operators.staging import stage
from millwright.operators.temporal import join_as_of
from millwright.operators.versions import keep_latest, drop_null_keys
from millwright.schemas import LINE_KEY, READING_KEY, ROSTER, SHIFT_GRAIN, TELEMETRY
from millwright.sources.tables import read_feed, read_readings, read_roster

HOME_ASSIGNMENT_COLUMNS = ("factory_id", "primary_line", "primary_shift")
OPERATOR_DETAIL_COLUMNS = tuple(
    name
    for name in ROSTER.columns
    if name not in (*ROSTER.key, *HOME_ASSIGNMENT_COLUMNS)
)


def with_operator(readings: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``on_roster`` and the operator's details to each reading, from a roster with one row per operator."""
    details = roster.select(
        "operator_id", F.lit(True).alias("on_roster"), *OPERATOR_DETAIL_COLUMNS
    )
    joined = join_lookup(readings, details, ROSTER.key, "left", costly_rows=True)
    return joined.select(
        *readings.columns,
        null_to_false(F.col("on_roster")).alias("on_roster"),
        *OPERATOR_DETAIL_COLUMNS,
    )


def readings_with_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its operator's current roster details, without dropping or duplicating rows."""
    readings = read_readings(spark, data_dir, "shift", "operator_id", "produced_qty")
    return with_operator(readings.drop("date"), read_roster(spark, data_dir))


def audit_assignments(readings: DataFrame, roster_exports: DataFrame) -> DataFrame:
    """Count readings and operators by date, factory and assignment status, using the roster as of each reading."""
    assignments = keep_latest(
        drop_null_keys(roster_exports, ROSTER.key),
        [*ROSTER.key, "received_at"],
        columns=HOME_ASSIGNMENT_COLUMNS,
    )
    effective_assignment = greatest_before(
        F.struct("received_at", *HOME_ASSIGNMENT_COLUMNS)
    )
    # A shared login is active on many lines at once and causes skew, so use time slices finer than a day.
    # Operators absent from every roster export bypass the as-of join's window.
    operator_shifts = with_slice_width(
        stage(_group_readings_by_operator_shift(readings, assignments)), "began", HOUR
    )
    rostered_ids = assignments.select(
        *ROSTER.key, F.lit(True).alias("rostered")
    ).distinct()
    operator_shifts = join_lookup(operator_shifts, rostered_ids, ROSTER.key, "left")
    matched = operator_shifts.where("rostered")
    unmatched = operator_shifts.where("rostered IS NULL")
    joined = join_as_of(
        matched,
        assignments,
        ROSTER.key,
        "began",
        "received_at",
        effective_assignment,
        inclusive=True,
        name="home",
    )
    joined = joined.unionByName(unmatched, allowMissingColumns=True)
    home_assignment = F.col("home")
    status = (
        F.when(F.col("operator_id").isNull(), "no_operator")
        .when(home_assignment.isNull(), "not_on_roster")
        .when(home_assignment.factory_id != F.col("factory_id"), "other_factory")
        .when(home_assignment.primary_line != F.col("line_id"), "other_line")
        .when(home_assignment.primary_shift != F.col("shift"), "other_shift")
        .otherwise("home")
    )
    return joined.groupBy("date", "factory_id", status.alias("status")).agg(
        *sum_columns("readings"), F.count_distinct("operator_id").alias("operators")
    )


def operator_assignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit readings against the point-in-time roster for unknown operators and work outside home assignments."""
    return audit_assignments(
        read_readings(spark, data_dir, "shift", "operator_id"),
        read_feed(spark, data_dir, ROSTER),
    )


def group_lines_by_crew(telemetry: DataFrame, roster_exports: DataFrame) -> DataFrame:
    """Find connected components of lines that share rostered operators, each labelled by its minimum line key.

    Linking each of an operator's lines to their minimum line connects them without generating all pairs.
    """
    operator_lines = stage(
        drop_null_keys(telemetry, READING_KEY)
        .select(*LINE_KEY, "operator_id")
        .distinct()
    )
    operator_lines = operator_lines.select(
        F.struct(*LINE_KEY).alias("line"), "operator_id"
    )
    anchors = operator_lines.groupBy("operator_id").agg(
        F.min("line").alias("anchor"), F.count("*").alias("lines")
    )
    shared_operators = anchors.where(F.col("lines") > 1).join(
        roster_exports.select("operator_id").distinct(), "operator_id", "semi"
    )
    components = connected_components(
        join_lookup(operator_lines, shared_operators, ROSTER.key), "line", "anchor"
    )

    lines = (
        operator_lines.select(F.col("line").alias("node"))
        .distinct()
        .join(components, "node", "left")
    )
    members = lines.withColumn("root", F.coalesce("root", "node")).select(
        "node.*", *(F.col(f"root.{name}").alias(f"group_{name}") for name in LINE_KEY)
    )
    size_aggs = {
        "group_lines": F.count("*"),
        "group_factories": F.count_distinct("factory_id"),
    }
    return with_group_aggregates(
        members, ["group_factory_id", "group_line_id"], **size_aggs
    ).select(*members.columns, *size_aggs)


def shared_crew_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lines that are connected, directly or transitively, by shared operators."""
    return group_lines_by_crew(
        read_feed(spark, data_dir, TELEMETRY), read_feed(spark, data_dir, ROSTER)
    )


def _group_readings_by_operator_shift(
    readings: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Count readings per operator and shift, also grouping by timestamp on days with a roster export for that operator."""
    export_days = assignments.select(
        "operator_id",
        date_of("received_at").alias("date"),
        F.lit(True).alias("exported"),
    )
    flagged = join_lookup(
        readings,
        export_days.distinct(),
        ["operator_id", "date"],
        "left",
        costly_rows=True,
    )
    grouped = flagged.groupBy(
        *SHIFT_GRAIN,
        "operator_id",
        F.when(F.col("exported"), F.col("timestamp")).alias("apart"),
    )
    return grouped.agg(
        F.min("timestamp").alias("began"), F.count("*").alias("readings")
    ).drop("apart")

"""Maintain the SCD Type 2 operator dimension from roster exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import alias_all
from millwright.functions.times import date_of, in_time_range
from millwright.operators.lookups import join_lookup
from millwright.operators.sequences import (
    least_after,
    sum_before,
    with_previous,
    with_running_aggregates,
)
from millwright.operators.versions import keep_latest, drop_null_keys
from millwright.schemas import BOOLEAN, INT, ROSTER, TEXT, TIME, extend_schema, schema
from millwright.sources.folders import scratch_path
from millwright.sources.store import PartitionedTable
from millwright.sources.tables import read_feed

TRACKED_COLUMNS = (
    "factory_id",
    "primary_line",
    "primary_shift",
    "skill_level",
    "certifications",
    "team",
    "hourly_rate_eur",
)
VERSIONS_SCHEMA = schema(
    operator_id=TEXT,
    version=INT,
    **ROSTER.types(*TRACKED_COLUMNS),
    valid_from=TIME,
    valid_to=TIME,
    is_current=BOOLEAN
)


def build_versions(exports: DataFrame) -> DataFrame:
    """Build one row per period in which an operator's ``TRACKED_COLUMNS`` are unchanged."""
    snapshots = keep_latest(
        drop_null_keys(exports, ROSTER.key),
        [*ROSTER.key, "received_at"],
        columns=TRACKED_COLUMNS,
    )
    states = snapshots.select(
        *ROSTER.key,
        *alias_all(
            valid_from=F.col("received_at"),
            date=date_of("received_at"),
            state=F.struct(*TRACKED_COLUMNS),
        )
    )
    is_changed = ~F.col("state").eqNullSafe(F.col("previous.state"))
    periods = (
        with_previous(states, ROSTER.key, "valid_from", "state")
        .where(is_changed)
        .drop("previous")
    )
    versions = with_running_aggregates(
        periods,
        ROSTER.key,
        ["valid_from"],
        earlier=sum_before(F.lit(1)),
        valid_to=least_after("valid_from"),
    )
    version_columns = alias_all(
        version=(F.col("earlier") + 1).cast("int"),
        is_current=F.col("valid_to").isNull(),
    )
    return versions.select("*", "state.*", *version_columns).select(
        VERSIONS_SCHEMA.fieldNames()
    )


class RosterHistory:
    """The stored dimension and its source exports, both hash-partitioned by operator into ``buckets`` partitions.

    Exports are retained because a late-arriving one can split a period that an unchanged re-export had extended.
    The number of buckets must stay the same for the lifetime of the tables.
    """

    def __init__(self, spark: SparkSession, output_dir: str, buckets: int = 8):
        self._bucket = F.pmod(F.hash("operator_id"), F.lit(buckets))
        self._exports = PartitionedTable(
            spark,
            output_dir,
            "roster_exports",
            extend_schema(ROSTER.table_schema, bucket=INT),
            "bucket",
        )
        self._versions = PartitionedTable(
            spark,
            output_dir,
            "roster_history",
            extend_schema(VERSIONS_SCHEMA, bucket=INT),
            "bucket",
        )

    def read(self) -> DataFrame:
        return self._versions.read().drop("bucket")

    def merge(self, export: DataFrame) -> None:
        """Merge an export and rebuild its operators' versions. Merges are idempotent and order-independent."""
        self._versions.recover()
        incoming = drop_null_keys(export, ROSTER.key).withColumn("bucket", self._bucket)
        buckets = self._exports.append(incoming)
        operator_ids = incoming.select("operator_id").distinct()
        rebuilt = build_versions(
            join_lookup(self._exports.read(buckets), operator_ids, ROSTER.key)
        )
        unaffected = self._versions.read(buckets).join(
            operator_ids, "operator_id", "anti"
        )
        self._versions.rewrite(
            buckets, unaffected.unionByName(rebuilt.withColumn("bucket", self._bucket))
        )


def roster_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2026, 3, 2),
) -> DataFrame:
    """Build each operator's version history by loading the exports before ``cutoff``, then merging the rest."""
    history = RosterHistory(spark, output_dir or scratch_path(spark, "roster"))
    exports = read_feed(spark, data_dir, ROSTER)
    history.merge(exports.where(in_time_range("received_at", None, cutoff)))
    history.merge(exports.where(in_time_range("received_at", cutoff, None)))
    return history.read()

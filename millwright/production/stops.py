"""Downtime analysis: machine state episodes, losses by stop reason, and product changeovers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.columns import present, total
from millwright.functions.times import minutes_between
from millwright.operators.levels import aggregate_levels
from millwright.operators.ranking import top_n_per_group
from millwright.operators.sequences import aggregate_run_segments
from millwright.schemas import LINE_KEY, MAX_READING_GAP
from millwright.sources.tables import read_readings

GOOD_OEE = 0.75


def find_state_episodes(readings: DataFrame) -> DataFrame:
    """Sessionize readings into machine state episodes, each with its most frequent stop reason.

    A state change or a missing reading ends an episode.
    """
    segments = aggregate_run_segments(
        readings,
        LINE_KEY,
        "timestamp",
        same=["machine_state"],
        longest_step=MAX_READING_GAP,
        split_by=["downtime_reason"],
        produced=total("produced_qty"),
    )
    reason_totals = segments.groupBy(
        *LINE_KEY, "run_start", "machine_state", "downtime_reason"
    ).agg(
        F.max("piece_end").alias("last_seen"),
        F.sum("length").alias("readings"),
        F.sum("produced").alias("produced"),
    )
    reason_sort_key = F.when(
        present("downtime_reason"), F.struct(-F.col("readings"), "downtime_reason")
    )
    return reason_totals.groupBy(
        *LINE_KEY, F.col("run_start").alias("episode_start")
    ).agg(
        F.max("last_seen").alias("episode_end"),
        F.max("machine_state").alias("machine_state"),
        F.sum("readings").alias("readings"),
        F.sum("produced").alias("produced"),
        F.min(reason_sort_key).downtime_reason.alias("main_reason"),
    )


def machine_state_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each line's machine state episodes with their main stop reason."""
    return find_state_episodes(
        read_readings(
            spark, data_dir, "produced_qty", "machine_state", "downtime_reason"
        )
    )


def rank_stop_reasons(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each factory's ``top_n`` stop reasons by units lost against plan, with their share of the total."""
    planned = F.col("planned_qty")
    produced = F.col("produced_qty")
    lost = F.col("lost_units")
    line_losses = (
        readings.where((produced >= 0) & (planned > produced))
        .groupBy(*LINE_KEY, "downtime_reason")
        .agg(
            F.sum(planned - produced).alias("lost_units"),
            F.count("*").alias("readings"),
        )
    )
    losses = aggregate_levels(
        line_losses,
        {"factory": ["factory_id"], "reason": ["factory_id", "downtime_reason"]},
        F.sum(lost).alias("lost_units"),
        F.sum("readings").alias("readings"),
        F.count("*").alias("lines"),
    )
    # Rank the factory total first, ahead of the reasons, to avoid a second pass to join it back.
    is_total = F.col("level") == "factory"
    ranked = top_n_per_group(
        losses.where(is_total | present("downtime_reason")),
        ["factory_id"],
        [is_total.desc(), lost.desc(), "downtime_reason"],
        top_n + 1,
    )
    return (
        ranked.withColumns(
            {
                "position": F.col("position") - 1,
                "loss_share": lost / F.max(lost).over(Window.partitionBy("factory_id")),
            }
        )
        .where(~is_total)
        .select(
            "factory_id",
            "position",
            "downtime_reason",
            "lost_units",
            "readings",
            "lines",
            "loss_share",
        )
    )


def stop_reason_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each factory's top ten stop reasons by lost planned output."""
    return rank_stop_reasons(
        read_readings(spark, data_dir, "planned_qty", "produced_qty", "downtime_reason")
    )


def find_changeovers(readings: DataFrame, oee_threshold: float = GOOD_OEE) -> DataFrame:
    """Find each line's product changeovers and the minutes until the new product first reached ``oee_threshold``."""
    segments = aggregate_run_segments(
        readings.where(present("product_id")),
        LINE_KEY,
        "timestamp",
        same=["product_id"],
        first_good=F.min(F.when(F.col("oee") >= oee_threshold, F.col("timestamp"))),
    )
    runs = segments.withColumnRenamed("run_start", "changed_at").groupBy(
        *LINE_KEY, "changed_at"
    )
    return runs.agg(
        F.max("before_run.product_id").alias("from_product"),
        F.max("product_id").alias("to_product"),
        F.sum("length").alias("run_readings"),
        minutes_between("changed_at", F.min("first_good")).alias("recovery_minutes"),
    ).where(present("from_product"))


def changeover_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each line's product changeovers and their OEE recovery time."""
    return find_changeovers(read_readings(spark, data_dir, "product_id", "oee"))

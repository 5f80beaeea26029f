"""Kaplan-Meier survival curves for repairs, treating repairs that have not failed yet as right-censored."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.columns import null_to_zero
from millwright.functions.times import hours_between
from millwright.maintenance.reliability import match_repairs_to_next_breakdown
from millwright.sources.tables import read_event_sequences


def estimate_survival(events_df: DataFrame, group_column: str = "outcome") -> DataFrame:
    """Estimate the survival probability for each group of repairs by ``hour`` since the repair ended.

    A repair has ``failed`` at its line's next breakdown, or is ``censored`` at the start of the log's latest
    event. Only hours with a failure or censoring have a row, since the curve is constant in between.
    """
    observation_end = events_df.agg(F.max("start_time")).scalar()
    hourly_counts_df = (
        match_repairs_to_next_breakdown(events_df)
        .withColumn(
            "hour",
            F.ceil(
                hours_between("end_time", F.coalesce("next_breakdown", observation_end))
            ),
        )
        .where(F.col("hour") > 0)
        .groupBy(group_column, "hour")
        .agg(
            F.count("next_breakdown").alias("failed"),
            F.count_if(F.col("next_breakdown").isNull()).alias("censored"),
        )
    )
    # Rows are pre-aggregated by hour, so window partitions grow with the time span, not the number of repairs.
    group_window = Window.partitionBy(group_column)
    preceding_window = group_window.orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    at_risk = F.sum(F.col("failed") + F.col("censored")).over(
        group_window.orderBy(F.desc("hour"))
    )
    conditional_survival = 1 - F.col("failed") / F.col("at_risk")
    previous_survival = F.exp(
        null_to_zero(F.sum(F.log(conditional_survival)).over(preceding_window))
    )
    return hourly_counts_df.withColumn("at_risk", at_risk).withColumn(
        "survival", previous_survival * conditional_survival
    )


def repair_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a line has not broken down again, by repair outcome and hours since repair."""
    return estimate_survival(
        read_event_sequences(spark, data_dir, "reason", "end_time", "outcome")
    )

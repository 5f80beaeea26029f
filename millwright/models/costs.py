"""Estimate maintenance job costs, to impute missing amounts and validate recorded ones.

Cost is modelled as a call-out fee and an hourly rate per maintenance type, plus a price per part. Coefficients are
initialized from a global fit and then backfitted, alternately fitting type and part effects to the residuals. Each
step is an aggregation and a lookup join, so every type and part gets its own price regardless of cardinality.
"""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import (
    null_to_false,
    parse_comma_list,
    null_to_zero,
    present,
)
from millwright.functions.times import in_time_range
from millwright.models.forecasts import TRAINING_CUTOFF
from millwright.operators.lookups import join_lookup
from millwright.operators.staging import IterationStaging, stage
from millwright.sources.tables import read_events

# The effective number of jobs at which one iteration moves a price halfway to its unregularized estimate.
SHRINKAGE_PENALTY = 0.5
NUM_ITERATIONS = 3


def build_job_features(events_df: DataFrame) -> DataFrame:
    """Build the cost model features for events with a start time and a valid duration."""
    parts = F.coalesce(parse_comma_list("parts_used"), F.array())
    return events_df.where(present("start_time") & (F.col("downtime_min") >= 0)).select(
        "event_id",
        "start_time",
        "cost_eur",
        F.coalesce("maintenance_type", F.lit("unknown")).alias("type"),
        (F.col("downtime_min") / 60).alias("hours"),
        parts.alias("parts"),
        F.size(parts).alias("part_count"),
    )


def estimate_costs(
    events_df: DataFrame, cutoff: date, num_iterations: int = NUM_ITERATIONS
) -> DataFrame:
    """Train on jobs with a valid cost that started before ``cutoff``, and predict the cost of all other jobs."""
    is_training = null_to_false(
        in_time_range("start_time", None, cutoff) & (F.col("cost_eur") >= 0)
    )
    jobs_df = _with_baseline_estimate(
        stage(build_job_features(events_df).withColumn("trains", is_training))
    )
    with IterationStaging(events_df.sparkSession) as staging:
        for _ in range(num_iterations):
            jobs_df = staging.carry(
                _apply_part_corrections(_apply_type_corrections(jobs_df))
            ).frame
    predicted_cost = F.greatest("estimate", F.lit(0.0)).alias("predicted_cost_eur")
    return jobs_df.where(~F.col("trains")).select(
        "event_id", "cost_eur", predicted_cost
    )


def maintenance_cost_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict cost from type, duration and parts for jobs from ``cutoff`` onward and jobs without a valid cost."""
    columns = (
        "maintenance_type",
        "start_time",
        "downtime_min",
        "parts_used",
        "cost_eur",
    )
    return estimate_costs(read_events(spark, data_dir, *columns), cutoff)


def _with_baseline_estimate(jobs_df: DataFrame) -> DataFrame:
    """Add an initial ``estimate`` based on a global fee, hourly rate and price per part."""
    training_df = jobs_df.where("trains")
    count, mean, stddev = training_df.agg(
        F.count("*"), F.avg("cost_eur"), F.stddev_pop("cost_eur")
    ).first()
    if not stddev:
        return jobs_df.withColumn("estimate", F.lit(mean or 0.0))
    # Spark's regParam is per row and in units of the label's standard deviation.
    regression = LinearRegression(
        labelCol="cost_eur",
        regParam=SHRINKAGE_PENALTY * stddev / count,
        standardization=False,
    )
    model = regression.fit(
        VectorAssembler(
            inputCols=["hours", "part_count"], outputCol="features"
        ).transform(training_df)
    )
    per_hour, per_part = model.coefficients.toArray().tolist()
    return jobs_df.withColumn(
        "estimate",
        model.intercept + per_hour * F.col("hours") + per_part * F.col("part_count"),
    )


def _apply_type_corrections(jobs_df: DataFrame) -> DataFrame:
    """Update the estimates with a ridge regression of the residuals on hours for each maintenance type."""
    hours, residual = F.col("hours"), _residual()
    count = F.count("*") + SHRINKAGE_PENALTY
    sum_squares = F.sum(hours * hours) + SHRINKAGE_PENALTY
    rate = (F.sum(hours * residual) - F.sum(hours) * F.sum(residual) / count) / (
        sum_squares - F.sum(hours) ** 2 / count
    )
    fee = (F.sum(residual) - rate * F.sum(hours)) / count
    corrections_df = (
        jobs_df.where("trains")
        .groupBy("type")
        .agg(fee.alias("fee"), rate.alias("rate"))
    )
    corrected = F.col("estimate") + null_to_zero(F.col("fee") + F.col("rate") * hours)
    return (
        join_lookup(jobs_df, corrections_df, ["type"], "left")
        .withColumn("estimate", corrected)
        .select(jobs_df.columns)
    )


def _apply_part_corrections(jobs_df: DataFrame) -> DataFrame:
    """Adjust each part's price by its mean share of the residuals, weighting jobs inversely to their part count."""
    job_parts_df = jobs_df.withColumn("part", F.explode("parts"))
    share = 1 / F.col("part_count")
    markup = F.sum(share * share * _residual()) / (F.sum(share) + SHRINKAGE_PENALTY)
    part_markups_df = join_lookup(
        job_parts_df,
        job_parts_df.where("trains").groupBy("part").agg(markup.alias("markup")),
        ["part"],
    )
    job_markups_df = part_markups_df.groupBy("event_id").agg(
        F.sum("markup").alias("markup")
    )
    corrected = F.col("estimate") + null_to_zero("markup")
    return (
        jobs_df.join(job_markups_df, "event_id", "left")
        .withColumn("estimate", corrected)
        .select(jobs_df.columns)
    )


def _residual() -> Column:
    return F.col("cost_eur") - F.col("estimate")

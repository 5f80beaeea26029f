"""Per-line Weibull lifetime models: a shape above 1 means wear-out, near 1 random failure, below 1 early failure."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import present, has_multiple_values
from millwright.functions.rules import is_breakdown
from millwright.functions.times import hours_between
from millwright.maintenance.reliability import with_gap_hours
from millwright.operators.lookups import join_lookup
from millwright.operators.staging import IterationStaging, stage
from millwright.schemas import LINE_KEY
from millwright.sources.tables import read_event_sequences

MIN_INTERVALS = 5
# Newton's method converges quadratically, so the error after a step this small is roughly its square.
CONVERGENCE_TOLERANCE = 1e-6


def compute_time_between_breakdowns(events_df: DataFrame) -> DataFrame:
    """Return each line's ``hours`` between breakdowns, plus its right-censored last interval (``complete`` = false)."""
    breakdowns_df = stage(
        events_df.where(is_breakdown()).select(*LINE_KEY, "start_time").distinct()
    )
    uncensored_df = with_gap_hours(breakdowns_df).select(
        *LINE_KEY, F.col("gap_hours").alias("hours"), F.lit(True).alias("complete")
    )
    latest_df = breakdowns_df.groupBy(*LINE_KEY).agg(
        F.max("start_time").alias("last_start")
    )
    censored_df = latest_df.select(
        *LINE_KEY,
        hours_between("last_start", events_df.agg(F.max("start_time")).scalar()),
        F.lit(False)
    )
    return uncensored_df.union(censored_df).where(F.col("hours") > 0)


def fit_weibull(
    intervals_df: DataFrame, min_intervals: int = MIN_INTERVALS
) -> DataFrame:
    """Fit the maximum-likelihood shape and scale for each line with enough uncensored intervals, not all equal.

    With u = ln(hours / longest) and weights exp(shape * u), the shape solves
    weighted_mean(u) - 1 / shape = mean(u over uncensored intervals). The left side increases with the shape, so
    a bracketed Newton's method always converges. Each iteration is one aggregation over all unconverged lines.
    """
    intervals_df = stage(intervals_df)
    uncensored_hours = F.when(F.col("complete"), F.col("hours"))
    initial_df = (
        intervals_df.groupBy(*LINE_KEY)
        .agg(
            F.count(uncensored_hours).alias("gaps"),
            F.max("hours").alias("longest"),
            (F.avg(F.log(uncensored_hours)) - F.log(F.max("hours"))).alias("target"),
            F.when(
                has_multiple_values(uncensored_hours),
                F.stddev_pop(F.log(uncensored_hours)),
            ).alias("log_spread"),
        )
        .where((F.col("gaps") >= min_intervals) & present("log_spread"))
        .withColumns(
            {
                "low": -1 / F.col("target"),
                "high": F.lit(math.inf),
                "settled": F.lit(False),
            }
        )
        .withColumn(
            "shape", F.greatest(math.pi / math.sqrt(6) / F.col("log_spread"), "low")
        )
    )
    has_converged = F.col("settled")
    with IterationStaging(intervals_df.sparkSession) as staging:
        state = staging.carry(initial_df)
        while True:
            updated_df = _newton_step(
                join_lookup(intervals_df, state.where(~has_converged), LINE_KEY)
            )
            all_lines_df = updated_df.unionByName(
                state.frame.where(has_converged), allowMissingColumns=True
            )
            state = staging.carry(all_lines_df, unsettled=F.count_if(~has_converged))
            if not state.metrics["unsettled"]:
                return state.frame.select(*LINE_KEY, "gaps", "shape", "scale_hours")


def breakdown_weibull_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull model to each line's times between breakdowns, to distinguish wear-out from random failure."""
    return fit_weibull(
        compute_time_between_breakdowns(read_event_sequences(spark, data_dir, "reason"))
    )


def _newton_step(intervals_df: DataFrame) -> DataFrame:
    shape, mean, low, high = map(F.col, ("shape", "mean", "low", "high"))
    u = F.log(F.col("hours") / F.col("longest"))
    weight = F.exp(shape * u)
    moments_df = intervals_df.groupBy(
        *LINE_KEY, "gaps", "longest", "target", "low", "high", "shape"
    ).agg(
        F.sum(weight).alias("weight"),
        (F.sum(weight * u) / F.sum(weight)).alias("mean"),
        (F.sum(weight * u * u) / F.sum(weight)).alias("mean_square"),
    )
    residual = mean - 1 / shape - F.col("target")
    step = -residual / (F.col("mean_square") - mean * mean + 1 / (shape * shape))
    has_converged = F.abs(step) <= CONVERGENCE_TOLERANCE * shape
    bracketed_df = moments_df.withColumns(
        {
            "low": F.when(residual < 0, shape).otherwise(low),
            "high": F.when(residual > 0, shape).otherwise(high),
        }
    )
    candidate = shape + step
    return bracketed_df.withColumns(
        {
            "settled": has_converged,
            "shape": F.when(
                has_converged | ((candidate > low) & (candidate < high)), candidate
            ).otherwise((low + high) / 2),
            "scale_hours": F.when(
                has_converged,
                F.col("longest")
                * F.exp(
                    (F.log(F.col("weight") / F.col("gaps")) + step * mean) / candidate
                ),
            ),
        }
    )

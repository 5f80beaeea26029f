"""Detect upward vibration drift from each line's first-week baseline using a cumulative sum (CUSUM)."""

from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import stddev_or_null, present
from millwright.functions.rules import is_producing
from millwright.functions.times import date_of
from millwright.models.kernels import cusum
from millwright.operators.lookups import join_lookup, with_group_aggregates
from millwright.operators.sequences import sum_before, with_running_aggregates
from millwright.operators.staging import IterationStaging
from millwright.schemas import LINE_KEY, READING_KEY
from millwright.sources.tables import read_readings

BASELINE_PERIOD = timedelta(days=7)
# The per-reading slack and the alarm threshold are both in baseline standard deviations.
CUSUM_SLACK = 0.5
ALARM_THRESHOLD = 5.0
READINGS_PER_CHUNK = 20_000


def detect_drift(
    readings_df: DataFrame, readings_per_chunk: int = READINGS_PER_CHUNK
) -> DataFrame:
    """Return reading and alarm counts, peak CUSUM and first alarm time per line and date after the baseline period."""
    timestamp = F.col("timestamp")
    vibration = F.col("vibration_mm_s")
    vibration_df = with_group_aggregates(
        readings_df.where(is_producing() & present(vibration)).select(
            *READING_KEY, vibration
        ),
        LINE_KEY,
        baseline_end=F.min(timestamp) + BASELINE_PERIOD,
    )
    in_baseline = timestamp < F.col("baseline_end")
    baselines_df = (
        vibration_df.where(in_baseline)
        .groupBy(*LINE_KEY)
        .agg(F.avg(vibration).alias("mean"), stddev_or_null(vibration).alias("spread"))
        .where(F.col("spread") > 0)
    )
    z_scores_df = join_lookup(
        vibration_df.where(~in_baseline), baselines_df, LINE_KEY
    ).select(
        *READING_KEY, ((vibration - F.col("mean")) / F.col("spread")).alias("score")
    )
    is_alarm = F.col("cusum") > ALARM_THRESHOLD
    return (
        _with_cusum(z_scores_df, readings_per_chunk)
        .groupBy(date_of(timestamp).alias("date"), *LINE_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_alarm).alias("alarms"),
            F.max("cusum").alias("max_cusum"),
            F.min(F.when(is_alarm, timestamp)).alias("first_alarm"),
        )
    )


def vibration_drift_cusum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained vibration above each line's first-week baseline, resetting the CUSUM after each alarm."""
    return detect_drift(
        read_readings(spark, data_dir, "produced_qty", "vibration_mm_s")
    )


def _with_cusum(z_scores_df: DataFrame, readings_per_chunk: int) -> DataFrame:
    """Compute each line's CUSUM in parallel chunks, although each chunk depends on the previous one.

    Every chunk initially starts from 0. Chunks whose start differs from the previous chunk's final value are
    recomputed from that value until none remain, which matches the sequential result exactly. The CUSUM no
    longer depends on its start once it reaches 0, so a line of any length usually converges after one
    correction, and a single-chunk line needs none.
    """

    @F.pandas_udf("array<double>")
    def cusum_udf(chunks: pd.Series, starts: pd.Series) -> pd.Series:
        return pd.Series(
            [
                cusum(chunk, start, CUSUM_SLACK, ALARM_THRESHOLD)
                for chunk, start in zip(chunks, starts, strict=True)
            ]
        )

    chunk_key = [*LINE_KEY, "chunk"]
    chunks_df = (
        with_running_aggregates(
            z_scores_df, LINE_KEY, ["timestamp"], position=sum_before(F.lit(1))
        )
        .groupBy(
            *LINE_KEY, F.floor(F.col("position") / readings_per_chunk).alias("chunk")
        )
        .agg(F.sort_array(F.collect_list(F.struct("timestamp", "score"))).alias("rows"))
        .select(*chunk_key, "rows.timestamp", "rows.score", F.lit(0.0).alias("start"))
        .withColumn("cusum", cusum_udf("score", "start"))
    )
    with IterationStaging(z_scores_df.sparkSession) as staging:
        while True:
            staged_df = staging.carry(chunks_df).frame
            previous_ends_df = staged_df.select(
                *LINE_KEY,
                (F.col("chunk") + 1).alias("chunk"),
                F.element_at("cusum", -1).alias("handed"),
            )
            stale_df = staged_df.join(previous_ends_df, chunk_key).where(
                F.col("handed") != F.col("start")
            )
            if stale_df.isEmpty():
                return staged_df.select(
                    *LINE_KEY, F.inline(F.arrays_zip("timestamp", "cusum"))
                )
            recomputed_df = stale_df.withColumns(
                {"start": F.col("handed"), "cusum": cusum_udf("score", "handed")}
            ).drop("handed")
            chunks_df = staged_df.join(
                stale_df.select(chunk_key), chunk_key, "anti"
            ).unionByName(recomputed_df)

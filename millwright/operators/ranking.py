"""Top-k reports and full rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.operators.lookups import join_lookup
from millwright.operators.sequences import sum_after, with_running_aggregates
from millwright.operators.staging import stage

# Scores are rounded to this precision so that floating-point summation order cannot break a tie.
SCORE_DECIMALS = 9
SLICES_PER_SCORE_UNIT = 10_000


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position``.

    Spark applies the per-group limit in every input task, so a large group is never shuffled in full.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= n)


def with_rank(
    df: DataFrame, keys: Sequence[str], score_col: str, rank_col: str
) -> DataFrame:
    """Rank the rows of each group by a fractional score, highest first; ties share a rank.

    Ranks come from cumulative counts over a sliced histogram of the scores, so no group is sorted in one task.
    """
    scored = stage(df.withColumn("_score", F.round(score_col, SCORE_DECIMALS)))
    histogram = scored.groupBy(*keys, "_score").count()
    slice_id = F.floor(F.col("_score") * SLICES_PER_SCORE_UNIT)
    ranks = with_running_aggregates(
        histogram, keys, ["_score"], slice_id, better=sum_after("count")
    ).select(*keys, "_score", (F.col("better") + 1).cast("int").alias(rank_col))
    return join_lookup(scored, ranks, [*keys, "_score"]).select(*df.columns, rank_col)

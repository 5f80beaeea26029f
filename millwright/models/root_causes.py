"""Scrap root cause analysis using subgroup discovery over each reading's operating conditions."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import alias_all, present, safe_divide, sum_columns
from millwright.functions.rules import is_producing
from millwright.maintenance.impact import with_last_maintenance
from millwright.operators.lookups import join_lookup
from millwright.operators.sequences import sum_before, with_running_aggregates
from millwright.operators.staging import stage
from millwright.quality.flags import with_sensor_z_scores
from millwright.schemas import LINE_KEY, ROSTER, SENSORS
from millwright.sources.tables import read_events, read_readings, read_roster

MEASURES = ("readings", "produced", "scrap")
# A sensor value is high or low when it is more than this many standard deviations from its line's mean.
Z_SCORE_THRESHOLD = 1.0
# A log-likelihood ratio this high occurs by chance about once in a million tests.
MIN_EVIDENCE = 12.0
MAX_FACTORS = 2
MIN_READINGS = 20
SLICES_PER_DOUBLING = 1000


def aggregate_by_factors(
    readings_df: DataFrame, events_df: DataFrame, roster_df: DataFrame
) -> DataFrame:
    """Aggregate ``MEASURES`` by combination of candidate factors, over producing readings with a valid scrap count."""
    valid_df = readings_df.where(
        is_producing() & F.col("scrap_qty").between(0, F.col("produced_qty"))
    )
    with_skill_df = join_lookup(
        with_sensor_z_scores(valid_df),
        roster_df.select("operator_id", "skill_level"),
        ROSTER.key,
        "left",
    )

    def classify(z_score: Column) -> Column:
        return F.when(z_score > Z_SCORE_THRESHOLD, "high").when(
            z_score < -Z_SCORE_THRESHOLD, "low"
        )

    enriched_df = with_last_maintenance(
        with_skill_df.withColumns(
            {sensor: classify(F.col(sensor)) for sensor in SENSORS}
        ),
        events_df,
    )
    hours = F.col("hours_since")
    recency = (
        F.when(hours < 4, "last 4 hours")
        .when(hours < 24, "last day")
        .when(present(hours), "over a day ago")
    )
    derived_factors = alias_all(line=F.concat_ws("/", *LINE_KEY), maintenance=recency)
    factors = ["product_id", "shift", "skill_level", *SENSORS, *derived_factors]
    return enriched_df.groupBy(factors).agg(
        F.count("*").alias("readings"),
        F.sum("produced_qty").alias("produced"),
        F.sum("scrap_qty").alias("scrap"),
    )


def rank_patterns(
    totals_df: DataFrame,
    max_factors: int = MAX_FACTORS,
    min_readings: int = MIN_READINGS,
    min_evidence: float = MIN_EVIDENCE,
) -> DataFrame:
    """Rank all patterns of factor values associated with a higher scrap rate, strongest evidence first.

    Every column of ``totals_df`` other than ``MEASURES`` is a factor. Each pattern is compared with the highest
    scrap rate among its parents (the patterns with one condition removed), and a single condition with the
    overall rate. A combination is therefore reported only for scrap that none of its parents explains.
    ``evidence`` is the binomial log-likelihood ratio, which accounts for both effect size and production
    volume. It indicates association, not causation.
    """
    frequent_df = _aggregate_patterns(totals_df, max_factors).where(
        F.col("readings") >= min_readings
    )
    patterns_df = stage(
        frequent_df.withColumn("scrap_rate", F.col("scrap") / F.col("produced"))
    )
    parents_df = patterns_df.where(F.size("conditions") < max_factors).select(
        F.col("conditions").alias("parent"), F.col("scrap_rate").alias("parent_rate")
    )
    children_df = patterns_df.withColumn("dropped", F.explode("conditions")).withColumn(
        "parent", F.array_remove("conditions", F.col("dropped"))
    )
    produced, scrap, rate, expected_rate = map(
        F.col, ("produced", "scrap", "scrap_rate", "expected_rate")
    )
    log_likelihood_ratio = produced * (
        _log_likelihood(rate, expected_rate)
        + _log_likelihood(1 - rate, 1 - expected_rate)
    )
    significant_df = (
        join_lookup(children_df, parents_df, ["parent"])
        .groupBy(patterns_df.columns)
        .agg(F.max("parent_rate").alias("expected_rate"))
        .where(rate > expected_rate)
        .select(
            F.array_join("conditions", " & ").alias("pattern"),
            F.size("conditions").alias("factors"),
            *MEASURES,
            rate,
            expected_rate,
            (scrap - produced * expected_rate).alias("excess_scrap"),
            log_likelihood_ratio.alias("evidence"),
        )
        .where(F.col("evidence") >= min_evidence)
    )
    sort_key = -F.round("evidence", 6)
    slice_id = F.floor(-F.log2(1 - sort_key) * SLICES_PER_DOUBLING)
    staged_df = stage(significant_df.withColumn("weakness", sort_key))
    ranked_df = with_running_aggregates(
        staged_df, [], ["weakness", "pattern"], slice_id, stronger=sum_before(F.lit(1))
    )
    return ranked_df.select(
        (F.col("stronger") + 1).alias("position"), *significant_df.columns
    )


def scrap_root_causes(
    spark: SparkSession,
    data_dir: str,
    max_factors: int = MAX_FACTORS,
    min_readings: int = MIN_READINGS,
    min_evidence: float = MIN_EVIDENCE,
) -> DataFrame:
    """Rank the patterns of product, line, shift, skill, sensor state and maintenance associated with scrap."""
    columns = (
        "shift",
        "product_id",
        "produced_qty",
        "scrap_qty",
        *SENSORS,
        "operator_id",
    )
    readings_df = read_readings(spark, data_dir, *columns)
    roster_df = read_roster(spark, data_dir, "skill_level")
    totals_df = aggregate_by_factors(
        readings_df, read_events(spark, data_dir), roster_df
    )
    return rank_patterns(totals_df, max_factors, min_readings, min_evidence)


def _aggregate_patterns(totals_df: DataFrame, max_factors: int) -> DataFrame:
    """Aggregate ``MEASURES`` for every observed combination of up to ``max_factors`` ``conditions``.

    Only the line factor's cardinality grows with the data, so patterns without it use a rollup across lines.
    """
    factors = sorted(set(totals_df.columns) - set(MEASURES))
    subsets = [
        list(subset)
        for size in range(max_factors + 1)
        for subset in combinations(factors, size)
    ]
    by_line_df = stage(totals_df)
    across_lines_df = by_line_df.groupBy(
        [name for name in factors if name != "line"]
    ).agg(*sum_columns(*MEASURES))
    return _aggregate_grouping_sets(
        by_line_df, [subset for subset in subsets if "line" in subset]
    ).union(
        _aggregate_grouping_sets(
            across_lines_df, [subset for subset in subsets if "line" not in subset]
        )
    )


def _aggregate_grouping_sets(
    totals_df: DataFrame, subsets: Sequence[list[str]]
) -> DataFrame:
    """Aggregate one grouping set per subset of factors, dropping groups in which a grouped factor is null."""
    factors = sorted(set().union(*subsets))
    conditions = F.array_compact(
        F.array(*(F.concat(F.lit(f"{name}="), name) for name in factors))
    )
    return (
        totals_df.groupingSets(subsets, *factors)
        .agg(F.bit_count(F.grouping_id()).alias("left_open"), *sum_columns(*MEASURES))
        .withColumn("conditions", conditions)
        .where(F.size("conditions") + F.col("left_open") == len(factors))
        .select("conditions", *MEASURES)
    )


def _log_likelihood(observed: Column, expected: Column) -> Column:
    return F.when(
        observed > 0, observed * F.log(safe_divide(observed, expected))
    ).otherwise(0.0)

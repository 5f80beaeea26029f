"""Predict the probability that a line breaks down within the next few hours from its sensor history."""

from datetime import date, timedelta
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import null_to_false, present, safe_divide
from millwright.functions.rules import is_breakdown, is_producing
from millwright.functions.times import in_time_range, timestamp_literal
from millwright.models.forecasts import TRAINING_CUTOFF
from millwright.operators.lookups import with_group_aggregates
from millwright.operators.sequences import (
    greatest_before,
    least_after,
    with_running_aggregates,
)
from millwright.operators.staging import stage
from millwright.schemas import BOOLEAN, LINE_KEY, READING_KEY, schema
from millwright.sources.folders import scratch_path
from millwright.sources.tables import create_literal_df, read_events, read_readings

MODEL_NAME = "breakdown_risk"
PREDICTION_HORIZON = timedelta(hours=4)
SIGNAL_COLUMNS = ("vibration_mm_s", "temperature_c", "performance", "quality")
READING_INPUT_COLUMNS = (
    *SIGNAL_COLUMNS,
    "produced_qty",
    "availability",
    "maintenance_type",
)
# A half-hour reading above this availability is steady state and stays representative for the lookback window.
STEADY_STATE_AVAILABILITY = 0.8
LOOKBACK_WINDOW = timedelta(hours=8)
# Knots of the piecewise-linear features, expressed as multiples of the line's baseline for each signal.
VIBRATION_KNOTS = (1.0, 1.15, 1.3, 1.5, 1.8, 2.2, 3.0, 4.0)
KNOTS = {
    "vibration_mm_s": VIBRATION_KNOTS,
    "remembered_vibration": VIBRATION_KNOTS,
    "temperature_c": (1.0, 1.05, 1.1, 1.2),
    "quality": (0.92, 0.96, 1.0),
    "performance": (0.85, 1.0),
}
STATES = ("producing", "in_repair")
TRAINING_DECIMALS = 2


def build_examples(
    readings_df: DataFrame, events_df: DataFrame, cutoff: date
) -> DataFrame:
    """Return each reading's signals and states, labelled with whether its line ``broke_down`` within the horizon.

    Signals are normalized by the line's baseline before ``cutoff``. An idle line gives no usable signal, so
    its last steady-state vibration is forward-filled, unless the line has been under repair since.
    """
    timestamp = F.col("timestamp")
    in_repair = F.col("in_repair")
    is_steady = is_producing() & null_to_false(
        F.col("availability") > STEADY_STATE_AVAILABILITY
    )
    in_baseline = is_steady & in_time_range(timestamp, None, cutoff)
    # The geometric mean is robust to spikes and, unlike a median, needs only a sum.
    baselines = {
        f"usual_{name}": F.exp(F.avg(F.when(in_baseline, F.log(name))))
        for name in SIGNAL_COLUMNS
    }
    signals_df = with_group_aggregates(readings_df, LINE_KEY, **baselines).select(
        *READING_KEY,
        *(
            F.when(is_producing(), safe_divide(name, f"usual_{name}")).alias(name)
            for name in SIGNAL_COLUMNS
        ),
        is_producing().alias("producing"),
        null_to_false(F.col("maintenance_type") == "Repair").alias("in_repair"),
        (is_steady & present("vibration_mm_s")).alias("telling"),
    )
    breakdowns_df = events_df.where(is_breakdown()).select(
        *LINE_KEY, "start_time", F.col("start_time").alias("timestamp")
    )
    observation = F.struct(
        timestamp, F.when(~in_repair, F.col("vibration_mm_s")).alias("vibration")
    )
    timeline_df = with_running_aggregates(
        signals_df.unionByName(breakdowns_df, allowMissingColumns=True).withColumn(
            "is_reading", ~present("start_time")
        ),
        LINE_KEY,
        ["timestamp", "is_reading"],
        last=greatest_before(F.when(F.col("telling") | in_repair, observation)),
        next_breakdown=least_after("start_time"),
    )
    can_forward_fill = (
        ~F.col("telling")
        & ~in_repair
        & (F.col("last.timestamp") >= timestamp - LOOKBACK_WINDOW)
    )
    return timeline_df.where("is_reading").select(
        *READING_KEY,
        *SIGNAL_COLUMNS,
        *STATES,
        F.when(can_forward_fill, F.col("last.vibration")).alias("remembered_vibration"),
        null_to_false(F.col("next_breakdown") <= timestamp + PREDICTION_HORIZON).alias(
            "broke_down"
        ),
    )


def train_risk_model(examples_df: DataFrame, cutoff: date, output_dir: str) -> None:
    """Fit and save a logistic regression on the examples whose prediction horizon ends before ``cutoff``.

    Examples are first aggregated into weighted rows by their rounded signals. This bounds the number of rows
    the solver scans in each iteration, regardless of input size.
    """
    binned_signals = (
        F.round(_clip_signal(name), TRAINING_DECIMALS).alias(name) for name in KNOTS
    )
    history_df = examples_df.where(
        F.col("timestamp") < timestamp_literal(cutoff) - PREDICTION_HORIZON
    )
    # Add one pseudo-observation per class, as in Laplace smoothing, so the model can be fitted without history.
    smoothing_df = create_literal_df(
        examples_df.sparkSession, [(False,), (True,)], schema(broke_down=BOOLEAN)
    )
    counts_df = (
        history_df.unionByName(smoothing_df, allowMissingColumns=True)
        .groupBy(*binned_signals, *STATES, "broke_down")
        .count()
    )
    training_df = _with_features(stage(counts_df)).withColumn(
        "label", F.col("broke_down").cast("double")
    )
    model = LogisticRegression(
        weightCol="count", regParam=0.001, maxIter=30, tol=1e-4
    ).fit(training_df)
    model.write().overwrite().save(f"{output_dir}/{MODEL_NAME}")


def score_risk(examples_df: DataFrame, output_dir: str) -> DataFrame:
    """Load the saved model and predict each example's ``risk``."""
    scored_df = LogisticRegressionModel.load(f"{output_dir}/{MODEL_NAME}").transform(
        _with_features(examples_df)
    )
    return scored_df.select(
        *READING_KEY,
        "broke_down",
        vector_to_array(F.col("probability"))[1].alias("risk"),
    )


def breakdown_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save the four-hour breakdown risk model, then score the readings from ``cutoff`` onward."""
    output_dir = output_dir or scratch_path(spark, "models")
    events_df = read_events(spark, data_dir, *LINE_KEY, "reason", "start_time")
    examples_df = stage(
        build_examples(
            read_readings(spark, data_dir, *READING_INPUT_COLUMNS), events_df, cutoff
        )
    )
    train_risk_model(examples_df, cutoff, output_dir)
    return score_risk(
        examples_df.where(in_time_range("timestamp", cutoff, None)), output_dir
    )


def _clip_signal(signal: str) -> Column:
    """Clip a signal to its outer knots, beyond which risk is constant. Nulls default to the baseline of 1.0."""
    return _clamp(F.coalesce(signal, F.lit(1.0)), KNOTS[signal][0], KNOTS[signal][-1])


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _with_features(examples_df: DataFrame) -> DataFrame:
    """Add ``features``: a piecewise-linear basis with one 0-to-1 ramp per knot interval, plus the state flags."""
    ramps = (
        _clamp((F.col(name) - low) / (high - low), 0.0, 1.0)
        for name, knots in KNOTS.items()
        for low, high in pairwise(knots)
    )
    features = F.array(
        *ramps, *(null_to_false(F.col(name)).cast("double") for name in STATES)
    )
    clipped_df = examples_df.withColumns({name: _clip_signal(name) for name in KNOTS})
    return clipped_df.withColumn("features", array_to_vector(features))

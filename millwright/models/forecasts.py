"""Per-line energy baselines and daily output forecasts, trained before a cutoff and compared with later actuals."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.columns import (
    null_to_zero,
    present,
    safe_divide,
    total,
    has_multiple_values,
)
from millwright.functions.times import DAY, in_time_range
from millwright.schemas import LINE_KEY, LINE_DAY_KEY
from millwright.sources.tables import read_readings

TRAINING_CUTOFF = date(2026, 3, 9)
MIN_TRAINING_READINGS = 30
# Output and temperature are treated as collinear if their squared correlation is this close to 1.
COLLINEARITY_TOLERANCE = 1e-12
# A weekday effect equal to this fraction of the line's overall median is shrunk by half.
WEEKDAY_EFFECT = 0.25


def fit_energy_baselines(readings_df: DataFrame, cutoff: date) -> DataFrame:
    """Regress energy on output and temperature per line, and compare later consumption with the least-squares fit.

    The coefficients, RMSE and expected total are all derived from moments, so a single aggregation is enough.
    """
    units = F.col("produced_qty")
    temperature = F.col("temperature_c")
    energy = F.col("energy_kwh")
    is_training = in_time_range("timestamp", None, cutoff)
    x, z, y = (F.when(is_training, value) for value in (units, temperature, energy))
    covariance_pairs = {
        "xx": (x, x),
        "zz": (z, z),
        "yy": (y, y),
        "xz": (x, z),
        "xy": (x, y),
        "zy": (z, y),
    }
    moments_df = (
        readings_df.where(present(temperature) & (energy >= 0) & (units >= 0))
        .groupBy(*LINE_KEY)
        .agg(
            F.count(y).alias("training_readings"),
            (has_multiple_values(x) & has_multiple_values(z)).alias("both_vary"),
            F.struct(
                F.avg(x).alias("x"), F.avg(z).alias("z"), F.avg(y).alias("y")
            ).alias("mean"),
            *(
                F.covar_pop(*pair).alias(name)
                for name, pair in covariance_pairs.items()
            ),
            F.count_if(~is_training).alias("later_readings"),
            total(F.when(~is_training, units)).alias("later_units"),
            total(F.when(~is_training, temperature)).alias("later_degrees"),
            total(F.when(~is_training, energy)).alias("actual_kwh"),
        )
    )
    xx, zz, yy, xz, xy, zy = map(F.col, covariance_pairs)
    determinant = xx * zz - xz * xz
    per_unit = (xy * zz - zy * xz) / determinant
    per_degree = (zy * xx - xy * xz) / determinant
    intercept = (
        F.col("mean.y") - per_unit * F.col("mean.x") - per_degree * F.col("mean.z")
    )
    holdout_readings, holdout_units, holdout_degrees = map(
        F.col, ("later_readings", "later_units", "later_degrees")
    )
    expected_kwh = (
        intercept * holdout_readings
        + per_unit * holdout_units
        + per_degree * holdout_degrees
    )
    is_full_rank = F.col("both_vary") & (determinant > COLLINEARITY_TOLERANCE * xx * zz)
    return moments_df.where(
        (F.col("training_readings") >= MIN_TRAINING_READINGS) & is_full_rank
    ).select(
        *LINE_KEY,
        "training_readings",
        intercept.alias("intercept"),
        per_unit.alias("kwh_per_unit"),
        per_degree.alias("kwh_per_degree"),
        F.sqrt(_clip_to_non_negative(yy - per_unit * xy - per_degree * zy)).alias(
            "rmse"
        ),
        "actual_kwh",
        expected_kwh.alias("expected_kwh"),
    )


def energy_baseline_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each line's energy use from output and temperature, and compare it with actual use from ``cutoff`` on."""
    return fit_energy_baselines(
        read_readings(spark, data_dir, "produced_qty", "temperature_c", "energy_kwh"),
        cutoff,
    )


def forecast_week(readings_df: DataFrame, cutoff: date) -> DataFrame:
    """Return forecast and actual output for the seven days from ``cutoff``, for each line with earlier readings.

    The forecast is the line's historical median for that weekday. Between its first and last reading, days with
    no readings count as 0, but a whole week with none is excluded as a shutdown. The median is noisy with only
    a few weeks of history, so it is shrunk toward the line's overall median unless the weekday effect is large,
    as on weekends. No group contains more than one line's daily totals.
    """
    day, produced = F.col("date"), F.col("produced")
    daily_df = (
        readings_df.where(in_time_range("timestamp", None, cutoff + 7 * DAY))
        .groupBy(*LINE_DAY_KEY)
        .agg(total("produced_qty").alias("produced"))
        .withColumn("offset", F.datediff(day, F.lit(cutoff)))
    )
    offset = F.col("offset")
    history_offsets = F.col("earlier")
    active_weeks = F.array_distinct(
        F.transform(history_offsets, lambda x: x - F.pmod(x, F.lit(7)))
    )
    calendar_df = (
        daily_df.groupBy(*LINE_KEY)
        .agg(
            F.collect_list(F.when(offset < 0, offset)).alias("earlier"),
            F.map_from_entries(F.collect_list(F.struct(offset, produced))).alias(
                "days"
            ),
        )
        .where(F.size(history_offsets) > 0)
        .withColumn("week", F.explode(F.array_append(active_weeks, 0)))
        .withColumn("offset", F.explode(F.sequence("week", F.col("week") + 6)))
        .where(
            (offset >= 0)
            | offset.between(F.array_min(history_offsets), F.array_max(history_offsets))
        )
        .withColumn("date", F.date_add(F.lit(cutoff), offset))
        .select(
            *LINE_DAY_KEY,
            null_to_zero(F.try_element_at("days", offset)).alias("produced"),
        )
    )
    historical_median = F.median(F.when(day < cutoff, produced))
    line_median = historical_median.over(Window.partitionBy(*LINE_KEY))
    weekday_effect = (
        historical_median.over(Window.partitionBy(*LINE_KEY, F.dayofweek(day)))
        - line_median
    )
    effect_weight = safe_divide(
        F.col("effect") ** 4,
        F.col("effect") ** 4 + (WEEKDAY_EFFECT * F.col("level")) ** 4,
    )
    forecast = _clip_to_non_negative(
        F.col("level") + null_to_zero(effect_weight * F.col("effect"))
    )
    return (
        calendar_df.withColumns({"level": line_median, "effect": weekday_effect})
        .where(day >= cutoff)
        .select(
            *LINE_DAY_KEY,
            produced.alias("actual_produced"),
            forecast.alias("forecast_produced"),
        )
    )


def daily_output_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return each line's forecast and actual daily output for the week starting at ``cutoff``."""
    return forecast_week(read_readings(spark, data_dir, "produced_qty"), cutoff)


def _clip_to_non_negative(value: Column) -> Column:
    return F.greatest(value, F.lit(0.0))

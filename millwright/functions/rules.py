"""Data quality and business rules. Each returns a non-null boolean column and does not filter rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.functions.columns import any_of, null_to_false, present
from millwright.functions.kpis import oee_calculated
from millwright.schemas import LINE_KEY, QUANTITIES

# Agreed thresholds for the data quality rules.
HIGH_PERFORMANCE_THRESHOLD = 1.2
OEE_TOLERANCE = 0.01
OUTLIER_STDDEVS = 3

# The standard breakdown label in the maintenance log, and the case-insensitive keyword shared by all its variants.
BREAKDOWN_LABEL = "Unplanned Breakdown"
BREAKDOWN_KEYWORD = "UNPLANNED"


def is_high_performance(threshold: float = HIGH_PERFORMANCE_THRESHOLD) -> Column:
    """Flag implausibly high performance, which indicates a stale baseline or a double-counting sensor."""
    return null_to_false(F.col("performance") > threshold)


def has_oee_mismatch(tolerance: float = OEE_TOLERANCE) -> Column:
    """Flag readings whose reported OEE differs from the calculated OEE by more than ``tolerance``."""
    return null_to_false(F.abs(F.col("oee") - oee_calculated()) > tolerance)


def has_negative_quantity() -> Column:
    return null_to_false(any_of(F.col(quantity) < 0 for quantity in QUANTITIES))


def is_producing() -> Column:
    """Flag readings with positive output. Idle lines have very different sensor baselines."""
    return null_to_false(F.col("produced_qty") > 0)


def is_unplanned() -> Column:
    return null_to_false(F.col("reason").rlike(f"(?i){BREAKDOWN_KEYWORD}"))


def is_breakdown() -> Column:
    """Flag unplanned maintenance with a non-null line key and start time."""
    return present(*LINE_KEY, "start_time") & is_unplanned()


def has_valid_amounts() -> Column:
    """Check that cost and downtime are both non-null and non-negative."""
    return (
        present("cost_eur", "downtime_min")
        & (F.col("cost_eur") >= 0)
        & (F.col("downtime_min") >= 0)
    )

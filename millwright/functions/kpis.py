"""Column expressions for shop-floor KPIs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.functions.columns import ColumnOrName, to_column, null_to_zero


def oee_factor_product() -> Column:
    """Return availability * performance * quality, or null if any factor is null."""
    return F.col("availability") * F.col("performance") * F.col("quality")


def oee_calculated() -> Column:
    """Compute uncapped overall equipment effectiveness (OEE) from its factors, or 0 if any factor is null."""
    return null_to_zero(oee_factor_product())


def scrap_rate(
    scrap: ColumnOrName = "total_scrap", produced: ColumnOrName = "total_produced"
) -> Column:
    """Return the fraction of output scrapped: 0 if there is no output, null if there is output but scrap is null."""
    return F.when(
        to_column(produced) > 0, to_column(scrap) / to_column(produced)
    ).otherwise(0.0)


def efficiency_score(
    oee: ColumnOrName = "avg_oee", rate: ColumnOrName = "scrap_rate"
) -> Column:
    """Return the reported OEE discounted by the scrap rate."""
    return to_column(oee) * (1 - to_column(rate))

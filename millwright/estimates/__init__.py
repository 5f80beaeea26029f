"""Approximate statistics with documented error bounds, computed from bounded-size sketches."""

from millwright.estimates.counts import (
    approx_distinct_activity,
    approx_frequent_defects,
)
from millwright.estimates.quantiles import (
    approx_maintenance_quantiles,
    approx_sensor_bands,
)

__all__ = [
    "approx_distinct_activity",
    "approx_frequent_defects",
    "approx_maintenance_quantiles",
    "approx_sensor_bands",
]

"""Data quality audits that flag and explain issues in the feeds without modifying the data."""

from millwright.quality.deliveries import (
    data_quality_scorecard,
    delivery_lateness,
    duplicate_key_report,
    telemetry_gaps,
)
from millwright.quality.distributions import sensor_distribution_drift
from millwright.quality.flags import (
    maintenance_interval_flags,
    reading_quality_flags,
    sensor_outlier_flags,
)
from millwright.quality.oee import high_performance_runs, oee_sync_audit
from millwright.quality.profile import telemetry_profile
from millwright.quality.sensors import (
    missing_value_bias,
    sensor_gap_fill,
    stuck_sensor_runs,
)

__all__ = [
    "data_quality_scorecard",
    "delivery_lateness",
    "duplicate_key_report",
    "high_performance_runs",
    "maintenance_interval_flags",
    "missing_value_bias",
    "oee_sync_audit",
    "reading_quality_flags",
    "sensor_distribution_drift",
    "sensor_gap_fill",
    "sensor_outlier_flags",
    "stuck_sensor_runs",
    "telemetry_gaps",
    "telemetry_profile",
]

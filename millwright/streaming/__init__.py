"""Tables maintained with Structured Streaming, with exact results even for arbitrarily late data."""

from millwright.streaming.alerts import stream_vibration_alerts
from millwright.streaming.breakdowns import stream_breakdown_context
from millwright.streaming.facts import (
    stream_clean_readings,
    stream_maintenance_spend,
    stream_shift_facts,
)
from millwright.streaming.health import stream_line_status
from millwright.streaming.ingest import stream_csv_ingest
from millwright.streaming.windows import stream_sensor_windows

__all__ = [
    "stream_breakdown_context",
    "stream_clean_readings",
    "stream_csv_ingest",
    "stream_line_status",
    "stream_maintenance_spend",
    "stream_sensor_windows",
    "stream_shift_facts",
    "stream_vibration_alerts",
]

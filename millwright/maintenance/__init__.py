"""Reports on maintenance cost, downtime, reliability and spare parts."""

from millwright.maintenance.downtime import (
    net_daily_downtime,
    peak_concurrent_maintenance,
    technician_daily_workload,
)
from millwright.maintenance.impact import (
    maintenance_before_after,
    maintenance_output_loss,
    shift_maintenance_attribution,
    time_since_maintenance,
)
from millwright.maintenance.parts import (
    frequent_part_kits,
    parts_consumption,
    spare_part_reorder_points,
)
from millwright.maintenance.reliability import (
    due_date_compliance,
    line_reliability,
    technician_fix_rate,
)
from millwright.maintenance.stoppages import unbooked_stoppages
from millwright.maintenance.summary import (
    maintenance_csv_summary,
    maintenance_questions,
    maintenance_summary,
    maintenance_summary_cube,
)

__all__ = [
    "due_date_compliance",
    "frequent_part_kits",
    "line_reliability",
    "maintenance_before_after",
    "maintenance_csv_summary",
    "maintenance_output_loss",
    "maintenance_questions",
    "maintenance_summary",
    "maintenance_summary_cube",
    "net_daily_downtime",
    "parts_consumption",
    "peak_concurrent_maintenance",
    "shift_maintenance_attribution",
    "spare_part_reorder_points",
    "technician_daily_workload",
    "technician_fix_rate",
    "time_since_maintenance",
    "unbooked_stoppages",
]

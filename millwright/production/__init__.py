"""Reports on output, efficiency, stops and scrap."""

from millwright.production.costing import work_order_costing
from millwright.production.efficiency import (
    oee_loss_breakdown,
    rolling_line_oee,
    weakest_shifts,
    weekly_factory_ranking,
)
from millwright.production.output import (
    hourly_production_board,
    product_energy_intensity,
    weekday_hour_profile,
    work_order_progress,
)
from millwright.production.scrap import (
    defect_pareto,
    scrap_control_chart,
    sensor_scrap_correlation,
)
from millwright.production.stops import (
    changeover_recovery,
    machine_state_episodes,
    stop_reason_losses,
)

__all__ = [
    "changeover_recovery",
    "defect_pareto",
    "hourly_production_board",
    "machine_state_episodes",
    "oee_loss_breakdown",
    "product_energy_intensity",
    "rolling_line_oee",
    "scrap_control_chart",
    "sensor_scrap_correlation",
    "stop_reason_losses",
    "weakest_shifts",
    "weekday_hour_profile",
    "weekly_factory_ranking",
    "work_order_costing",
    "work_order_progress",
]

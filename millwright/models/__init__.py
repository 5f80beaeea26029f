"""Baselines, statistical models and forecasts trained on the feeds."""

from millwright.models.breakdown_risk import breakdown_risk_model
from millwright.models.costs import maintenance_cost_model
from millwright.models.drift import vibration_drift_cusum
from millwright.models.forecasts import daily_output_forecast, energy_baseline_model
from millwright.models.lifetimes import breakdown_weibull_fit
from millwright.models.regimes import operating_regime_clusters
from millwright.models.root_causes import scrap_root_causes
from millwright.models.survival import repair_survival_curves

__all__ = [
    "breakdown_risk_model",
    "breakdown_weibull_fit",
    "daily_output_forecast",
    "energy_baseline_model",
    "maintenance_cost_model",
    "operating_regime_clusters",
    "repair_survival_curves",
    "scrap_root_causes",
    "vibration_drift_cusum",
]

"""Cleaned readings, the shift facts built from them, and their rollups."""

from millwright.facts.readings import clean_readings
from millwright.facts.rollups import facts_rollup
from millwright.facts.shifts import (
    fact_restatements,
    line_day_maintenance,
    production_day_facts,
)

__all__ = [
    "clean_readings",
    "fact_restatements",
    "facts_rollup",
    "line_day_maintenance",
    "production_day_facts",
]

"""Reports on operators, their assignments and their crews."""

from millwright.workforce.assignments import (
    operator_assignment_audit,
    readings_with_operator,
    shared_crew_groups,
)
from millwright.workforce.people import (
    certification_coverage,
    operator_daily_labour,
    operator_scorecard,
)

__all__ = [
    "certification_coverage",
    "operator_assignment_audit",
    "operator_daily_labour",
    "operator_scorecard",
    "readings_with_operator",
    "shared_crew_groups",
]

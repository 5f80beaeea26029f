"""Multi-step jobs that publish tables: loads, refreshes, audits, backfills and merges."""

from millwright.plans.audit import fact_table_audit
from millwright.plans.backfill import backfill_shift_facts
from millwright.plans.incremental import incremental_shift_facts
from millwright.plans.lineage import fact_source_lineage
from millwright.plans.loads import (
    csv_quarantine,
    load_maintenance_csv,
    load_roster_csv,
    load_telemetry_csv,
    recover_reordered_telemetry,
    strict_file_validation,
)
from millwright.plans.refresh import (
    csv_to_shift_facts,
    last_week_line_report,
    run_stage_counts,
    shift_facts,
)
from millwright.plans.roster import roster_history
from millwright.plans.upserts import merge_csv_into_readings, upsert_maintenance_events

__all__ = [
    "backfill_shift_facts",
    "csv_quarantine",
    "csv_to_shift_facts",
    "fact_source_lineage",
    "fact_table_audit",
    "incremental_shift_facts",
    "last_week_line_report",
    "load_maintenance_csv",
    "load_roster_csv",
    "load_telemetry_csv",
    "merge_csv_into_readings",
    "recover_reordered_telemetry",
    "roster_history",
    "run_stage_counts",
    "shift_facts",
    "strict_file_validation",
    "upsert_maintenance_events",
]

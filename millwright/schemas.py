"""Schemas and keys for the three factory feeds, and the schema of the published fact table."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
# Timestamps are UTC and stored without a time zone, so results do not depend on the session time zone.
TIME = TimestampNTZType()

LINE_KEY = ("factory_id", "line_id")
LINE_DAY_KEY = ("date", *LINE_KEY)
SHIFT_GRAIN = (*LINE_DAY_KEY, "shift")
READING_KEY = ("timestamp", *LINE_KEY)

SENSORS = ("vibration_mm_s", "temperature_c", "pressure_bar")
OEE_FACTORS = ("availability", "performance", "quality")
QUANTITIES = ("planned_qty", "produced_qty", "scrap_qty", "defects_count")

READING_PERIOD = timedelta(minutes=30)
# Allows for a few minutes of clock drift on a line; a longer gap indicates a missing reading.
MAX_READING_GAP = timedelta(minutes=45)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(base: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``base`` with the given columns appended."""
    return StructType([*base, *schema(**columns)])


@dataclass(frozen=True)
class Feed:
    """A source feed definition: its CSV fields, record key and target table."""

    name: str
    table: str
    key: tuple[str, ...]
    fields: StructType

    @property
    def columns(self) -> list[str]:
        return self.fields.fieldNames()

    @property
    def header(self) -> str:
        return ",".join(self.columns)

    @property
    def table_schema(self) -> StructType:
        """The feed's fields plus the audit timestamp used to order record versions."""
        return extend_schema(self.fields, received_at=TIME)

    def types(self, *names: str) -> dict[str, DataType]:
        """Return the data types of the named table columns (all by default), for building other schemas."""
        table_schema = self.table_schema
        return {
            name: table_schema[name].dataType for name in names or table_schema.names
        }


# Column names, order and types match the source files delivered by the plants.
TELEMETRY = Feed(
    name="telemetry",
    table="telemetry",
    key=READING_KEY,
    fields=schema(
        timestamp=TIME,
        factory_id=TEXT,
        line_id=TEXT,
        shift=TEXT,
        product_id=TEXT,
        order_id=TEXT,
        planned_qty=INT,
        produced_qty=INT,
        scrap_qty=INT,
        defects_count=INT,
        defect_type=TEXT,
        cycle_time_s=DOUBLE,
        oee=DOUBLE,
        availability=DOUBLE,
        performance=DOUBLE,
        quality=DOUBLE,
        machine_state=TEXT,
        downtime_reason=TEXT,
        maintenance_type=TEXT,
        maintenance_due_date=DATE,
        vibration_mm_s=DOUBLE,
        temperature_c=DOUBLE,
        pressure_bar=DOUBLE,
        energy_kwh=DOUBLE,
        operator_id=TEXT,
        workorder_status=TEXT,
    ),
)

MAINTENANCE = Feed(
    name="maintenance",
    table="maintenance_events",
    key=("event_id",),
    fields=schema(
        event_id=TEXT,
        factory_id=TEXT,
        line_id=TEXT,
        maintenance_type=TEXT,
        reason=TEXT,
        start_time=TIME,
        end_time=TIME,
        downtime_min=INT,
        technician_id=TEXT,
        parts_used=TEXT,
        cost_eur=DOUBLE,
        outcome=TEXT,
        next_due_date=DATE,
    ),
)

ROSTER = Feed(
    name="roster",
    table="operator_roster",
    key=("operator_id",),
    fields=schema(
        operator_id=TEXT,
        name=TEXT,
        factory_id=TEXT,
        primary_line=TEXT,
        primary_shift=TEXT,
        skill_level=TEXT,
        certifications=TEXT,
        team=TEXT,
        hire_date=DATE,
        overtime_eligible=BOOLEAN,
        hourly_rate_eur=DOUBLE,
        reliability_score=DOUBLE,
    ),
)

FEEDS = (TELEMETRY, MAINTENANCE, ROSTER)

# Older readings, downsampled to one per hour by the nightly archive job. They are not delivered as files.
ARCHIVED_TELEMETRY = Feed(
    name="telemetry_archive",
    table="telemetry_archive",
    key=READING_KEY,
    fields=schema(
        archive_id=LONG,
        **TELEMETRY.types(
            *READING_KEY, "product_id", "cycle_time_s", "machine_state", *SENSORS
        )
    ),
)

# Columns of the published fact table, in the order downstream consumers expect.
SHIFT_FACTS_SCHEMA = schema(
    date=DATE,
    factory_id=TEXT,
    line_id=TEXT,
    shift=TEXT,
    total_produced=LONG,
    total_scrap=LONG,
    total_defects=LONG,
    avg_oee=DOUBLE,
    avg_oee_calculated=DOUBLE,
    min_oee=DOUBLE,
    max_oee=DOUBLE,
    avg_temperature_c=DOUBLE,
    avg_vibration_mm_s=DOUBLE,
    avg_pressure_bar=DOUBLE,
    total_downtime_min=LONG,
    maintenance_events=LONG,
    total_maintenance_cost_eur=DOUBLE,
    scrap_rate=DOUBLE,
    efficiency_score=DOUBLE,
)

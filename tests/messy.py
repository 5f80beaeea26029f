"""Generate a small synthetic test dataset that is far dirtier than production data.

Values are drawn from short lists and timestamps from a 15-minute grid with sub-second jitter, so that
ties, equal consecutive values and exact boundaries are common. One line and one reading are hot keys.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from millwright.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    MAINTENANCE,
    ROSTER,
    TELEMETRY,
    TEXT,
    TIME,
    Feed,
)
from tests.support import to_csv_line, write_data

START_DATE = datetime(2026, 2, 28)
NUM_DAYS = 12
QUARTER_HOUR = timedelta(minutes=15)
LINE_KEYS = [("F1", "L1"), ("F1", "L2"), ("f1", "L1"), ("Ünter", ""), ("", "L1 ")]
OPERATOR_IDS = ["O1", "O2", "O3", "o1", "O4 ", "", "Ö5"]
PARTS_LISTS = ["A", "a, B", "B,A,C", " c ,,A, a", "A,B,C,D", ",", "é,B", "D,c,b"]

VALUES_BY_COLUMN = {
    "shift": ["Early", "Late", "Night", "early", "Night ", ""],
    "product_id": ["P1", "P1", "P2", "p2", "P3", "", "𝒫4", "ｐ5"],
    "order_id": ["W1", "W2", "W3", "W4", "w4", ""],
    "planned_qty": [0, 50, 50, 60, -5],
    "produced_qty": [0, 10, 40, 50, 55, 70, -7],
    "scrap_qty": [0, 0, 1, 2, 10, 80, -1],
    "defects_count": [0, 1, 1, 4, -2],
    "defect_type": ["Warp", "warp", "Éraflure", "Smear ", ""],
    "cycle_time_s": [20.0, 30.5, 36.0],
    "oee": [0.0, 0.5, 0.51, 0.6, 0.75, 1.0, 1.0],
    "availability": [0.0, 0.5, 1.0, 1.0],
    "performance": [0.9, 1.0, 1.2, 1.21, 1.5],
    "quality": [0.5, 1.0, 1.0],
    "machine_state": ["Running", "Running", "Down", "down", ""],
    "downtime_reason": [
        "Jam",
        "jam",
        "Jam ",
        "",
        "a, b",
        "back\\slash",
        "#1",
        "x" * 3000,
        *"ABCDEFG",
    ],
    "maintenance_type": ["Repair", "Walkdown", "repair", ""],
    "maintenance_due_date": [date(2026, 3, 1), date(2026, 3, 11), date(2026, 3, 20)],
    "vibration_mm_s": [1.0, 1.1, 1.25, 2.0, 4.0, 4.1, 4.5, 5.0],
    "temperature_c": [-3.5, 0.0, 30.1, 40.2, 41.7],
    "pressure_bar": [4.9, 5.0, 5.1],
    "energy_kwh": [0.0, 3.3, 10.1, 12.7, -1.0],
    "operator_id": [*OPERATOR_IDS, "KIOSK", "KIOSK", "KIOSK"],
    "workorder_status": ["Active", "Held", "Closed"],
    "reason": [
        "Unplanned Breakdown",
        "Unplanned Breakdown ",
        "surchauffe (unplanned)",
        "Planned stop",
        "Plan, a",
        "",
    ],
    "downtime_min": [0, 15, 30, 45, 60, 61, 2000, 5000, -15],
    "technician_id": ["T1", "T1", "T2", "t2", ""],
    "parts_used": PARTS_LISTS,
    "cost_eur": [0.0, 10.25, 99.99, 1500.5, -20.0],
    "outcome": ["Back in service", "Stopgap"],
    "next_due_date": [date(2026, 3, day) for day in (1, 4, 8, 11, 20)],
    "name": ["Doe, Jo", "Ștefan", "Kim"],
    "primary_line": ["L1", "L2"],
    "primary_shift": ["Early", "Night", ""],
    "skill_level": ["Trainee", "Master"],
    "certifications": PARTS_LISTS,
    "team": ["Amber", "Écru"],
    "hire_date": [date(2020, 2, 29), date(2025, 1, 1)],
    "overtime_eligible": [True, False],
    "hourly_rate_eur": [20.5, 31.0],
    "reliability_score": [70.0, 99.9],
}
INVALID_VALUES_BY_TYPE = {
    INT: ["1.5", "12 pcs", "2147483648", "٣"],
    DOUBLE: ["NaN", "Infinity", "1d", "1.2.3", "n/a", "0x1p3", "-"],
    DATE: ["2026-02-30", "2026-3-1", "2026-03-01 00:00:00", "2026"],
    TIME: [
        "2026-03-01",
        "2026-03-01T08:00:00",
        "2026-03-01 24:00:00",
        "2026-03-01 08:00:60",
        "2026-03-01 08:00",
    ],
    BOOLEAN: ["yes", "1", "t"],
}


def write_messy_data(data_dir: Path, seed: int = 1, flood: bool = False) -> str:
    rng = random.Random(seed)
    rows_by_feed = {
        TELEMETRY: _generate_telemetry(rng, flood),
        MAINTENANCE: _generate_maintenance(rng),
        ROSTER: _generate_roster(rng),
    }
    archives = {
        feed: _generate_archive(rng, feed, feed_rows)
        for feed, feed_rows in rows_by_feed.items()
    }
    return write_data(data_dir, *rows_by_feed.values(), archives)


def _random_timestamp(rng: random.Random) -> datetime:
    return _add_jitter(rng, START_DATE + rng.randrange(NUM_DAYS * 96) * QUARTER_HOUR)


def _add_jitter(rng: random.Random, timestamp: datetime) -> datetime:
    return timestamp + timedelta(microseconds=rng.choice([0] * 12 + [1, -1, 500_000]))


def _mutate_row(
    rng: random.Random, feed: Feed, row: dict, mutation_rate: float
) -> dict:
    columns = (
        name
        for name in feed.columns
        if name in VALUES_BY_COLUMN and name not in feed.key
    )
    return row | {
        name: rng.choice(VALUES_BY_COLUMN[name])
        for name in columns
        if rng.random() < mutation_rate
    }


def _add_duplicates_and_nulls(
    rng: random.Random, feed: Feed, rows: list[dict]
) -> list[dict]:
    """Add exact duplicates, corrections and ties, many on one hot key, then inject nulls across the feed's columns."""
    resent_rows = rng.choices(rows, k=len(rows) // 3) + [rows[len(rows) // 2]] * (
        len(rows) // 4
    )
    for row in resent_rows:
        delay = rng.choice([0, 0, 1, 30, 200]) * timedelta(hours=1)
        version = _mutate_row(rng, feed, row, rng.choice([0, 0.1, 0.5]))
        version["received_at"] += delay
        if feed == MAINTENANCE and rng.random() < 0.3:
            version["start_time"] -= timedelta(days=rng.choice([1, 3, 40]))
        rows.append(version)
    rng.shuffle(rows)
    return [
        row | {name: None for name in feed.columns if rng.random() < 0.06}
        for row in rows
    ]


def _generate_telemetry(rng: random.Random, flood: bool) -> list[dict]:
    rows = []
    for index, (factory, line) in enumerate(LINE_KEYS):
        steps = (
            [1, 1, 2, 3]
            if index == 0
            else [2] * 10 + [3, 4, 12, 13, 33, 130 if index > 2 else 2]
        )
        state = _mutate_row(rng, TELEMETRY, {"factory_id": factory, "line_id": line}, 1)
        timestamp = START_DATE
        while timestamp < START_DATE + timedelta(days=NUM_DAYS):
            state = _mutate_row(rng, TELEMETRY, state, 0.3)
            delay = rng.choice([-1, 4, 4, 4, 8, 9, 120, 500]) * QUARTER_HOUR
            pressure_spike = (
                {"pressure_bar": rng.choice([5.6, 7.0, 20.0, 90.0])}
                if rng.random() < 0.03
                else {}
            )
            constant_pressure = {"pressure_bar": 5.1} if index == 2 else {}
            rows.append(
                state
                | pressure_spike
                | constant_pressure
                | {
                    "timestamp": _add_jitter(rng, timestamp),
                    "received_at": timestamp + delay,
                }
            )
            timestamp += rng.choice(steps) * QUARTER_HOUR
    if flood:
        rows += _generate_hot_key_readings(rng, rows[0], len(rows) // 2)
    rows.append(
        rows[0]
        | {
            "factory_id": "Lone",
            "timestamp": datetime(1969, 12, 31, 23, 59, 59, 500_000),
        }
    )
    return _add_duplicates_and_nulls(rng, TELEMETRY, rows)


def _generate_hot_key_readings(
    rng: random.Random, state: dict, num_readings: int
) -> list[dict]:
    """Generate ``num_readings`` readings for one line, at distinct seconds in the hour before midnight."""
    rows = []
    start = START_DATE + timedelta(days=9, hours=23)
    for second in sorted(rng.sample(range(3600), num_readings)):
        state = _mutate_row(rng, TELEMETRY, state, 0.1)
        timestamp = start + timedelta(seconds=second)
        rows.append(
            state
            | {
                "timestamp": timestamp,
                "received_at": timestamp + rng.choice([0, 1, 9]) * QUARTER_HOUR,
            }
        )
    return rows


def _generate_maintenance(rng: random.Random) -> list[dict]:
    rows = []
    for index in range(240):
        factory, line = rng.choice([*LINE_KEYS, LINE_KEYS[0], ("Silent", "L1")])
        start = _random_timestamp(rng)
        end = _add_jitter(
            rng,
            start + rng.choice([-2, 0, 1, 2, 2, 3, 4, 4, 16, 96, 250]) * QUARTER_HOUR,
        )
        base_fields = {
            "factory_id": factory,
            "line_id": line,
            "start_time": start,
            "end_time": end,
        }
        event = {
            "event_id": f"E{index}",
            **base_fields,
            "received_at": _random_timestamp(rng),
        }
        rows.append(_mutate_row(rng, MAINTENANCE, event, 1))
    return _add_duplicates_and_nulls(rng, MAINTENANCE, rows)


def _generate_roster(rng: random.Random) -> list[dict]:
    rows = []
    for operator_id in [*OPERATOR_IDS, "Idle"]:
        state = _mutate_row(
            rng,
            ROSTER,
            {"operator_id": operator_id, "factory_id": rng.choice(["F1", "f1"])},
            1,
        )
        for received_at in sorted(_random_timestamp(rng) for _ in range(12)):
            state = _mutate_row(rng, ROSTER, state, 0.1)
            rows.append(state | {"received_at": received_at})
    return _add_duplicates_and_nulls(rng, ROSTER, rows)


def _generate_archive(rng: random.Random, feed: Feed, rows: list[dict]) -> list[dict]:
    """Generate a CSV archive with edge-case file names and headers, and duplicate, updated, new and malformed rows."""
    headers_by_file = {
        "b.csv": feed.header,
        "B 100%+ü.csv": feed.header,
        "_hidden/007": feed.header,
        "swapped.csv": ",".join(reversed(feed.columns)),
        "marked.csv": "\ufeff" + feed.header,
        "blank.csv": "",
        "headless.csv": None,
        "data_first.csv": _generate_messy_csv_line(rng, feed, rows[0]),
    }
    archive = [
        {"source_file": "only_header.csv", "line_no": 1, "raw_line": feed.header}
    ]
    for file_name, header in headers_by_file.items():
        lines = [
            _generate_messy_csv_line(rng, feed, row)
            for row in rng.choices(rows, k=150 if header == feed.header else 8)
        ]
        numbered_lines = enumerate([header, *lines, header or "", lines[0]], start=1)
        archive += [
            {"source_file": file_name, "line_no": line_no, "raw_line": line}
            for line_no, line in numbered_lines
            if line is not None
        ]
    rng.shuffle(archive)
    return archive


def _generate_messy_csv_line(rng: random.Random, feed: Feed, row: dict) -> str:
    row = _mutate_row(rng, feed, row, rng.choice([0, 0.2]))
    offset = timedelta(days=rng.choice([0, 0, 5]))
    row |= {
        name: value.replace(microsecond=0) + offset
        for name, value in row.items()
        if isinstance(value, datetime)
    }
    if rng.random() < 0.2:
        field = rng.choice([field for field in feed.fields if field.dataType != TEXT])
        row[field.name] = rng.choice(INVALID_VALUES_BY_TYPE[field.dataType])
    line = to_csv_line(feed, row)
    return rng.choice(
        [line] * 40
        + [line + ",", line + ",x,y", line.rsplit(",", 1)[0], "", " ", "#", feed.header]
    )

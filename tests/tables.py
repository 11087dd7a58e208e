"""Small input tables for tests. All people, projects and values are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hourbook.schemas import SCHEMAS

NULL_ENTRY = (None,) * 6


def write_table(path: Path, name: str, rows) -> None:
    """Write tuples to a single Parquet file. Dates, timestamps and decimals may be given as strings."""
    schema = to_arrow_schema(SCHEMAS[name])
    columns = [
        [_coerce_value(row[i], field.type) for row in rows]
        for i, field in enumerate(schema)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns, schema=schema), path)


def write_tables(source_dir: Path, **tables) -> str:
    """Write all source tables to a directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(source_dir / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables
    return str(source_dir)


def _coerce_value(value, kind: pa.DataType):
    if value is not None and pa.types.is_decimal(kind):
        return Decimal(value)
    if isinstance(value, str) and pa.types.is_date(kind):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(kind):
        return datetime.fromisoformat(value)
    return value


def make_user(user_id, active=1):
    return (user_id, "First", f"Last{user_id}", active)


def make_project(
    project_id,
    *,
    name="Project",
    hours=None,
    start=None,
    end=None,
    kind=None,
    billable=1,
):
    return (project_id, name, None, hours, start, end, kind, None, billable, 1)


def make_entry(
    project_id,
    user_id,
    entry_date="2024-01-10",
    worked="01:00:00",
    allocated=None,
    status=1,
):
    return (project_id, user_id, entry_date, worked, allocated, status)


def make_change(change_id, changed_at, *, old=None, new=None):
    op = "update" if old and new else "insert" if new else "delete"
    return (change_id, changed_at, op, *(old or NULL_ENTRY), *(new or NULL_ENTRY))


def format_duration(seconds: int) -> str:
    return f"{seconds // 3600:02d}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"


def worked_example() -> dict[str, list[tuple]]:
    """Return a dataset small enough to calculate the expected reports by hand."""
    return {
        "user_details": [
            (1, "Ada", "Lane", 1),
            (2, "Ben", "Moss", 1),
            (3, "Cy", None, 1),
            (4, "Dee", "Nash", 0),
            (5, "Ada", "Lane", 1),
        ],
        "project_details": [
            (
                10,
                "alpha",
                "SOW-1",
                100,
                "2024-01-01",
                "2024-06-30",
                "Fixed",
                "5000",
                1,
                1,
            ),
            (20, "Beta", None, None, "2024-01-01", None, None, None, 0, 1),
            (
                30,
                "Gamma",
                "SOW-3",
                40,
                "2024-02-01",
                "2024-03-31",
                "Hourly",
                "900",
                1,
                1,
            ),
            (40, "Leave", None, None, "2024-01-01", None, None, None, 0, 0),
            (
                50,
                "Omega",
                "SOW-5",
                10,
                "2024-01-01",
                "2024-01-31",
                "Hourly",
                "100",
                1,
                0,
            ),
        ],
        "project_user_mapping": [
            (10, 1, 1, "120"),
            (10, 2, 0, "50"),
            (20, 3, 1, None),
            (30, 2, 1, "80"),
            (30, 4, 1, "90"),
            (40, 2, 0, "0"),
        ],
        "timesheet": [
            (10, 1, "2024-01-01", "02:00:00", "08:00:00", 1),
            (10, 1, "2024-01-31", "01:30:00", "08:00:00", 0),
            (10, 1, "2024-02-01", "01:00:00", "08:00:00", 1),
            (10, 2, "2024-01-10", "00:20:00", "04:00:00", 1),
            (10, 4, "2024-01-11", "01:00:00", None, 1),
            (10, 99, "2024-01-12", "03:00:00", None, 1),
            (20, 1, "2024-01-15", "25:00:00", None, 1),
            (20, 3, "2024-01-16", "00:00:00", "01:00:00", 0),
            (40, 2, "2024-01-20", "08:00:00", "08:00:00", 1),
            (50, 2, "2024-01-05", "00:40:00", None, 1),
            (50, 3, "2024-01-17", None, None, 1),
        ],
    }


# Deliberately invalid and edge-case values.
_DURATIONS = ["08:00:00"] * 6 + [
    "8:00:00",
    "00:20:00",
    "1:2:3",
    "24:00:00",
    "00:00:00",
    "30:00:00",
]
_DURATIONS += [
    "-08:00:00",
    "-00:00:01.9",
    "07:30",
    "00:75:00",
    "839:00:00",
    " 1:00:00",
    "",
    None,
]
_NAMES = [
    "alpha",
    "Alpha",
    "Álpha",
    "al pha",
    "Zeta",
    "beta 10",
    "beta 9",
    "",
    " x ",
    None,
    "東京",
]
_NAMES += ['say "hi", \\ ok', "two\nlines"]
_DAYS = [
    "2023-12-04",
    "2023-12-05",
    "2023-12-31",
    "2024-01-01",
    "2024-02-29",
    "2024-03-31",
]
_DAYS += [
    "2024-04-01",
    "2024-12-03",
    "2024-12-04",
    "2024-12-31",
    "2025-01-01",
    "1969-12-31",
    None,
]
_RATES = ["80.25", "80.25", "33.33", "120", "0", "-5", None]
_FLAGS = [1, 1, 1, 1, 0, 0, 2, None]
_FIELDS = [
    "",
    "\\N",
    '""',
    '"7"',
    "-0",
    "+1",
    " 1",
    "1.0",
    '"',
    "9" * 19,
    "2147483648",
    "1:2:3",
]
_FIELDS += ["2025-02-29", "2025-2-1", "0000-01-01", "0001-01-01", "٣", "1\n", "1\r"]


def generate_messy_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate random tables with frequent nulls, duplicates, ties, unknown IDs and boundary values."""
    rng = random.Random(seed)
    choice = rng.choice
    user_ids = [-3, 0, *range(1, 11), 2**62]
    project_ids = [-3, 0, *range(1, 25), 2**62]

    def sample_user_id():
        return choice([*user_ids[:-2], user_ids[-1], 1, 1, 77, None])

    def sample_project_id():
        return choice([*project_ids[:-4], project_ids[-1], *[1] * 10, 88, None])

    def sample_date():
        return choice(
            [choice(_DAYS), str(date(2023, 11, 1) + timedelta(rng.randrange(430)))]
        )

    def generate_entry():
        durations = choice(_DURATIONS), choice(_DURATIONS)
        return (
            sample_project_id(),
            sample_user_id(),
            sample_date(),
            *durations,
            choice(_FLAGS),
        )

    def generate_csv_line():
        fields = ["1", "2", "2025-02-03", "08:00:00", '"07:00:00"', "1"]
        fields[rng.randrange(6)] = choice(_FIELDS)
        return ",".join((fields + ["x"])[: choice([6] * 9 + [0, 5, 7])]) + choice(
            ["", "\r"]
        )

    def add_duplicates_and_shuffle(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    timesheet = add_duplicates_and_shuffle([generate_entry() for _ in range(900)])
    changed_entries = timesheet[:15] + [(*generate_entry()[:5], 0) for _ in range(15)]
    time_offsets = [
        timedelta(0),
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(seconds=-0.5),
    ]
    return {
        "user_details": [
            (n, choice(_NAMES), choice(_NAMES), choice(_FLAGS)) for n in user_ids
        ],
        "project_details": [
            (n, choice(_NAMES), choice(["s-1", " S-1 ", "é", "É", " ", None]))
            + (
                choice([None, 0, -5, 150, 200, 300, 400, 2**31 - 1]),
                sample_date(),
                sample_date(),
            )
            + (
                choice(["Fixed", " FIXED ", "Été", "\tx", "", None]),
                choice(["1000.10", "0", None]),
            )
            + (1 if n == 1 else choice(_FLAGS), choice(_FLAGS))
            for n in project_ids
        ],
        "project_user_mapping": add_duplicates_and_shuffle(
            [
                (sample_project_id(), sample_user_id(), choice(_FLAGS), choice(_RATES))
                for _ in range(400)
            ]
        ),
        "timesheet": timesheet,
        "timesheet_changes": add_duplicates_and_shuffle(
            [
                (
                    n,
                    datetime(2025, 1, 1)
                    + timedelta(hours=12 * rng.randrange(50))
                    + choice(time_offsets),
                )
                + (
                    choice(
                        [
                            "insert",
                            "insert",
                            "update",
                            "update",
                            "delete",
                            "INSERT",
                            "noop",
                        ]
                    ),
                )
                + (
                    *choice(changed_entries),
                    *choice([choice(changed_entries), generate_entry()]),
                )
                for n in range(600)
            ]
        ),
        "timesheet_uploads": add_duplicates_and_shuffle(
            [(n // 50, n % 50, generate_csv_line()) for n in range(400)]
        ),
        "rate_changes": add_duplicates_and_shuffle(
            [
                (
                    n,
                    sample_project_id(),
                    sample_user_id(),
                    sample_date(),
                    choice(_RATES),
                )
                for n in range(700)
            ]
        ),
        "report_requests": [
            (1, "2024-01-01", "2024-03-31"),
            (2, "2024-01-01", "2024-03-31"),
            (3, "2023-12-5", "2024-1-1"),
            (-4, "2024-02-29", "2024-02-29"),
            (5, "2024-06-30", "2024-06-01"),
            (6, "1900-01-01", "2099-12-31"),
            (7, "2023-02-29", "2024-01-01"),
            (8, "2024-01-01", "2024-03-31 "),
            (9, "0000-01-01", "2024-03-31"),
            (10, None, ""),
            (11, "9999-12-01", "9999-12-31"),
        ],
    }

"""Reference SQL definitions of the job results, in the DuckDB dialect.

Each package stores them in its ``sql`` directory, one file per result. They specify a job's
expected output without regard to scalability, and the tests validate the Spark jobs against them.
"""

import re
from pathlib import Path

# Views referenced by other SQL definitions, in dependency order (dependencies first).
SHARED_VIEWS = (
    "entries",
    "assignments",
    "change_sides",
    "merged_entries",
    "work_links",
)


def find_sql_definitions() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def build_result_sql(name: str) -> str:
    """Build a standalone query for the result ``name``, inlining shared views as CTEs."""
    body = _read(name)
    ctes: list[str] = []
    for view in reversed(SHARED_VIEWS):
        if re.search(rf"\b(FROM|JOIN) {view}\b", "\n".join([body, *ctes])):
            ctes.insert(0, f"{view} AS (\n{_read(view)})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{body})" if ctes else body


def _read(name: str) -> str:
    return find_sql_definitions()[name].read_text(encoding="utf-8")

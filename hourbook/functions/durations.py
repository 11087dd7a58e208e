"""Parsing of source durations, stored as ``H:M:S`` strings from -838:59:59 to 838:59:59."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus, hours up to 838, minutes and seconds up to 59, and an optional fraction.
DURATION_PATTERN = r"\A-?(?:[0-7]?[0-9]{1,2}|8[0-2][0-9]|83[0-8]):[0-5]?[0-9]:[0-5]?[0-9](?:\.[0-9]{1,6})?\z"
_FIXED_WIDTH_PATTERN = r"\A[0-9][0-9]:[0-5][0-9]:[0-5][0-9]\z"


def duration_seconds(name: str) -> Column:
    """Parse the duration column ``name`` into whole seconds, returning null for malformed values.

    ``1:2:3`` is 3723, ``25:00:00`` is 90000 and ``-00:00:01.9`` is -1. Nearly all entries use
    ``HH:MM:SS`` and take a fixed-width fast path, which is twice as fast as the general parser.
    """
    quoted_col = f"`{name}`"
    fixed_width_sql = _total_seconds_sql(
        *(f"string(substring(binary({quoted_col}), {pos}, 2))" for pos in (1, 4, 7))
    )
    unsigned_hms = f"substring_index(trim(LEADING '-' FROM {quoted_col}), '.', 1)"
    delimited_sql = _total_seconds_sql(
        *(f"split_part({unsigned_hms}, ':', {part})" for part in (1, 2, 3))
    )
    return F.expr(
        f"""CASE WHEN {quoted_col} RLIKE r'{_FIXED_WIDTH_PATTERN}' THEN {fixed_width_sql}
                 WHEN {quoted_col} RLIKE r'{DURATION_PATTERN}'
                 THEN {delimited_sql} * if(startswith({quoted_col}, '-'), -1, 1) END"""
    )


def _total_seconds_sql(hours: str, minutes: str, seconds: str) -> str:
    return f"(bigint({hours}) * 3600 + bigint({minutes}) * 60 + bigint({seconds}))"


def has_malformed_duration() -> Column:
    """Flag entries with a non-null duration that failed to parse, which sums would skip."""
    return (F.isnotnull("task_hours") & F.isnull("task_seconds")) | (
        F.isnotnull("calc_allocated_hours") & F.isnull("allocated_seconds")
    )

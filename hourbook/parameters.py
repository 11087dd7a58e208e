"""Reporting periods and job parameter validation."""

import re
from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta

DateLike = date | str

# Accepted date format: four-digit year, then month and day with optional leading zeros.
DATE_PATTERN = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"

# Default reporting dates for the Python API. The CLI always requires explicit dates.
DEFAULT_START = date(2024, 1, 1)
DEFAULT_END = date(2024, 3, 31)
DEFAULT_YEAR = 2024
DEFAULT_YEAR_END = date(2024, 12, 31)


def require_positive(**params: float) -> None:
    for name, value in params.items():
        if not value > 0:
            raise ValueError(f"{name} must be above 0, got {value}")


def parse_date(value: DateLike | None, name: str = "date") -> date:
    """Return ``value`` as a date, or raise ``ValueError`` if it is missing or invalid."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    if not isinstance(value, str) or not re.fullmatch(DATE_PATTERN, value):
        raise ValueError(f"{name} must be written YYYY-MM-DD, got {value!r}")
    try:
        return date(*map(int, value.split("-")))
    except ValueError as error:
        raise ValueError(f"{name} must be a real date, got {value!r}") from error


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``. A reversed range is valid and empty."""

    start: date
    end: date

    @classmethod
    def parse(cls, start: DateLike | None, end: DateLike | None) -> "Period":
        return cls(parse_date(start, "start"), parse_date(end, "end"))

    @classmethod
    def year(cls, year: int) -> "Period":
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def month(cls, month: str | None) -> "Period":
        """Return the period covering a month given as ``YYYY-MM``."""
        if not isinstance(month, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}", month):
            raise ValueError(f"month must be written YYYY-MM, got {month!r}")
        start = parse_date(f"{month}-01", "month")
        return cls(start, start.replace(day=monthrange(start.year, start.month)[1]))

    @classmethod
    def ending(cls, end: date, days: int) -> "Period":
        """Return the period of ``days`` days ending on ``end``, inclusive."""
        return cls(end - timedelta(days=days - 1), end)


ALL_DAYS = Period(date.min, date.max)

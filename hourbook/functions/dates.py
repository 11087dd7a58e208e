"""Date expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDATED = "undated"
ALL_TIME = "all"
ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def month_start(date_col: Column | str = "task_date") -> Column:
    return F.trunc(date_col, "month")


def week_start(date_col: Column | str = "task_date") -> Column:
    """Return the Monday of the week containing the date."""
    return F.date_sub(date_col, F.weekday(date_col))


def is_weekend(date_col: Column | str = "task_date") -> Column:
    return F.weekday(date_col) >= 5


def month_label(date_col: Column | str = "task_date") -> Column:
    """Format the date as ``YYYY-MM``, or return ``undated`` if it is null."""
    return F.coalesce(F.date_format(date_col, "yyyy-MM"), F.lit(UNDATED))


def enclosing_periods(date_col: Column | str) -> Column:
    """Return an array of the date's month, year and all-time period labels."""
    return F.array(
        F.date_format(date_col, "yyyy-MM"),
        F.date_format(date_col, "yyyy"),
        F.lit(ALL_TIME),
    )


def strict_date(name: str, shape: str = ISO_DATE) -> Column:
    """Parse a string column as a date; null unless it is valid and matches the regex ``shape``."""
    text = F.col(name)
    return F.when(text.rlike(rf"\A(?!0000){shape}\z"), text.try_cast("date"))

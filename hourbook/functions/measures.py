"""Column expressions for hours, monetary amounts and ratios.

Time is aggregated in whole seconds and amounts in seconds times rate. Both sums are exact, and
division and rounding happen once at the end, so results do not depend on partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
HOURS_TYPE = "decimal(20,4)"
AMOUNT_TYPE = "decimal(24,6)"
_SECONDS_TYPE = "decimal(20,0)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def hours(seconds: Column | str) -> Column:
    """Convert seconds to hours, rounded to four decimal places."""
    return (_to_column(seconds).cast(_SECONDS_TYPE) / SECONDS_PER_HOUR).cast(HOURS_TYPE)


def multiply_seconds(seconds: Column | str, factor: Column | str) -> Column:
    """Multiply seconds by a count or hourly rate as an exact decimal, avoiding bigint overflow."""
    return _to_column(seconds).cast(_SECONDS_TYPE) * _to_column(factor)


def billing_amount(seconds_times_rate: Column | str) -> Column:
    """Convert seconds times hourly rate to a billing amount, rounded to six decimal places."""
    return (_to_column(seconds_times_rate) / SECONDS_PER_HOUR).cast(AMOUNT_TYPE)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double; null unless the denominator is positive."""
    denominator = _to_column(denominator)
    return F.when(
        denominator > 0,
        _to_column(numerator).cast("double") / denominator.cast("double"),
    )


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows that meet ``condition``; null, not zero, if there are none."""
    return F.sum(F.when(condition, _to_column(value)))


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def planned_seconds() -> Column:
    """Convert a project's planned hours to seconds."""
    return F.col("total_hours").cast("long") * SECONDS_PER_HOUR

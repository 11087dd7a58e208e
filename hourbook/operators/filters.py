"""Row filters and predicates. A flag is set only when it equals 1, so null and 2 do not match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.functions.measures import planned_seconds
from hourbook.parameters import Period


def is_flag_set(flag: str) -> Column:
    return F.col(flag) == 1


def is_non_billable() -> Column:
    """Match projects that count toward utilization but are not invoiced.

    Paid leave is neither billable nor non-billable.
    """
    return is_flag_set("utilization") & (F.col("billable") == 0)


def is_in_period(period: Period) -> Column:
    # Use SQL literals because PySpark cannot convert Python dates before the year 1000.
    return F.expr(
        f"task_date >= DATE '{period.start}' AND task_date <= DATE '{period.end}'"
    )


def filter_active_users(users: DataFrame) -> DataFrame:
    return users.filter(is_flag_set("active"))


def filter_billable_projects(projects: DataFrame) -> DataFrame:
    return projects.filter(is_flag_set("billable"))


def non_billable_projects(projects: DataFrame) -> DataFrame:
    return projects.filter(is_non_billable())


def filter_planned_projects(projects: DataFrame) -> DataFrame:
    """Keep projects with positive planned hours and add ``planned_seconds``."""
    return projects.filter(F.col("total_hours") > 0).withColumn(
        "planned_seconds", planned_seconds()
    )


def filter_manager_rows(mapping: DataFrame) -> DataFrame:
    return mapping.filter(is_flag_set("manager"))


def filter_dated_entries(entries: DataFrame) -> DataFrame:
    return entries.filter(F.isnotnull("task_date"))


def filter_by_period(entries: DataFrame, period: Period) -> DataFrame:
    """Keep entries dated in the period, pruning partitions if the table is partitioned by month."""
    if "task_month" in entries.columns:
        start_month, end_month = (
            day.isoformat()[:7] for day in (period.start, period.end)
        )
        entries = entries.filter(F.col("task_month").between(start_month, end_month))
    return entries.filter(is_in_period(period))

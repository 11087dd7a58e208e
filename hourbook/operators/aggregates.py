"""Aggregations shared across jobs. A sum with no non-null inputs is null, not zero."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.functions.measures import hours, sum_if
from hourbook.operators.filters import is_non_billable, is_flag_set
from hourbook.schemas import MEMBER_KEY


def sum_task_seconds(df: DataFrame, *by: Column | str) -> DataFrame:
    """Sum ``task_seconds`` per group. ``df`` may hold raw entries or finer-grained aggregates."""
    return df.groupBy(*by).agg(F.sum("task_seconds").alias("task_seconds"))


def aggregate_member_activity(entries: DataFrame, *by: Column | str) -> DataFrame:
    """Aggregate entries by project, employee and any additional grouping keys.

    Most jobs start here, so the timesheet is scanned once and only the aggregates are shuffled and
    joined. Spark prunes the measures that a job does not use. Allocated time is summed only for
    entries with status 1.
    """
    return entries.groupBy(*MEMBER_KEY, *by).agg(
        F.count("*").alias("entries"),
        F.sum("task_seconds").alias("task_seconds"),
        F.min("task_date").alias("first_date"),
        F.max("task_date").alias("last_date"),
        sum_if(is_flag_set("status"), "allocated_seconds").alias("allocated_seconds"),
    )


def select_project_flags(projects: DataFrame) -> DataFrame:
    return projects.select("project_id", "billable", "utilization")


def aggregate_utilization(
    activity: DataFrame, projects: DataFrame, *by: str
) -> DataFrame:
    """Aggregate member activity per employee, summing billable and non-billable seconds separately.

    Work on an unknown project, or one in neither category, is excluded from both sums. It still
    counts toward the date range and allocated time, so the project flags are left-joined.
    """
    return (
        activity.join(select_project_flags(projects), "project_id", "left")
        .groupBy("user_id", *by)
        .agg(
            sum_if(is_flag_set("billable"), "task_seconds").alias("billable_seconds"),
            sum_if(is_non_billable(), "task_seconds").alias("non_billable_seconds"),
            *_date_range_and_allocation_aggs(),
        )
    )


def merge_utilization_totals(totals: DataFrame, *by: str) -> DataFrame:
    """Merge partial utilization aggregates computed over subsets of the entries."""
    sum_exprs = (
        F.sum(name).alias(name) for name in ("billable_seconds", "non_billable_seconds")
    )
    return totals.groupBy(*by).agg(*sum_exprs, *_date_range_and_allocation_aggs())


def _date_range_and_allocation_aggs() -> list[Column]:
    return [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("allocated_seconds").alias("allocated_seconds"),
    ]


def utilization_hour_columns() -> list[Column]:
    """Return columns that convert billable and non-billable seconds to hours."""
    return [
        hours("billable_seconds").alias("billable_hours"),
        hours("non_billable_seconds").alias("non_billable_hours"),
    ]


def deduplicate_assignments(mapping: DataFrame) -> DataFrame:
    """Return one row per assigned member, keeping the lowest rate.

    The manager flag is set if it is set on any of the member's rows.
    """
    return (
        mapping.filter(F.isnotnull("project_id") & F.isnotnull("user_id"))
        .groupBy(*MEMBER_KEY)
        .agg(
            F.max(F.when(is_flag_set("manager"), 1).otherwise(0)).alias("manager"),
            F.min("hourly_rate").alias("hourly_rate"),
        )
    )


def aggregate_mapping_by_project(mapping: DataFrame) -> DataFrame:
    """Return each project's mapping row count, including duplicates, and its lowest hourly rate."""
    return mapping.groupBy("project_id").agg(
        F.count("*").alias("mapping_rows"), F.min("hourly_rate").alias("hourly_rate")
    )

"""Joins between timesheet facts and the project and employee dimensions.

No broadcast hints are used, because both dimensions grow with the company. Spark broadcasts them
while they are below the auto-broadcast threshold, and otherwise shuffles and splits hot keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.text import full_name
from hourbook.operators.aggregates import sum_task_seconds
from hourbook.operators.filters import filter_billable_projects, filter_manager_rows
from hourbook.operators.skew import lookup_join, replicate_rows
from hourbook.schemas import MEMBER_KEY


def filter_by_projects(df: DataFrame, projects: DataFrame) -> DataFrame:
    """Keep rows whose ``project_id`` is in ``projects``."""
    return _semi_join(df, projects, "project_id")


def filter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Keep rows whose ``user_id`` is in ``users``."""
    return _semi_join(df, users, "user_id")


def _semi_join(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Emulate a semi-join with an inner join on the dimension's unique key.

    Spark pushes a native semi-join down through windows and joins, where it would run before the
    row count has been reduced.
    """
    return df.join(dimension.select(key), key).select(*df.columns)


def with_employee_name(df: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``employee_name``, dropping the rows of unknown users."""
    return df.join(
        users.select("user_id", full_name().alias("employee_name")), "user_id"
    )


def with_project_seconds(projects: DataFrame, activity: DataFrame) -> DataFrame:
    """Add each project's total ``task_seconds`` from ``activity``, or null if it has none."""
    return projects.join(sum_task_seconds(activity, "project_id"), "project_id", "left")


def count_manager_rows(mapping: DataFrame) -> DataFrame:
    """Count the mapping's manager rows per project and user, as ``copies``."""
    return (
        filter_manager_rows(mapping)
        .groupBy(*MEMBER_KEY)
        .agg(F.count("*").alias("copies"))
    )


def project_managers(
    projects: DataFrame, mapping: DataFrame, users: DataFrame
) -> DataFrame:
    """Return one row for each manager row in the mapping whose project and user exist.

    Rows are deduplicated before the join, then replicated and numbered in ``copy_no``.
    """
    managers = lookup_join(
        with_employee_name(count_manager_rows(mapping), users), projects, "project_id"
    )
    return replicate_rows(managers, "copies")


def aggregate_billable_members(
    activity: DataFrame, projects: DataFrame, users: DataFrame
) -> DataFrame:
    """Sum ``task_seconds`` for each known employee on each billable project they worked on."""
    members = sum_task_seconds(activity.dropna(subset=MEMBER_KEY), *MEMBER_KEY)
    return filter_by_users(
        filter_by_projects(members, filter_billable_projects(projects)), users
    )

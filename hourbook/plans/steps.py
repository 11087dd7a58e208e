"""Intermediate steps of the standard reports, exposed as standalone jobs.

The reports omit ids. To help audit a reported value, these jobs return the underlying rows with
their ids, using the same operators as the reports.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.measures import billing_amount, hours, multiply_seconds
from hourbook.functions.text import blank_if_missing, collation_key, full_name
from hourbook.operators.aggregates import (
    deduplicate_assignments,
    aggregate_mapping_by_project,
    aggregate_member_activity,
    sum_task_seconds,
    utilization_hour_columns,
    aggregate_utilization,
)
from hourbook.operators.bloom import bloom_might_contain
from hourbook.operators.filters import (
    filter_active_users,
    filter_billable_projects,
    filter_by_period,
    is_non_billable,
    is_flag_set,
    non_billable_projects,
)
from hourbook.operators.joins import (
    aggregate_billable_members,
    filter_by_projects,
    project_managers,
    with_employee_name,
    with_project_seconds,
)
from hourbook.operators.skew import lookup_join, with_group_total
from hourbook.parameters import DEFAULT_END, DEFAULT_START, DateLike, Period
from hourbook.plans.reports import SUMMARY_HEADERS
from hourbook.schemas import MEMBER_KEY
from hourbook.sources.tables import Source, open_tables


def select_project_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each project's attributes, renamed to the project summary headers."""
    projects = open_tables(spark, source).projects
    return projects.withColumnsRenamed(SUMMARY_HEADERS)


def filter_flag(spark: SparkSession, source: Source) -> DataFrame:
    """For each flag used by the reports, return the rows where it equals 1."""
    tables = open_tables(spark, source)
    flag_specs = (
        ("status", tables.timesheet, [*MEMBER_KEY, "task_date"]),
        ("manager", tables.mapping, MEMBER_KEY),
        ("billable", tables.projects, ["project_id"]),
        ("active", tables.users, ["user_id"]),
    )
    flagged_dfs = (
        table.filter(is_flag_set(flag)).select(F.lit(flag).alias("flag"), *keys)
        for flag, table, keys in flag_specs
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), flagged_dfs
    )


def filter_non_billable_projects(spark: SparkSession, source: Source) -> DataFrame:
    """Return the projects that count toward utilization but are not invoiced."""
    return non_billable_projects(open_tables(spark, source).projects)


def filter_date_range(
    spark: SparkSession,
    source: Source,
    *,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Return the entries dated between ``start`` and ``end``, inclusive."""
    return filter_by_period(
        open_tables(spark, source).timesheet, Period.parse(start, end)
    )


def join_project_managers(spark: SparkSession, source: Source) -> DataFrame:
    """Join projects to their managers, returning one row per manager assignment."""
    tables = open_tables(spark, source)
    return project_managers(tables.projects, tables.mapping, tables.users).select(
        "project_id",
        "project_name",
        "user_id",
        F.col("employee_name").alias("manager_name"),
    )


def join_billable_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct entries in the legacy billing report and how often each is counted.

    That report counts every entry, including duplicates, once per mapping row of its project. The
    fan-out is quadratic in project size, so it is reported as ``times_counted``, not materialized.
    """
    tables = open_tables(spark, source)
    entry_keys = [*MEMBER_KEY, "task_date", "task_seconds"]
    billable_ids = filter_billable_projects(tables.projects).select("project_id")
    candidate_entries = tables.entries.filter(bloom_might_contain(billable_ids))
    entries = candidate_entries.groupBy(*entry_keys).agg(F.count("*").alias("copies"))
    projects = filter_by_projects(
        aggregate_mapping_by_project(tables.mapping), billable_ids
    )
    return (
        with_employee_name(lookup_join(entries, projects, "project_id"), tables.users)
        .withColumn("times_counted", F.col("copies") * F.col("mapping_rows"))
        .select(
            *entry_keys,
            "employee_name",
            "hourly_rate",
            "copies",
            "mapping_rows",
            "times_counted",
        )
    )


def semi_join_project_class(spark: SparkSession, source: Source) -> DataFrame:
    """Return the entries that count toward billable or non-billable utilization."""
    tables = open_tables(spark, source)
    project_class = F.when(is_flag_set("billable"), "billable").when(
        is_non_billable(), "non_billable"
    )
    classified_projects = tables.projects.select(
        "project_id", project_class.alias("project_class")
    ).dropna()
    return tables.timesheet.join(classified_projects, "project_id")


def semi_join_known_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return the employees with a non-null id.

    A self semi-join on the id only drops null keys, so a filter is used instead.
    """
    return open_tables(spark, source).users.filter(F.isnotnull("user_id"))


def lookup_project_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Return each project's all-time hours, or null if it has none."""
    tables = open_tables(spark, source)
    return with_project_seconds(tables.projects, tables.entries).select(
        "project_id", "project_name", hours("task_seconds").alias("hours")
    )


def lookup_employee_period(
    spark: SparkSession,
    source: Source,
    *,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Return each active employee's five utilization measures for a period; null if no entries."""
    tables = open_tables(spark, source)
    activity = aggregate_member_activity(
        filter_by_period(tables.entries, Period.parse(start, end))
    )
    return (
        filter_active_users(tables.users)
        .join(aggregate_utilization(activity, tables.projects), "user_id", "left")
        .select(
            "user_id",
            *utilization_hour_columns(),
            "first_date",
            "last_date",
            "allocated_seconds",
        )
    )


def agg_project_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Sum logged hours by project id, including ids missing from the projects table."""
    return _convert_to_hours(
        sum_task_seconds(open_tables(spark, source).entries, "project_id")
    )


def agg_billable_hours(
    spark: SparkSession,
    source: Source,
    *,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Sum each user's hours on billable projects in a period."""
    tables = open_tables(spark, source)
    entries = filter_by_period(tables.entries, Period.parse(start, end))
    return _sum_hours_by_user(entries, filter_billable_projects(tables.projects))


def agg_non_billable_hours(
    spark: SparkSession,
    source: Source,
    *,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Sum each user's hours on non-billable projects in a period."""
    tables = open_tables(spark, source)
    entries = filter_by_period(tables.entries, Period.parse(start, end))
    return _sum_hours_by_user(entries, non_billable_projects(tables.projects))


def agg_activity_span(
    spark: SparkSession,
    source: Source,
    *,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Return each user's first and last entry date in a period, across all projects."""
    entries = filter_by_period(
        open_tables(spark, source).entries, Period.parse(start, end)
    )
    return entries.groupBy("user_id").agg(
        F.min("task_date").alias("first_date"), F.max("task_date").alias("last_date")
    )


def agg_allocated_seconds(
    spark: SparkSession,
    source: Source,
    *,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Sum each user's allocated seconds over the entries with status 1 in a period."""
    entries = filter_by_period(
        open_tables(spark, source).entries, Period.parse(start, end)
    )
    return (
        entries.filter(is_flag_set("status"))
        .groupBy("user_id")
        .agg(F.sum("allocated_seconds").alias("allocated_seconds"))
    )


def agg_project_employee_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Sum logged hours by project and user, including unmatched ids."""
    return _convert_to_hours(
        sum_task_seconds(open_tables(spark, source).entries, *MEMBER_KEY)
    )


def agg_representative_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rate and multiplier that the legacy billing report uses for each project."""
    return aggregate_mapping_by_project(open_tables(spark, source).mapping)


def window_project_total(spark: SparkSession, source: Source) -> DataFrame:
    """Return each known employee's hours per billable project, along with the project total."""
    tables = open_tables(spark, source)
    members = aggregate_billable_members(tables.entries, tables.projects, tables.users)
    return with_group_total(
        members, "project_id", "task_seconds", "project_seconds"
    ).select(
        *MEMBER_KEY,
        hours("task_seconds").alias("hours"),
        hours("project_seconds").alias("project_hours"),
    )


def sort_projects_by_name(spark: SparkSession, source: Source) -> DataFrame:
    """Sort projects by name, ignoring case and accents, with nulls first and ties broken by id."""
    projects = open_tables(spark, source).projects.select("project_id", "project_name")
    return projects.orderBy(collation_key("project_name"), "project_id")


def employee_full_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each employee's full name as shown in the reports; null if either part is missing."""
    return open_tables(spark, source).users.select(
        "user_id", full_name().alias("employee_name")
    )


def seconds_to_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Sum logged time by date, in exact seconds and in rounded hours."""
    daily_totals = sum_task_seconds(open_tables(spark, source).entries, "task_date")
    return daily_totals.withColumn("hours", hours("task_seconds"))


def billing_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the billing amount for each assignment with entries, at that assignment's rate."""
    tables = open_tables(spark, source)
    return (
        sum_task_seconds(tables.entries, *MEMBER_KEY)
        .join(deduplicate_assignments(tables.mapping), MEMBER_KEY)
        .select(
            *MEMBER_KEY,
            hours("task_seconds").alias("hours"),
            "hourly_rate",
            billing_amount(multiply_seconds("task_seconds", "hourly_rate")).alias(
                "amount"
            ),
        )
    )


def blank_missing_text(spark: SparkSession, source: Source) -> DataFrame:
    """Return each project's optional text columns with nulls blanked, as in the summary."""
    return open_tables(spark, source).projects.select(
        "project_id",
        blank_if_missing("sow_id"),
        blank_if_missing("project_classification"),
    )


def blank_missing_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Return each project's optional numeric and date columns as strings, with nulls blanked."""
    tables = open_tables(spark, source)
    projects = with_project_seconds(tables.projects, tables.entries)
    measures = ("total_hours", "start_date", "end_date", "budget", "hours")
    return _convert_to_hours(projects).select(
        "project_id", *map(blank_if_missing, measures)
    )


def _convert_to_hours(totals: DataFrame) -> DataFrame:
    return totals.withColumn("hours", hours("task_seconds")).drop("task_seconds")


def _sum_hours_by_user(entries: DataFrame, projects: DataFrame) -> DataFrame:
    members = filter_by_projects(sum_task_seconds(entries, *MEMBER_KEY), projects)
    return _convert_to_hours(sum_task_seconds(members, "user_id"))

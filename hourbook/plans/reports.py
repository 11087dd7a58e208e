"""Standard reports: project summary, employee utilization and billing.

Each report has a DataFrame transformation and a job that publishes it under ``output``. Reports
omit ids, so employees or projects with the same name can look like duplicates. These rows are
never merged.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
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
from hourbook.operators.filters import (
    filter_active_users,
    filter_billable_projects,
    filter_by_period,
    is_in_period,
)
from hourbook.operators.joins import (
    project_managers,
    with_employee_name,
    with_project_seconds,
)
from hourbook.operators.skew import lookup_join
from hourbook.parameters import ALL_DAYS, DEFAULT_END, DEFAULT_START, DateLike, Period
from hourbook.schemas import MEMBER_KEY
from hourbook.session import run_concurrently
from hourbook.sinks.report import Report
from hourbook.sources.tables import Source, Tables, open_tables
from hourbook.workspace import materialize, output_root

# Column-to-header mappings, in output order. Downstream spreadsheets depend on these headers.
SUMMARY_HEADERS = {
    "project_name": "Project_name",
    "sow_id": "Sow_id",
    "total_hours": "Total_hours",
    "employee_name": "Manager",
    "start_date": "Start_date",
    "end_date": "End_date",
    "project_classification": "Project_classification",
    "budget": "Budget",
    "billable": "Billable",
    "utilization": "Utilization",
    "hours": "utilizedHours",
}
UTILIZATION_HEADERS = {
    "employee_name": "Employee_Name",
    "billable_hours": "Hours_logged_to_Billable_utilization",
    "non_billable_hours": "Hours_logged_to_Non_Billable_utilization",
    "first_date": "Date_Range_From",
    "last_date": "Date_Range_To",
    "allocated_seconds": "Calc_Allocated_Hours",
}
BILLING_HEADERS = {
    "project_name": "Project_name",
    "employee_name": "Employee_name",
    "hours": "Hours_logged_for_billable_utilization_for_project",
    "amount": "Billing_rate_for_employee",
    "project_hours": "Total_hours_logged_to_project",
}

# Columns whose nulls are displayed as empty strings.
SUMMARY_BLANK_COLUMNS = (
    "Sow_id",
    "Total_hours",
    "Project_classification",
    "utilizedHours",
)
UTILIZATION_BLANK_COLUMNS = tuple(
    name for name in UTILIZATION_HEADERS.values() if name != "Employee_Name"
)


def project_summary(tables: Tables, work: DataFrame) -> DataFrame:
    """Return one row per project and manager with total hours from ``work``, sorted by name.

    Projects without a manager are excluded. Projects with several managers repeat their total on
    each row, so ``utilizedHours`` must not be summed across rows.
    """
    projects = with_project_seconds(tables.projects, work)
    summary = project_managers(projects, tables.mapping, tables.users)
    summary = summary.orderBy(collation_key("project_name"), *MEMBER_KEY, "copy_no")
    return apply_headers(
        summary.withColumn("hours", hours("task_seconds")), SUMMARY_HEADERS
    )


def employee_utilization(tables: Tables, activity: DataFrame) -> DataFrame:
    """Return one row per active employee from a single period's member activity.

    Employees with no entries are included. The date range spans each employee's first and last
    entry. ``Calc_Allocated_Hours`` is in seconds.
    """
    totals = aggregate_utilization(activity, tables.projects)
    employees = filter_active_users(tables.users).join(totals, "user_id", "left")
    employees = employees.select(
        "*", full_name().alias("employee_name"), *utilization_hour_columns()
    )
    return apply_headers(employees, UTILIZATION_HEADERS)


def project_billing(tables: Tables, work: DataFrame) -> DataFrame:
    """Build the legacy billing report, which overcounts and must not be used for invoicing.

    Each entry is counted once per mapping row of its project, at the project's lowest rate.
    Projects without mapping rows are dropped. Multiplying the sums by the mapping row count
    reproduces the entry-to-mapping join fan-out without materializing it.
    """
    members = _get_named_members(tables, work)
    projects = _get_billable_project_totals(tables, members).join(
        aggregate_mapping_by_project(tables.mapping), "project_id"
    )
    return _select_billing_columns(
        lookup_join(members, projects, "project_id"), F.col("mapping_rows")
    )


def member_billing(tables: Tables, work: DataFrame) -> DataFrame:
    """Return actual hours per billable project and employee, billed at the employee's lowest rate.

    Rows without an assignment or a rate keep their hours and have a null amount.
    """
    members = _get_named_members(tables, work)
    members_with_rates = members.join(
        deduplicate_assignments(tables.mapping), MEMBER_KEY, "left"
    )
    projects = _get_billable_project_totals(tables, members)
    return _select_billing_columns(
        lookup_join(members_with_rates, projects, "project_id"), F.lit(1)
    )


def _get_named_members(tables: Tables, work: DataFrame) -> DataFrame:
    """Sum task seconds per project member and add the employee name.

    Null ids are dropped first so that the member rows and project totals can share one scan.
    """
    return with_employee_name(
        sum_task_seconds(work.dropna(subset=MEMBER_KEY), *MEMBER_KEY), tables.users
    )


def _get_billable_project_totals(tables: Tables, members: DataFrame) -> DataFrame:
    totals = members.groupBy("project_id").agg(
        F.sum("task_seconds").alias("project_seconds")
    )
    return filter_billable_projects(tables.projects).join(totals, "project_id")


def _select_billing_columns(members: DataFrame, multiplier: Column) -> DataFrame:
    seconds = multiply_seconds("task_seconds", multiplier)
    measures = {
        "hours": hours(seconds),
        "amount": billing_amount(multiply_seconds(seconds, "hourly_rate")),
        "project_hours": hours(multiply_seconds("project_seconds", multiplier)),
    }
    return apply_headers(members.withColumns(measures), BILLING_HEADERS)


def apply_headers(df: DataFrame, headers: dict[str, str]) -> DataFrame:
    return df.select(*(F.col(name).alias(header) for name, header in headers.items()))


def format_for_display(report: DataFrame, blank_columns: tuple[str, ...]) -> DataFrame:
    """Cast ``blank_columns`` to strings, displaying nulls as empty strings rather than zeros."""
    return report.withColumns({name: blank_if_missing(name) for name in blank_columns})


def report_project_summary(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    name: str = "project_summary",
) -> DataFrame:
    """Publish each project's attributes, manager and all-time hours, sorted by name."""
    report = Report(spark, output_root(spark, output), name)
    publish_reports(open_tables(spark, source), {"summary": report})
    return format_for_display(report.read(ordered=True), SUMMARY_BLANK_COLUMNS)


def report_employee_utilization(
    spark: SparkSession,
    source: Source,
    *,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
    output: str | None = None,
    name: str = "employee_utilization",
) -> DataFrame:
    """Publish each active employee's billable, non-billable and allocated time in a period."""
    period = Period.parse(start, end)
    report = Report(spark, output_root(spark, output), name)
    publish_reports(open_tables(spark, source), {"utilization": report}, period)
    return format_for_display(report.read(), UTILIZATION_BLANK_COLUMNS)


def report_project_billing(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    name: str = "project_billing",
) -> DataFrame:
    """Publish the legacy billing report, whose hours are multiplied by the assignment count."""
    report = Report(spark, output_root(spark, output), name)
    publish_reports(open_tables(spark, source), {"billing": report})
    return report.read()


def report_member_billing(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    name: str = "member_billing",
) -> DataFrame:
    """Publish the billing report for invoicing: actual hours at each employee's own rate."""
    report = Report(spark, output_root(spark, output), name)
    publish_reports(open_tables(spark, source), {"member_billing": report})
    return report.read()


def report_refresh_all(
    spark: SparkSession,
    source: Source,
    *,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
    output: str | None = None,
    summary_name: str = "project_summary",
    utilization_name: str = "employee_utilization",
    billing_name: str = "project_billing",
) -> DataFrame:
    """Publish the summary, utilization and legacy billing reports, and return their row counts.

    The timesheet is read once, so the reports are consistent even if it changes during the run.
    The period applies to utilization only. Each report is published atomically: a failure leaves
    either its previous version or its new one.
    """
    period = Period.parse(start, end)
    names = {
        "summary": summary_name,
        "utilization": utilization_name,
        "billing": billing_name,
    }
    reports = open_reports(spark, output_root(spark, output), names)
    publish_reports(open_tables(spark, source), reports, period)
    row_counts = (
        report.read().agg(
            F.lit(report.name).alias("report"), F.count("*").alias("row_count")
        )
        for report in reports.values()
    )
    return reduce(DataFrame.unionByName, row_counts)


def open_reports(
    spark: SparkSession, root: str, names: Mapping[str, str]
) -> dict[str, Report]:
    """Validate the report names and return a sink for each report type."""
    if len(set(names.values())) < len(names):
        raise ValueError(
            f"each report needs a destination of its own, got {dict(names)}"
        )
    return {
        report_type: Report(spark, root, name) for report_type, name in names.items()
    }


def publish_reports(
    tables: Tables, reports: Mapping[str, Report], period: Period = ALL_DAYS
) -> None:
    """Publish reports keyed by type: "summary", "utilization", "billing" or "member_billing".

    Multiple reports share a single timesheet scan and are written concurrently.
    """
    work = tables.entries
    if is_shared_scan := len(reports) > 1:
        in_period = is_in_period(period)
        # Allocated time is only reported within the period, so skip parsing it for other rows.
        allocated_seconds = F.when(in_period, F.col("allocated_seconds"))
        entries = work.withColumns(
            {"in_period": in_period, "allocated_seconds": allocated_seconds}
        )
        work = materialize(aggregate_member_activity(entries, "in_period"))

    def build_utilization() -> DataFrame:
        if is_shared_scan:
            return employee_utilization(tables, work.filter("in_period"))
        return employee_utilization(
            tables, aggregate_member_activity(filter_by_period(work, period))
        )

    builders = {
        "summary": partial(project_summary, tables, work),
        "utilization": build_utilization,
        "billing": partial(project_billing, tables, work),
        "member_billing": partial(member_billing, tables, work),
    }
    write_actions = (
        partial(
            report.publish, builders[report_type](), ordered=report_type == "summary"
        )
        for report_type, report in reports.items()
    )
    run_concurrently(work.sparkSession, *write_actions)

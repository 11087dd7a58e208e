"""Billing reports: invoice lines, rate history and restatements of closed months."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourbook.functions.dates import month_start
from hourbook.functions.measures import (
    billing_amount,
    hours,
    zero_if_null,
    sum_if,
    multiply_seconds,
)
from hourbook.functions.text import statement_of_work
from hourbook.operators.aggregates import (
    deduplicate_assignments,
    aggregate_mapping_by_project,
    aggregate_member_activity,
    sum_task_seconds,
)
from hourbook.operators.bloom import bloom_might_contain
from hourbook.operators.changes import explode_changes, deduplicate_changes
from hourbook.operators.filters import (
    filter_billable_projects,
    filter_dated_entries,
    is_flag_set,
)
from hourbook.operators.joins import filter_by_users, filter_by_projects
from hourbook.operators.rates import get_latest_daily_rates, with_effective_rate
from hourbook.parameters import DEFAULT_YEAR_END, DateLike, parse_date
from hourbook.schemas import MEMBER_KEY
from hourbook.sinks.table import StoredTable
from hourbook.sources.tables import Source, Tables, open_tables
from hourbook.workspace import output_root


def build_invoice_lines(tables: Tables) -> DataFrame:
    """Aggregate hours and amount per billable project, known employee and month.

    Each day is priced at its effective rate. Work before the member's first rate, or while the rate
    is null, is reported as ``unpriced_hours``.
    """
    billable_projects = filter_billable_projects(tables.projects)
    # The Bloom filter drops most non-billable rows at the scan; the final join drops false positives.
    entries = filter_dated_entries(tables.entries).filter(
        bloom_might_contain(billable_projects.select("project_id"))
    )
    daily_totals = sum_task_seconds(entries, *MEMBER_KEY, "task_date").dropna(
        subset="task_seconds"
    )
    lines = (
        with_effective_rate(daily_totals, get_latest_daily_rates(tables.rate_changes))
        .groupBy(*MEMBER_KEY, month_start().alias("month"))
        .agg(
            hours(F.sum("task_seconds")).alias("hours"),
            hours(zero_if_null(sum_if(F.isnull("hourly_rate"), "task_seconds"))).alias(
                "unpriced_hours"
            ),
            billing_amount(
                F.sum(multiply_seconds("task_seconds", "hourly_rate"))
            ).alias("amount"),
        )
    )
    return filter_by_users(filter_by_projects(lines, billable_projects), tables.users)


def monthly_invoice_lines(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write invoice lines, priced at each day's effective rate, to a table partitioned by month."""
    table = StoredTable(
        spark, f"{output_root(spark, output)}/invoice_lines", partition_by="month"
    )
    table.replace(build_invoice_lines(open_tables(spark, source)))
    return table.read()


def rate_validity_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 rate history for each project member from the rate changes.

    A member's periods have no overlaps or gaps. Consecutive equal rates are merged, a null rate
    marks a period without a rate, and the last period is open-ended.
    """
    member_window = Window.partitionBy(*MEMBER_KEY).orderBy("effective_date")
    rate = F.struct("hourly_rate")
    return (
        get_latest_daily_rates(open_tables(spark, source).rate_changes)
        .withColumn("continues", rate.eqNullSafe(F.lag(rate).over(member_window)))
        .filter(~F.col("continues"))
        .select(
            *MEMBER_KEY,
            F.col("effective_date").alias("valid_from"),
            F.date_sub(F.lead("effective_date").over(member_window), 1).alias(
                "valid_to"
            ),
            "hourly_rate",
        )
    )


def unbilled_work(spark: SparkSession, source: Source) -> DataFrame:
    """List billable work that cannot be invoiced due to a missing employee, assignment or rate.

    The first matching reason is reported. A zero rate is valid.
    """
    tables = open_tables(spark, source)
    activity = aggregate_member_activity(tables.entries.dropna(subset=MEMBER_KEY))
    members = activity.join(deduplicate_assignments(tables.mapping), MEMBER_KEY, "left")
    users = tables.users.select("user_id", F.lit(True).alias("user_known"))
    reason = (
        F.when(F.isnull("user_known"), "unknown_user")
        .when(F.isnull("manager"), "not_assigned")
        .when(F.isnull("hourly_rate"), "no_rate")
    )
    return (
        filter_by_projects(members, filter_billable_projects(tables.projects))
        .join(users, "user_id", "left")
        .withColumns({"reason": reason, "hours": hours("task_seconds")})
        .filter(F.isnotnull("reason"))
        .select(*MEMBER_KEY, "reason", "entries", "hours", "first_date", "last_date")
    )


def billing_overcount_by_project(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the legacy billing report's hours with actual hours for each project."""
    tables = open_tables(spark, source)
    member_totals = filter_by_users(
        sum_task_seconds(tables.entries, *MEMBER_KEY), tables.users
    )
    project_totals = filter_by_projects(
        sum_task_seconds(member_totals, "project_id"),
        filter_billable_projects(tables.projects),
    )
    seconds = zero_if_null("task_seconds")
    mapping_count = zero_if_null("mapping_rows")
    finding = (
        F.when(mapping_count == 0, "dropped")
        .when(mapping_count == 1, "correct")
        .otherwise("multiplied")
    )
    return project_totals.join(
        aggregate_mapping_by_project(tables.mapping), "project_id", "left"
    ).select(
        "project_id",
        mapping_count.alias("mapping_rows"),
        hours(seconds).alias("true_hours"),
        hours(multiply_seconds(seconds, mapping_count)).alias("reported_hours"),
        hours(multiply_seconds(seconds, mapping_count - 1)).alias("excess_hours"),
        finding.alias("finding"),
    )


def sow_consumption(spark: SparkSession, source: Source) -> DataFrame:
    """Compare planned hours and budget with hours worked and billable amount per statement of work.

    Used hours include all work. The amount includes only work on billable projects by known
    employees who have a rate.
    """
    tables = open_tables(spark, source)
    rates = filter_by_users(deduplicate_assignments(tables.mapping), tables.users)
    project_totals = (
        sum_task_seconds(tables.entries, *MEMBER_KEY)
        .join(rates, MEMBER_KEY, "left")
        .groupBy("project_id")
        .agg(
            F.sum("task_seconds").alias("task_seconds"),
            F.sum(multiply_seconds("task_seconds", "hourly_rate")).alias("priced"),
        )
    )
    return (
        tables.projects.withColumn("sow_id", statement_of_work())
        .filter(F.col("sow_id") != "")
        .join(project_totals, "project_id", "left")
        .groupBy("sow_id")
        .agg(
            F.count("*").alias("projects"),
            F.sum("total_hours").alias("planned_hours"),
            F.sum("budget").alias("budget"),
            hours(F.sum("task_seconds")).alias("used_hours"),
            billing_amount(sum_if(is_flag_set("billable"), "priced")).alias(
                "billable_amount"
            ),
        )
    )


def closed_month_restatements(
    spark: SparkSession, source: Source, *, closed_through: DateLike = DEFAULT_YEAR_END
) -> DataFrame:
    """Restate project hours in closed months to reflect late-arriving entries and corrections.

    The before and after images of a change are each attributed to their own project and month.
    Months with no net change are excluded.
    """
    is_closed = F.isnotnull("project_id") & (
        F.col("task_date") <= parse_date(closed_through, "closed_through")
    )
    tables = open_tables(spark, source)
    month = month_start().alias("month")
    corrections = (
        explode_changes(deduplicate_changes(tables.changes))
        .filter(is_closed)
        .groupBy("project_id", month)
        .agg(
            zero_if_null(sum_if(F.col("copies") > 0, "net_seconds")).alias("added"),
            zero_if_null(-sum_if(F.col("copies") < 0, "net_seconds")).alias("removed"),
        )
        .filter(F.col("added") != F.col("removed"))
    )
    monthly_totals = sum_task_seconds(
        tables.entries.filter(is_closed), "project_id", month
    )
    reported_seconds = zero_if_null("task_seconds")
    return corrections.join(monthly_totals, ["project_id", "month"], "left").select(
        "project_id",
        "month",
        hours(reported_seconds).alias("reported_hours"),
        hours("added").alias("added_hours"),
        hours("removed").alias("removed_hours"),
        hours(reported_seconds + F.col("added") - F.col("removed")).alias(
            "restated_hours"
        ),
    )

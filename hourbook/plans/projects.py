"""Project reports: budget burn, overruns, rollups and staffing.

Each window partition holds one project's daily or monthly totals, so its size is bounded by the
date range regardless of the number of entries or employees.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourbook.functions.dates import enclosing_periods, month_start
from hourbook.functions.measures import (
    SECONDS_PER_HOUR,
    billing_amount,
    hours,
    zero_if_null,
    planned_seconds,
    safe_ratio,
    sum_if,
    multiply_seconds,
)
from hourbook.functions.text import classification_label
from hourbook.operators.aggregates import deduplicate_assignments, sum_task_seconds
from hourbook.operators.filters import (
    filter_billable_projects,
    filter_dated_entries,
    is_in_period,
    is_flag_set,
    filter_planned_projects,
)
from hourbook.operators.joins import filter_by_projects, with_employee_name
from hourbook.operators.ordering import top_n_per_group
from hourbook.parameters import (
    DEFAULT_YEAR,
    DEFAULT_YEAR_END,
    DateLike,
    Period,
    parse_date,
    require_positive,
)
from hourbook.schemas import MEMBER_KEY
from hourbook.sources.tables import Source, open_tables


def _cumulative_sum(value_col: str, order_col: str) -> Column:
    project_window = Window.partitionBy("project_id").orderBy(order_col)
    return zero_if_null(
        F.sum(value_col).over(project_window.rowsBetween(Window.unboundedPreceding, 0))
    )


def project_budget_burn(spark: SparkSession, source: Source) -> DataFrame:
    """Track each project's cumulative consumption of planned hours and budget by month.

    Work is priced at the member's lowest mapped rate; work without a rate adds no cost.
    """
    tables = open_tables(spark, source)
    monthly_totals = (
        sum_task_seconds(
            filter_dated_entries(tables.entries),
            *MEMBER_KEY,
            month_start().alias("month"),
        )
        .join(deduplicate_assignments(tables.mapping), MEMBER_KEY, "left")
        .groupBy("project_id", "month")
        .agg(
            zero_if_null(F.sum("task_seconds")).alias("seconds"),
            F.sum(multiply_seconds("task_seconds", "hourly_rate")).alias("priced"),
        )
        .withColumns(
            {
                "used": _cumulative_sum("seconds", "month"),
                "spent": _cumulative_sum("priced", "month"),
            }
        )
    )
    return monthly_totals.join(tables.projects, "project_id").select(
        "project_id",
        "month",
        hours("seconds").alias("hours"),
        hours("used").alias("cumulative_hours"),
        billing_amount("spent").alias("cumulative_amount"),
        safe_ratio("used", planned_seconds()).alias("plan_share"),
        safe_ratio("spent", F.col("budget") * SECONDS_PER_HOUR).alias("budget_share"),
    )


def project_overrun_dates(
    spark: SparkSession,
    source: Source,
    *,
    as_of: DateLike = DEFAULT_YEAR_END,
    pace_days: int = 28,
) -> DataFrame:
    """Find when each project exceeded its planned hours, or the days left at its recent burn rate.

    The overrun date is retained even if later negative entries reverse the overrun. ``days_left`` is
    0 once planned hours are exhausted, and otherwise null if the recent burn rate is not positive.
    """
    require_positive(pace_days=pace_days)
    lookback_period = Period.ending(parse_date(as_of, "as_of"), pace_days)
    tables = open_tables(spark, source)
    planned_projects = filter_planned_projects(tables.projects).select(
        "project_id", "planned_seconds"
    )
    entries = tables.entries.filter(F.col("task_date") <= lookback_period.end)
    is_overrun = F.col("used_by_then") > F.col("planned_seconds")
    project_totals = (
        planned_projects.join(
            sum_task_seconds(entries, "project_id", "task_date"), "project_id", "left"
        )
        .withColumn("used_by_then", _cumulative_sum("task_seconds", "task_date"))
        .groupBy("project_id", "planned_seconds")
        .agg(
            zero_if_null(F.sum("task_seconds")).alias("used"),
            zero_if_null(sum_if(is_in_period(lookback_period), "task_seconds")).alias(
                "recent"
            ),
            F.min(F.when(is_overrun, F.col("task_date"))).alias("overrun_date"),
        )
        .withColumn("remaining", F.col("planned_seconds") - F.col("used"))
    )
    days_left = F.when(F.col("remaining") <= 0, 0).when(
        F.col("recent") > 0,
        F.expr(f"(remaining * {pace_days:d} + recent - 1) div recent"),
    )
    return project_totals.select(
        "project_id",
        hours("used").alias("used_hours"),
        hours("recent").alias("recent_hours"),
        "overrun_date",
        days_left.alias("days_left"),
    )


def classification_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up hours by project classification and month, with yearly, all-time and company totals.

    Distinct project and employee counts are exact. Both are pre-aggregated by month before being
    exploded into the six rollup levels, which produces far fewer rows than exploding the entries.
    """
    tables = open_tables(spark, source)
    projects = tables.projects.select(
        "project_id", "billable", classification_label().alias("classification")
    )
    member_totals = sum_task_seconds(
        filter_dated_entries(tables.entries), *MEMBER_KEY, month_start().alias("month")
    )

    # Explode each member-month into a project row and a user row. Only project rows contribute time.
    is_project = F.col("is_project")
    monthly_totals = (
        member_totals.join(projects, "project_id")
        .withColumn("is_project", F.explode(F.lit([True, False])))
        .withColumn(
            "id", F.when(is_project, F.col("project_id")).otherwise(F.col("user_id"))
        )
        .filter(F.isnotnull("id"))
        .groupBy("classification", "month", "is_project", "id")
        .agg(
            sum_if(is_project, "task_seconds").alias("seconds"),
            sum_if(is_project & is_flag_set("billable"), "task_seconds").alias(
                "billable_seconds"
            ),
        )
    )
    rollup_cols = ["scope", "classification", "period"]
    scoped_classification = F.when(F.col("scope") == "company", "").otherwise(
        F.col("classification")
    )
    return (
        monthly_totals.withColumn("period", F.explode(enclosing_periods("month")))
        .withColumn("scope", F.explode(F.lit(["classification", "company"])))
        .withColumn("classification", scoped_classification)
        .groupBy(*rollup_cols, "is_project", "id")
        .agg(
            F.sum("seconds").alias("seconds"),
            F.sum("billable_seconds").alias("billable_seconds"),
        )
        .groupBy(*rollup_cols)
        .agg(
            F.count_if(is_project).alias("projects"),
            F.count_if(~is_project).alias("employees"),
            hours(F.sum("seconds")).alias("hours"),
            hours(F.sum("billable_seconds")).alias("billable_hours"),
        )
    )


def top_project_contributors(
    spark: SparkSession, source: Source, *, top: int = 3
) -> DataFrame:
    """Return each billable project's top contributors by hours, with their share of the total.

    Contributors are known employees with positive total time on the project. Shares are relative to
    all contributors' hours, and ties are broken by ascending user id.
    """
    require_positive(top=top)
    tables = open_tables(spark, source)
    member_totals = sum_task_seconds(
        tables.entries.dropna(subset=MEMBER_KEY), *MEMBER_KEY
    )
    contributors = with_employee_name(
        member_totals.filter(F.col("task_seconds") > 0), tables.users
    )
    project_totals = contributors.groupBy("project_id").agg(
        F.sum("task_seconds").alias("project_seconds")
    )
    top_contributors = top_n_per_group(
        contributors,
        top,
        "place",
        by=["project_id"],
        order=[F.desc("task_seconds"), "user_id"],
    )
    billable_totals = filter_by_projects(
        project_totals, filter_billable_projects(tables.projects)
    )
    return top_contributors.join(billable_totals, "project_id").select(
        "project_id",
        "place",
        "user_id",
        "employee_name",
        hours("task_seconds").alias("hours"),
        safe_ratio("task_seconds", "project_seconds").alias("share"),
    )


def project_staff_turnover(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count active, new, returning and departed members per project and month.

    Earlier years count as prior activity. Each member's history is encoded as a bitmask: bits 2 to
    13 are the months of the year, bit 1 is the previous December, and bit 0 is any earlier month.
    """
    tables = open_tables(spark, source)
    entries = tables.entries.dropna(subset=MEMBER_KEY).filter(
        F.col("task_date") <= Period.year(year).end
    )
    bit_index = F.greatest(
        (F.year("task_date") - year) * 12 + F.month("task_date") + 1, F.lit(0)
    )
    member_months = (
        entries.withColumn("bit", bit_index)
        .groupBy(*MEMBER_KEY)
        .agg(F.bit_or(F.expr("shiftleft(1, bit)")).alias("worked"))
        .withColumn("bit", F.explode(F.sequence(F.lit(2), F.lit(13))))
    )
    is_active = F.bit_get("worked", F.col("bit")) == 1
    was_active_last_month = F.bit_get("worked", F.col("bit") - 1) == 1
    has_prior_activity = F.expr("worked % shiftleft(1, bit) > 0")
    month = F.add_months(F.lit(date(year, 1, 1)), F.col("bit") - 2)
    monthly_turnover = (
        member_months.filter(is_active | was_active_last_month)
        .groupBy("project_id", month.alias("month"))
        .agg(
            F.count_if(is_active).alias("headcount"),
            F.count_if(is_active & ~has_prior_activity).alias("joined"),
            F.count_if(is_active & has_prior_activity & ~was_active_last_month).alias(
                "returned"
            ),
            F.count_if(~is_active).alias("departed"),
        )
    )
    return filter_by_projects(monthly_turnover, tables.projects)

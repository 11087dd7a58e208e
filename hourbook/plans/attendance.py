"""Attendance reports: weekly hours, gaps, idle assignments, submission delays and outliers.

Windows run over one employee's daily rows, so partition size is bounded by the number of calendar
days, regardless of how many entries the employee has.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourbook.functions.dates import is_weekend, week_start
from hourbook.functions.measures import SECONDS_PER_HOUR, hours, zero_if_null, sum_if
from hourbook.operators.aggregates import (
    deduplicate_assignments,
    aggregate_member_activity,
    sum_task_seconds,
)
from hourbook.operators.filters import (
    filter_active_users,
    filter_dated_entries,
    filter_by_period,
    is_flag_set,
)
from hourbook.operators.joins import filter_by_users, filter_by_projects
from hourbook.parameters import (
    DEFAULT_END,
    DEFAULT_START,
    DateLike,
    Period,
    require_positive,
)
from hourbook.schemas import MEMBER_KEY
from hourbook.sources.tables import Source, open_tables

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def weekly_timesheet_grid(
    spark: SparkSession, source: Source, *, regular_hours: float = 40
) -> DataFrame:
    """Pivot each known employee's weekly hours by weekday, with the weekly total and overtime."""
    tables = open_tables(spark, source)
    weekday = F.weekday("task_date")
    weekly_totals = (
        filter_dated_entries(tables.entries)
        .groupBy("user_id", week_start().alias("week_start"))
        .agg(
            *(
                sum_if(weekday == n, "task_seconds").alias(day)
                for n, day in enumerate(WEEKDAYS)
            ),
            F.sum("task_seconds").alias("week"),
        )
    )
    overtime = F.greatest(
        F.col("week") - round(regular_hours * SECONDS_PER_HOUR), F.lit(0)
    )
    return filter_by_users(weekly_totals, tables.users).select(
        "user_id",
        "week_start",
        *(hours(name).alias(f"{name}_hours") for name in (*WEEKDAYS, "week")),
        hours(overtime).alias("overtime_hours"),
    )


def missing_timesheet_gaps(
    spark: SparkSession,
    source: Source,
    *,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Find ranges of consecutive working days in a period where an active employee has no entries.

    Working days are Monday to Friday, and a weekend never splits a gap. Gaps are derived from the
    working-day indexes of successive booked days, which avoids building a date spine per employee.
    """
    period = Period.parse(start, end)
    base_monday = period.start - timedelta(days=period.start.weekday())
    start_index = _working_day_index(F.lit(period.start), base_monday)
    stop_index = _working_day_index(F.date_add(F.lit(period.end), 1), base_monday)

    tables = open_tables(spark, source)
    users = filter_active_users(tables.users)
    booked_days = (
        filter_by_period(tables.entries, period)
        .filter(~is_weekend())
        .select(
            "user_id",
            _working_day_index(F.col("task_date"), base_monday).alias("day_no"),
        )
        .distinct()
    )
    # Add a sentinel row per user just before the period, so that leading gaps are detected.
    sentinels = users.select("user_id", (start_index - 1).alias("day_no"))
    boundaries = filter_by_users(booked_days, users).unionByName(sentinels)
    next_booked = F.lead("day_no").over(Window.partitionBy("user_id").orderBy("day_no"))
    return (
        boundaries.withColumn(
            "missing_days", F.coalesce(next_booked, stop_index) - F.col("day_no") - 1
        )
        .filter(F.col("missing_days") > 0)
        .select(
            "user_id",
            _working_day_from_index(F.col("day_no") + 1, base_monday).alias(
                "gap_start"
            ),
            _working_day_from_index(
                F.col("day_no") + F.col("missing_days"), base_monday
            ).alias("gap_end"),
            "missing_days",
        )
    )


def _working_day_index(day: Column, base_monday: date) -> Column:
    """Return the zero-based working-day index: the working days in ``[base_monday, day)``."""
    offset = F.datediff(day, F.lit(base_monday))
    return F.floor(offset / 7).cast("int") * 5 + F.least(F.pmod(offset, 7), F.lit(5))


def _working_day_from_index(index: Column, base_monday: date) -> Column:
    return F.date_add(
        F.lit(base_monday), F.floor(index / 5).cast("int") * 7 + index % 5
    )


def idle_assignments(
    spark: SparkSession,
    source: Source,
    *,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Find active employees assigned to a running project with no entries on it in the period.

    A project is running if its dates overlap the period. A null start or end date is open-ended.
    """
    period = Period.parse(start, end)
    tables = open_tables(spark, source)
    running_projects = tables.projects.filter(
        (F.isnull("start_date") | (F.col("start_date") <= period.end))
        & (F.isnull("end_date") | (F.col("end_date") >= period.start))
    )
    in_or_before_period = (F.col("task_date") <= period.end) | (
        F.col("task_date") < period.start
    )
    idle_members = (
        deduplicate_assignments(tables.mapping)
        .join(
            aggregate_member_activity(tables.entries.filter(in_or_before_period)),
            MEMBER_KEY,
            "left",
        )
        .filter(F.isnull("last_date") | (F.col("last_date") < period.start))
    )
    return filter_by_users(
        filter_by_projects(idle_members, running_projects),
        filter_active_users(tables.users),
    ).select(
        *MEMBER_KEY,
        is_flag_set("manager").alias("is_manager"),
        F.col("last_date").alias("last_entry_date"),
    )


def submission_delays(
    spark: SparkSession, source: Source, *, late_after_days: int = 7
) -> DataFrame:
    """Summarize each user's delay in days from task date to submission, using CDC inserts.

    Percentiles are exact and not interpolated. They are computed from a per-user delay histogram.
    """
    inserts = open_tables(spark, source).changes.filter(F.col("op") == "insert")
    delay_counts = (
        inserts.select(
            "change_id",
            F.col("new_user_id").alias("user_id"),
            F.datediff(F.col("changed_at").cast("date"), "new_task_date").alias(
                "delay"
            ),
        )
        .dropna()
        .groupBy("user_id", "delay")
        .agg(F.count_distinct("change_id").alias("inserts"))
    )
    running_window = Window.partitionBy("user_id").orderBy("delay")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("total") * percent, F.col("delay"))
        )

    return (
        delay_counts.withColumns(
            {
                "reached": F.sum("inserts").over(running_window),
                "total": F.sum("inserts").over(full_window),
            }
        )
        .groupBy("user_id")
        .agg(
            F.sum("inserts").alias("inserts"),
            zero_if_null(sum_if(F.col("delay") > late_after_days, "inserts")).alias(
                "late_inserts"
            ),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
            F.max("delay").alias("max_days"),
        )
    )


def unusual_work_days(
    spark: SparkSession,
    source: Source,
    *,
    factor: float = 5,
    least_spread_seconds: int = 900,
) -> DataFrame:
    """Detect outliers in each known employee's daily booked time.

    The score is the deviation from the employee's daily median, divided by the median absolute
    deviation (MAD). ``least_spread_seconds`` is a lower bound on the MAD, so an employee with
    constant daily hours is not flagged for a small difference.
    """
    require_positive(least_spread_seconds=least_spread_seconds)
    tables = open_tables(spark, source)
    daily_totals = (
        sum_task_seconds(filter_dated_entries(tables.entries), "user_id", "task_date")
        .dropna(subset="task_seconds")
        .withColumnRenamed("task_seconds", "day_seconds")
    )
    user_window = Window.partitionBy("user_id")
    deviation = F.col("day_seconds") - F.col("median_seconds")
    clamped_mad = F.greatest(
        F.median(F.abs(deviation)).over(user_window), F.lit(least_spread_seconds)
    )
    return (
        filter_by_users(daily_totals, tables.users)
        .withColumn("median_seconds", F.median("day_seconds").over(user_window))
        .withColumn("score", deviation / clamped_mad)
        .filter(F.abs("score") > factor)
    )

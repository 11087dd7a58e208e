"""Allocation of next week's available hours to projects."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.measures import SECONDS_PER_HOUR, zero_if_null, sum_if
from hourbook.operators.aggregates import deduplicate_assignments
from hourbook.operators.filters import (
    filter_active_users,
    is_in_period,
    is_non_billable,
    is_flag_set,
)
from hourbook.operators.ordering import with_running_aggregate, top_n_per_group
from hourbook.operators.skew import replicate_rows
from hourbook.parameters import (
    DEFAULT_YEAR_END,
    DateLike,
    Period,
    parse_date,
    require_positive,
)
from hourbook.schemas import MEMBER_KEY
from hourbook.sources.tables import Source, Tables, open_tables
from hourbook.workspace import materialize

# Lookback window for estimating each employee's current weekly pace.
PACE_WEEKS = 4

# Assumed remaining duration of a project with no end date.
OPEN_ENDED_WEEKS = 52


def propose_staffing_plan(
    spark: SparkSession,
    source: Source,
    *,
    as_of: DateLike = DEFAULT_YEAR_END,
    week_hours: int = 40,
    overdue_days: int = 28,
) -> DataFrame:
    """Allocate active employees' available hours in the week after ``as_of`` to active projects.

    Employees are assumed to keep their recent pace on ongoing projects; the rest of their week is
    available capacity. A project's shortfall is the extra weekly hours, rounded up, needed to use
    its planned hours by its end date. A project overdue by up to ``overdue_days`` at the start of
    the week needs all its remaining hours at once; beyond that it is treated as closed.

    Shortfalls are filled first, prioritized by billable status and then earliest deadline. Capacity
    goes to one of the employee's assigned projects before being allocated company-wide. Any
    remainder is used to work ahead on billable projects. No employee is overallocated, no project
    exceeds its plan, and hours stay unallocated only if no active billable project has any left.

    Each row proposes additional whole ``hours``, along with the employee's ``free_hours`` and the
    project's ``short_hours`` before allocation. If ``assigned`` is false, a new assignment is needed.
    """
    require_positive(week_hours=week_hours)
    as_of_date = parse_date(as_of, "as_of")
    tables = open_tables(spark, source)
    projects = _filter_active_projects(tables.projects, as_of_date, overdue_days)
    work_to_date = materialize(_aggregate_work_to_date(tables, projects, as_of_date))
    capacity = materialize(
        _compute_available_hours(tables.users, work_to_date, week_hours)
    )
    demand = materialize(_compute_shortfalls(projects, work_to_date, as_of_date))

    members = deduplicate_assignments(tables.mapping).select(*MEMBER_KEY)
    shortfalls = demand.filter("hours > 0")
    initial_plan = materialize(
        _allocate_to_current_projects(members, capacity, shortfalls)
    )
    backlog = demand.withColumns({"hours": F.col("spare"), "is_ahead": F.lit(True)})
    unmet_demand = _subtract_allocated_hours(
        shortfalls, initial_plan, "project_id"
    ).unionByName(backlog.filter("billable AND hours > 0"))
    return (
        initial_plan.unionByName(
            _allocate_by_urgency(
                _subtract_allocated_hours(capacity, initial_plan, "user_id"),
                unmet_demand,
                week_hours,
            )
        )
        .groupBy(*MEMBER_KEY)
        .agg(F.sum("hours").alias("hours"))
        .join(members.withColumn("assigned", F.lit(True)), MEMBER_KEY, "left")
        .join(capacity.withColumnRenamed("hours", "free_hours"), "user_id")
        .join(demand.withColumnRenamed("hours", "short_hours"), "project_id")
        .withColumn("assigned", F.isnotnull("assigned"))
        .select(
            *MEMBER_KEY,
            "hours",
            "assigned",
            "free_hours",
            "short_hours",
            "billable",
            "end_date",
        )
    )


def _urgency_order() -> list[Column]:
    deadline_order = F.asc_nulls_last("end_date")
    return [F.asc("is_ahead"), F.desc("billable"), deadline_order, F.asc("project_id")]


def _ends_after(day: date) -> Column:
    return F.isnull("end_date") | (F.col("end_date") > day)


def _filter_active_projects(
    projects: DataFrame, as_of: date, overdue_days: int
) -> DataFrame:
    has_started = F.isnull("start_date") | (
        F.col("start_date") <= as_of + timedelta(weeks=1)
    )
    return projects.filter(
        has_started & _ends_after(as_of - timedelta(days=overdue_days))
    )


def _aggregate_work_to_date(
    tables: Tables, projects: DataFrame, as_of: date
) -> DataFrame:
    """Sum each member's seconds ``used`` to date, and ``recent`` seconds for ongoing work."""
    is_recent = is_in_period(Period.ending(as_of, PACE_WEEKS * 7))
    is_ongoing = is_flag_set("active") & _ends_after(as_of) & (F.col("recent") > 0)
    return (
        tables.entries.filter(F.col("task_date") <= as_of)
        .groupBy(*MEMBER_KEY)
        .agg(
            F.sum("task_seconds").alias("used"),
            sum_if(is_recent, "task_seconds").alias("recent"),
        )
        .join(projects.select("project_id", "end_date"), "project_id")
        .join(tables.users, "user_id", "left")
        .select(
            *MEMBER_KEY, "used", F.when(is_ongoing, F.col("recent")).alias("recent")
        )
    )


def _weekly_pace() -> Column:
    return zero_if_null("recent") / (PACE_WEEKS * SECONDS_PER_HOUR)


def _compute_available_hours(
    users: DataFrame, work_to_date: DataFrame, week_hours: int
) -> DataFrame:
    return (
        filter_active_users(users)
        .join(
            work_to_date.groupBy("user_id").agg(F.sum("recent").alias("recent")),
            "user_id",
            "left",
        )
        .select("user_id", F.floor(week_hours - _weekly_pace()).alias("hours"))
        .filter("hours > 0")
    )


def _compute_shortfalls(
    projects: DataFrame, work_to_date: DataFrame, as_of: date
) -> DataFrame:
    """Compute each project's shortfall (``hours``) and the planned hours beyond it (``spare``)."""
    totals = work_to_date.groupBy("project_id").agg(
        F.sum("used").alias("used"), F.sum("recent").alias("recent")
    )
    hours_left = F.col("total_hours") - zero_if_null("used") / SECONDS_PER_HOUR
    weeks_to_end = F.ceil(F.datediff("end_date", F.lit(as_of)) / 7)
    weeks_left = F.greatest(F.coalesce(weeks_to_end, F.lit(OPEN_ENDED_WEEKS)), F.lit(1))
    max_extra_hours = F.floor(hours_left - _weekly_pace())
    shortfall = F.greatest(
        F.least(F.ceil(hours_left / weeks_left - _weekly_pace()), max_extra_hours),
        F.lit(0),
    )
    return (
        projects.filter(
            (F.col("total_hours") > 0) & (is_flag_set("billable") | is_non_billable())
        )
        .join(totals, "project_id", "left")
        .select(
            "project_id",
            is_flag_set("billable").alias("billable"),
            "end_date",
            shortfall.alias("hours"),
            (max_extra_hours - shortfall).alias("spare"),
            F.lit(False).alias("is_ahead"),
        )
        .filter("hours + spare > 0")
    )


def _allocate_to_current_projects(
    members: DataFrame, capacity: DataFrame, shortfalls: DataFrame
) -> DataFrame:
    """Allocate each employee's capacity to their most urgent project, up to its shortfall."""
    demand = shortfalls.withColumnRenamed("hours", "short")
    candidates = members.join(capacity, "user_id").join(demand, "project_id")
    top_candidates = top_n_per_group(
        candidates, 1, "choice", by=["user_id"], order=_urgency_order()
    )
    capacity_order = [F.desc("hours"), "user_id"]
    running_totals = with_running_aggregate(
        top_candidates, "hours", "offered", by=["project_id"], order=capacity_order
    )
    remaining_shortfall = F.col("short") - (F.col("offered") - F.col("hours"))
    return running_totals.select(
        *MEMBER_KEY, F.least("hours", remaining_shortfall).alias("hours")
    ).filter("hours > 0")


def _subtract_allocated_hours(
    hours_df: DataFrame, allocations: DataFrame, key: str
) -> DataFrame:
    allocated = allocations.groupBy(key).agg(F.sum("hours").alias("taken"))
    remaining = hours_df.join(allocated, key, "left").withColumn(
        "hours", F.col("hours") - zero_if_null("taken")
    )
    return remaining.drop("taken").filter("hours > 0")


def _allocate_by_urgency(
    capacity: DataFrame, demand: DataFrame, week_hours: int
) -> DataFrame:
    """Match capacity to demand in order of urgency, using a range join instead of a loop.

    Cumulative sums turn both sides into intervals, and the overlap of a user's and a project's
    intervals is their allocation. Intervals are binned by ``week_hours`` to allow an equi-join.
    """
    (total_capacity,) = capacity.agg(zero_if_null(F.sum("hours"))).first()

    def bin_intervals(hours_df: DataFrame, key: str, order: list[Column]) -> DataFrame:
        intervals = (
            with_running_aggregate(hours_df, "hours", "to", order=order)
            .withColumns(
                {
                    "from": F.col("to") - F.col("hours"),
                    "to": F.least("to", F.lit(total_capacity)),
                }
            )
            .withColumn("first_cell", F.floor(F.col("from") / week_hours))
            .withColumn("cells", F.ceil(F.col("to") / week_hours) - F.col("first_cell"))
        )
        return replicate_rows(intervals, "cells").select(
            key,
            (F.col("first_cell") + F.col("copy_no")).alias("cell"),
            *(F.col(bound).alias(f"{key}_{bound}") for bound in ("from", "to")),
        )

    overlap = F.least("user_id_to", "project_id_to") - F.greatest(
        "user_id_from", "project_id_from"
    )
    return (
        bin_intervals(capacity, "user_id", [F.desc("hours"), F.asc("user_id")])
        .join(bin_intervals(demand, "project_id", _urgency_order()), "cell")
        .select(*MEMBER_KEY, "project_id_from", overlap.alias("hours"))
        .filter("hours > 0")
        .distinct()
        .drop("project_id_from")
    )

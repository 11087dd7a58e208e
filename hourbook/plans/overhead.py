"""Overhead allocation: effective hourly rates per project after allocating non-billable time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.dates import month_start
from hourbook.functions.measures import (
    SECONDS_PER_HOUR,
    billing_amount,
    hours,
    zero_if_null,
    safe_ratio,
    sum_if,
    multiply_seconds,
)
from hourbook.operators.aggregates import deduplicate_assignments, sum_task_seconds
from hourbook.operators.filters import (
    filter_dated_entries,
    is_non_billable,
    is_flag_set,
)
from hourbook.operators.joins import filter_by_users
from hourbook.operators.skew import lookup_join
from hourbook.schemas import MEMBER_KEY
from hourbook.sources.tables import Source, open_tables
from hourbook.workspace import materialize


def allocate_overhead_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each employee's non-billable time to the billable projects they worked on that month.

    Overhead is prorated by billable time. If the employee has none, it stays on its original project,
    so monthly totals are preserved. Only positive monthly totals per member are included.
    ``effective_rate`` is the amount at assignment rates divided by direct plus overhead hours.
    """
    tables = open_tables(spark, source)
    eligible_projects = tables.projects.filter(
        is_flag_set("billable") | is_non_billable()
    )
    monthly_totals = sum_task_seconds(
        filter_dated_entries(tables.entries), *MEMBER_KEY, month_start().alias("month")
    )
    activity = materialize(
        filter_by_users(monthly_totals.filter("task_seconds > 0"), tables.users)
        .join(
            eligible_projects.select(
                "project_id", is_flag_set("billable").alias("is_direct")
            ),
            "project_id",
        )
        .join(deduplicate_assignments(tables.mapping), MEMBER_KEY, "left")
    )

    is_direct = F.col("is_direct")
    seconds = F.col("task_seconds")
    direct_seconds = zero_if_null(sum_if(is_direct, seconds))
    overhead_ratios = activity.groupBy("user_id", "month").agg(
        safe_ratio(zero_if_null(sum_if(~is_direct, seconds)), direct_seconds).alias(
            "load"
        )
    )
    overhead_seconds = F.when(is_direct, seconds * F.col("load")).otherwise(seconds)
    billable_value = zero_if_null(
        sum_if(is_direct, multiply_seconds(seconds, "hourly_rate"))
    )
    return (
        lookup_join(activity, overhead_ratios, ["user_id", "month"])
        .filter(is_direct | F.isnull("load"))
        .groupBy("project_id", "month")
        .agg(
            hours(direct_seconds).alias("direct_hours"),
            (F.sum(overhead_seconds) / SECONDS_PER_HOUR).alias("overhead_hours"),
            billing_amount(billable_value).alias("amount"),
            safe_ratio(billable_value, direct_seconds + F.sum(overhead_seconds)).alias(
                "effective_rate"
            ),
        )
    )

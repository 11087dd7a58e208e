"""Utilization over time: monthly totals, rolling windows and variance from allocated time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourbook.functions.dates import month_start
from hourbook.functions.measures import hours, zero_if_null, safe_ratio, sum_if
from hourbook.operators.aggregates import (
    aggregate_member_activity,
    utilization_hour_columns,
    aggregate_utilization,
)
from hourbook.operators.filters import (
    filter_active_users,
    filter_dated_entries,
    filter_by_period,
    is_flag_set,
)
from hourbook.operators.joins import filter_by_users
from hourbook.operators.ordering import with_running_aggregate
from hourbook.operators.skew import lookup_join
from hourbook.parameters import (
    DEFAULT_END,
    DEFAULT_START,
    DEFAULT_YEAR,
    DateLike,
    Period,
    require_positive,
)
from hourbook.sources.tables import Source, open_tables
from hourbook.workspace import materialize


def utilization_monthly(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each active employee's monthly billable share, its rank and the prior month's share.

    The share is billable / (billable + non-billable) time, and is null in months with no activity.
    Ranks are company-wide and ties get the same rank. They are derived from a running count over
    the distinct shares, because a rank window would sort all employees of a month in one task.
    """
    period = Period.year(year)
    tables = open_tables(spark, source)
    activity = aggregate_member_activity(
        filter_by_period(tables.entries, period), month_start().alias("month")
    )
    billable = zero_if_null("billable_seconds")
    share = safe_ratio(billable, billable + zero_if_null("non_billable_seconds"))
    monthly_totals = materialize(
        filter_by_users(
            aggregate_utilization(activity, tables.projects, "month"),
            filter_active_users(tables.users),
        )
        .withColumn("billable_share", share)
        .select("user_id", "month", *utilization_hour_columns(), "billable_share")
    )

    share_counts = (
        monthly_totals.dropna(subset="billable_share")
        .groupBy("month", "billable_share")
        .count()
    )
    running_counts = with_running_aggregate(
        share_counts, "count", "as_high", by=["month"], order=[F.desc("billable_share")]
    )
    ranked_totals = lookup_join(
        monthly_totals, running_counts, ["month", "billable_share"], "left"
    )

    months = F.sequence(
        F.lit(period.start), F.lit(period.end), F.expr("INTERVAL 1 MONTH")
    )
    month_spine = filter_active_users(tables.users).select(
        "user_id", F.explode(months).alias("month")
    )
    user_window = Window.partitionBy("user_id").orderBy("month")
    return month_spine.join(ranked_totals, ["user_id", "month"], "left").select(
        *monthly_totals.columns,
        F.lag("billable_share").over(user_window).alias("previous_share"),
        (F.col("as_high") - F.col("count") + 1).alias("share_rank"),
    )


def utilization_rolling(
    spark: SparkSession,
    source: Source,
    *,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
    window_days: int = 28,
) -> DataFrame:
    """Return trailing-window billable and non-billable hours per active employee and day.

    The earliest windows include days before the period. ``days_worked`` counts days with any entry.

    Each day's totals produce a positive delta on that day and a negative delta ``window_days``
    later, so the series is a running sum of deltas. Dates between deltas are forward-filled after
    the last shuffle.
    """
    require_positive(window_days=window_days)
    period = Period.parse(start, end)
    scan_period = Period(Period.ending(period.start, window_days).start, period.end)
    tables = open_tables(spark, source)
    activity = aggregate_member_activity(
        filter_by_period(tables.entries, scan_period), "task_date"
    )
    daily_totals = aggregate_utilization(activity, tables.projects, "task_date")

    # Track a non-null count with each sum to distinguish an empty window from a sum of zero.
    duration_columns = ("billable_seconds", "non_billable_seconds")
    measures = {"days_worked": F.lit(1)} | {
        name: zero_if_null(name) for name in duration_columns
    }
    measures |= {
        f"{name}_count": F.isnotnull(name).cast("int") for name in duration_columns
    }
    effective_date = F.date_add(
        "task_date", F.when(F.col("sign") < 0, window_days).otherwise(0)
    )
    deltas = daily_totals.withColumn("sign", F.explode(F.lit([1, -1]))).select(
        "user_id",
        F.greatest(effective_date, F.lit(period.start)).alias("since"),
        *((value * F.col("sign")).alias(name) for name, value in measures.items()),
    )

    users = filter_active_users(tables.users)
    seed_rows = users.select("user_id", F.lit(period.start).alias("since"))
    user_window = Window.partitionBy("user_id").orderBy("since")
    valid_until = F.least(
        F.date_sub(F.lead("since").over(user_window), 1), F.lit(period.end)
    )
    return (
        filter_by_users(deltas.unionByName(seed_rows, allowMissingColumns=True), users)
        .withColumns(
            {"until": valid_until}
            | {name: F.sum(name).over(user_window) for name in measures}
        )
        .filter(F.col("since") <= F.col("until"))
        .withColumns(
            {
                name: F.when(F.col(f"{name}_count") > 0, F.col(name))
                for name in duration_columns
            }
        )
        .select(
            "user_id",
            F.explode(F.sequence("since", "until")).alias("as_of"),
            *utilization_hour_columns(),
            zero_if_null("days_worked").cast("int").alias("days_worked"),
        )
    )


def allocation_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Compare worked and allocated time per active employee and month.

    Only entries with status 1 are used. Entries missing either duration are skipped in the
    comparison, so that a missing allocation is not mistaken for overwork.
    """
    tables = open_tables(spark, source)
    is_comparable = F.isnotnull("task_seconds") & F.isnotnull("allocated_seconds")
    monthly_totals = (
        filter_dated_entries(tables.entries)
        .filter(is_flag_set("status"))
        .groupBy("user_id", month_start().alias("month"))
        .agg(
            F.count_if(is_comparable).alias("compared"),
            F.count_if(~is_comparable).alias("skipped"),
            sum_if(is_comparable, "task_seconds").alias("worked"),
            sum_if(is_comparable, "allocated_seconds").alias("allocated"),
        )
    )
    return filter_by_users(monthly_totals, filter_active_users(tables.users)).select(
        "user_id",
        "month",
        "compared",
        "skipped",
        hours("worked").alias("worked_hours"),
        hours("allocated").alias("allocated_hours"),
        hours(F.col("worked") - F.col("allocated")).alias("variance_hours"),
        safe_ratio("worked", "allocated").alias("load_ratio"),
    )

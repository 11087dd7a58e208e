"""Data quality checks for source rows that reports would drop, null out, duplicate or miscount."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.dates import month_label, month_start
from hourbook.functions.durations import has_malformed_duration
from hourbook.functions.measures import hours, zero_if_null, sum_if, multiply_seconds
from hourbook.functions.text import full_name
from hourbook.operators.aggregates import aggregate_member_activity
from hourbook.operators.filters import (
    filter_dated_entries,
    is_non_billable,
    is_flag_set,
    filter_manager_rows,
)
from hourbook.operators.joins import filter_by_users
from hourbook.schemas import MEMBER_KEY
from hourbook.sources.tables import Source, Tables, open_tables, with_duration_seconds


def normalize_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Parse both duration columns into seconds and flag entries with malformed values."""
    entries = with_duration_seconds(open_tables(spark, source).timesheet)
    return entries.withColumn("malformed", has_malformed_duration())


def source_quality_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per rule, the source rows that reports would drop, null out or duplicate.

    Rules with no failures still get a row, and a source row may fail multiple rules.
    """
    tables = open_tables(spark, source)
    audits = (_audit_entries, _audit_mapping, _audit_projects, _audit_users)
    return reduce(DataFrame.unionByName, (audit(tables) for audit in audits))


def _audit_entries(tables: Tables) -> DataFrame:
    row_rules = {
        "entry_no_date": F.isnull("task_date"),
        "entry_no_duration": F.isnull("task_hours"),
        "entry_bad_duration": has_malformed_duration(),
        "entry_negative": F.col("task_seconds") < 0,
    }
    member_counts = tables.entries.groupBy(*MEMBER_KEY).agg(
        F.count("*").alias("rows"),
        *(F.count_if(condition).alias(rule) for rule, condition in row_rules.items()),
    )
    return _count_rule_failures(
        _with_dimensions(member_counts, tables),
        entry_unknown_project=_count_rows_where(F.isnull("project_known")),
        entry_unknown_user=_count_rows_where(F.isnull("user_known")),
        **{rule: F.sum(rule) for rule in row_rules},
    )


def _audit_mapping(tables: Tables) -> DataFrame:
    member_counts = tables.mapping.groupBy(*MEMBER_KEY).agg(
        F.count("*").alias("rows"), F.count_if(F.isnull("hourly_rate")).alias("unrated")
    )
    is_duplicate = (
        F.isnotnull("project_id") & F.isnotnull("user_id") & (F.col("rows") > 1)
    )
    return _count_rule_failures(
        _with_dimensions(member_counts, tables),
        mapping_unknown_project=_count_rows_where(F.isnull("project_known")),
        mapping_unknown_user=_count_rows_where(F.isnull("user_known")),
        mapping_repeated_pair=_count_rows_where(is_duplicate),
        mapping_no_rate=F.sum("unrated"),
    )


def _audit_projects(tables: Tables) -> DataFrame:
    managers = filter_by_users(
        filter_manager_rows(tables.mapping).select(*MEMBER_KEY).distinct(), tables.users
    )
    manager_counts = managers.groupBy("project_id").agg(F.count("*").alias("managers"))
    return _count_rule_failures(
        tables.projects.join(manager_counts, "project_id", "left").withColumn(
            "rows", F.lit(1)
        ),
        project_no_manager=_count_rows_where(F.isnull("managers")),
        project_bad_flag=_count_rows_where(
            _is_invalid_flag("billable") | _is_invalid_flag("utilization")
        ),
        project_dates_reversed=_count_rows_where(
            F.col("end_date") < F.col("start_date")
        ),
    )


def _audit_users(tables: Tables) -> DataFrame:
    return _count_rule_failures(
        tables.users.withColumn("rows", F.lit(1)),
        user_no_name=_count_rows_where(full_name().isNull()),
        user_bad_flag=_count_rows_where(_is_invalid_flag("active")),
    )


def _count_rule_failures(counts_df: DataFrame, **failure_counts: Column) -> DataFrame:
    """Evaluate all of a table's rules in one aggregation and unpivot to one row per rule."""
    totals = counts_df.agg(
        zero_if_null(F.sum("rows")).alias("checked"),
        *(
            zero_if_null(count_expr).alias(rule)
            for rule, count_expr in failure_counts.items()
        ),
    )
    return totals.unpivot("checked", list(failure_counts), "rule", "failed").select(
        "rule", "checked", "failed"
    )


def _count_rows_where(condition: Column) -> Column:
    return sum_if(condition, "rows")


def _is_invalid_flag(flag_col: str) -> Column:
    return F.isnull(flag_col) | ~F.col(flag_col).isin(0, 1)


def _with_dimensions(df: DataFrame, tables: Tables) -> DataFrame:
    """Left join the project and user dimensions, adding flags that are null for unmatched ids."""
    projects = tables.projects.withColumn("project_known", F.lit(True))
    users = tables.users.withColumn("user_known", F.lit(True))
    return df.join(projects, "project_id", "left").join(users, "user_id", "left")


def duplicate_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Find likely duplicate entries and the excess hours they add.

    Entries are matched on project, employee, date and duration in seconds, so ``8:00:00`` equals
    ``08:00:00``. Entries with a null in any of these columns are excluded.
    """
    entries = open_tables(spark, source).entries.dropna(
        subset=[*MEMBER_KEY, "task_date"]
    )
    return (
        entries.groupBy(*MEMBER_KEY, "task_date", "task_seconds")
        .agg(F.count("task_seconds").alias("copies"))
        .filter(F.col("copies") > 1)
        .withColumn(
            "excess_hours", hours(multiply_seconds("task_seconds", F.col("copies") - 1))
        )
    )


def work_outside_project_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Find time logged before a project's start date or after its end date.

    Project dates are inclusive, and a null date is treated as unbounded. If the dates are reversed,
    an entry that is both before the start and after the end is classified as ``before``.

    Grouping sets compute two grains in one scan: daily totals for the hours, and each member's first
    and last date for the employee count. Only these aggregates are joined to the project dates.
    """
    tables = open_tables(spark, source)
    grouping_sets = [["project_id", "task_date"], MEMBER_KEY]
    totals = (
        filter_dated_entries(tables.entries)
        .groupingSets(grouping_sets, *MEMBER_KEY, "task_date")
        .agg(
            F.count("*").alias("entries"),
            F.sum("task_seconds").alias("seconds"),
            F.min("task_date").alias("first_date"),
            F.max("task_date").alias("last_date"),
        )
    )
    days_before_start = F.datediff("start_date", "first_date")
    has_started = F.isnull("start_date") | (F.col("last_date") >= F.col("start_date"))
    days_after_end = F.when(has_started, F.datediff("last_date", "end_date"))
    is_daily_total = F.isnotnull("task_date")
    return (
        totals.join(tables.projects, "project_id")
        .withColumn("side", F.explode(F.lit(["before", "after"])))
        .withColumn(
            "days_outside",
            F.when(F.col("side") == "before", days_before_start).otherwise(
                days_after_end
            ),
        )
        .filter(F.col("days_outside") > 0)
        .groupBy("project_id", "side")
        .agg(
            sum_if(is_daily_total, "entries").alias("entries"),
            F.count("user_id").alias("employees"),
            F.max("days_outside").alias("max_days_outside"),
            hours(sum_if(is_daily_total, "seconds")).alias("hours"),
        )
    )


def hours_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile monthly logged hours by utilization category or exclusion reason.

    Each entry is assigned to the first matching bucket, so the buckets sum to the timesheet total.
    """
    tables = open_tables(spark, source)
    activity = aggregate_member_activity(
        tables.entries, month_start().alias("first_day")
    )
    bucket = (
        F.when(F.isnull("user_known"), "unknown_user")
        .when(~F.col("active").eqNullSafe(1), "inactive_user")
        .when(F.isnull("project_known"), "unknown_project")
        .when(is_flag_set("billable"), "billable")
        .when(is_non_billable(), "non_billable")
        .otherwise("uncounted_project")
    )
    return (
        _with_dimensions(activity, tables)
        .groupBy(month_label("first_day").alias("month"), bucket.alias("bucket"))
        .agg(
            F.sum("entries").alias("entries"),
            hours(F.sum("task_seconds")).alias("hours"),
        )
    )

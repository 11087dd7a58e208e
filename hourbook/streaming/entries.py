"""Streaming aggregations over incoming time entries.

Each micro-batch upserts the new totals of the keys that it affects. Replays after a restart are
idempotent: the batch either produces the same values, or is recognized by its ID and skipped.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.chance import SHUFFLE_HASH
from hourbook.functions.dates import month_start, week_start
from hourbook.functions.measures import hours, planned_seconds, safe_ratio, sum_if
from hourbook.operators.aggregates import (
    merge_utilization_totals,
    aggregate_member_activity,
    utilization_hour_columns,
    aggregate_utilization,
)
from hourbook.operators.filters import filter_active_users, filter_dated_entries
from hourbook.operators.joins import filter_by_users
from hourbook.parameters import require_positive
from hourbook.schemas import TIMESHEET, empty_dataframe
from hourbook.sinks.table import KeyedTable
from hourbook.sources.tables import Source, Tables, open_tables, with_duration_seconds
from hourbook.streaming.feed import BACKFILL, Feed
from hourbook.workspace import materialize, output_root, scratch_scope


def stream_project_hours(
    spark: SparkSession,
    source: Source,
    *,
    feed: Feed = BACKFILL,
    output: str | None = None,
) -> DataFrame:
    """Maintain each project's total hours, last entry date and share of planned hours used."""
    tables = open_tables(spark, source)

    def aggregate_totals(entries_df: DataFrame) -> DataFrame:
        return (
            entries_df.groupBy("project_id")
            .agg(
                F.count("*").alias("entries"),
                F.sum("task_seconds").alias("seconds"),
                F.max("task_date").alias("last_date"),
            )
            .join(tables.projects, "project_id")
            .select(
                "project_id",
                "entries",
                hours("seconds").alias("hours"),
                "last_date",
                safe_ratio("seconds", planned_seconds()).alias("plan_share"),
            )
        )

    folder = f"{output_root(spark, output)}/live_project_hours"
    # Spark does not rebalance the output of a streaming aggregation. Aligning the buckets with the
    # state store partitions makes each task write one file per batch instead of one per bucket.
    table = KeyedTable(
        spark, f"{folder}/table", ["project_id"], bucket_hash=SHUFFLE_HASH
    )
    return _upsert_streaming_totals(
        spark, tables, feed, folder, table, aggregate_totals
    )


def stream_employee_utilization(
    spark: SparkSession,
    source: Source,
    *,
    feed: Feed = BACKFILL,
    output: str | None = None,
) -> DataFrame:
    """Maintain monthly utilization for each active employee, including late-arriving entries.

    Each batch is pre-aggregated by project, employee and month before it is joined to projects, so
    hot keys and heavily duplicated rows cannot skew the join. The stored table is the only state.
    """
    tables = open_tables(spark, source)
    key_columns = ["user_id", "month"]
    folder = f"{output_root(spark, output)}/live_employee_utilization"
    table = KeyedTable(spark, f"{folder}/table", key_columns, part=F.col("month"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.notes.get("batch") == batch_id:
            return
        activity_df = aggregate_member_activity(
            filter_dated_entries(with_duration_seconds(batch_df)),
            month_start().alias("month"),
        )
        monthly_df = aggregate_utilization(activity_df, tables.projects, "month")
        monthly_df = filter_by_users(monthly_df, filter_active_users(tables.users))
        with scratch_scope(spark):
            if table.exists:
                monthly_df = materialize(monthly_df)
                existing_df = table.read(matching=monthly_df).select(
                    *monthly_df.columns
                )
                monthly_df = merge_utilization_totals(
                    monthly_df.unionByName(existing_df), *key_columns
                )
            table.upsert(
                monthly_df.select("*", *utilization_hour_columns()), batch=batch_id
            )

    feed.run(feed.open(spark, tables, "timesheet", folder), folder, process_batch)
    if not table.exists:
        process_batch(empty_dataframe(spark, TIMESHEET), -1)
    return table.read().select(
        *key_columns,
        "billable_hours",
        "non_billable_hours",
        "first_date",
        "last_date",
        "allocated_seconds",
    )


def stream_overbooked_days(
    spark: SparkSession,
    source: Source,
    *,
    limit_seconds: int = 86400,
    feed: Feed = BACKFILL,
    output: str | None = None,
) -> DataFrame:
    """Maintain a table of the days on which a user has booked more than ``limit_seconds``.

    A day is deleted when negative entries bring it back within the limit. It can only have been
    stored if its positive entries alone exceed the limit, so other days are filtered out before the
    upsert. State is keyed by user and week rather than by day, which needs a fifth as many keys.
    """
    require_positive(limit_seconds=limit_seconds)

    def aggregate_weekday(weekday: int) -> Column:
        seconds = F.when(F.weekday("task_date") == weekday, F.col("task_seconds"))
        return F.struct(
            F.date_add("week", weekday).alias("task_date"),
            F.count(seconds).alias("entries"),
            F.sum(seconds).alias("seconds"),
            sum_if(seconds > 0, seconds).alias("positive_seconds"),
        )

    def aggregate_totals(entries_df: DataFrame) -> DataFrame:
        return (
            entries_df.dropna(subset=["user_id", "task_date"])
            .withColumn("week", week_start())
            .groupBy("user_id", "week")
            .agg(F.array(*map(aggregate_weekday, range(7))).alias("days"))
            .select("user_id", F.inline("days"))
            .filter(F.col("positive_seconds") > limit_seconds)
            .select(
                "user_id",
                "task_date",
                "entries",
                hours("seconds").alias("hours"),
                "seconds",
            )
        )

    tables = open_tables(spark, source)
    folder = f"{output_root(spark, output)}/live_overbooked_days"
    within_limit = F.col("seconds") <= limit_seconds
    table = KeyedTable(
        spark, f"{folder}/table", ["user_id", "task_date"], part=month_start()
    )
    return _upsert_streaming_totals(
        spark, tables, feed, folder, table, aggregate_totals, within_limit
    ).drop("seconds")


def _upsert_streaming_totals(
    spark: SparkSession,
    tables: Tables,
    feed: Feed,
    folder: str,
    table: KeyedTable,
    aggregate_totals: Callable[[DataFrame], DataFrame],
    delete_if: Column | None = None,
) -> DataFrame:
    """Run ``aggregate_totals`` on the stream, upsert the updated rows and return the table."""
    entries_df = with_duration_seconds(feed.open(spark, tables, "timesheet", folder))
    feed.run(
        aggregate_totals(entries_df),
        folder,
        lambda updates_df, _: table.upsert(updates_df, delete_if),
    )
    if not table.exists:
        table.upsert(
            aggregate_totals(with_duration_seconds(empty_dataframe(spark, TIMESHEET)))
        )
    return table.read()

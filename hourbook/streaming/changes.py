"""Live tables built from the timesheet change feed.

Each micro-batch is first written to a change log, which deduplicates redeliveries however late they
arrive. The table then applies the log's pending changes and saves its progress in the same commit.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.measures import billing_amount, hours, multiply_seconds
from hourbook.loading.change_log import ChangeLog, PendingChanges
from hourbook.operators.aggregates import deduplicate_assignments
from hourbook.operators.changes import OPERATIONS, explode_changes
from hourbook.operators.filters import filter_billable_projects
from hourbook.operators.joins import filter_by_users, filter_by_projects
from hourbook.parameters import require_positive
from hourbook.schemas import MEMBER_KEY, TIMESHEET_CHANGES, empty_dataframe
from hourbook.sinks.table import KeyedTable
from hourbook.sources.tables import Source, Tables, open_tables
from hourbook.streaming.feed import BACKFILL, Feed
from hourbook.workspace import materialize, output_root, scratch_scope

# Computes the rows to upsert from the current table, the change log and its pending changes.
RevisionFunction = Callable[[KeyedTable, ChangeLog, PendingChanges], DataFrame]


def apply_change_feed(
    spark: SparkSession,
    tables: Tables,
    feed: Feed,
    folder: str,
    key_columns: Sequence[str],
    compute_upserts: RevisionFunction,
    initial_df: DataFrame | None = None,
    part: Column | None = None,
) -> DataFrame:
    """Apply the change feed to the table in ``folder`` and return the table once caught up."""
    table = KeyedTable(spark, f"{folder}/table", key_columns, part)
    change_log = ChangeLog(spark, f"{folder}/changes")
    if initial_df is not None and not table.exists:
        table.upsert(initial_df)

    def process_batch(batch_df: DataFrame, _batch_id: int = 0) -> None:
        change_log.record(batch_df)
        pending = change_log.pending_for(table)
        if pending.days or not table.exists:
            with scratch_scope(spark):
                table.upsert(
                    compute_upserts(table, change_log, pending), **pending.progress
                )

    feed.run(
        feed.open(spark, tables, "timesheet_changes", folder), folder, process_batch
    )
    if not table.exists:
        process_batch(empty_dataframe(spark, TIMESHEET_CHANGES))
    return table.read()


def stream_billing_adjustments(
    spark: SparkSession,
    source: Source,
    *,
    feed: Feed = BACKFILL,
    output: str | None = None,
) -> DataFrame:
    """Maintain the feed's net change in hours and amount per billable project and known employee.

    Updates and deletes retract the old values. A member keeps its row even if changes net to zero.
    """
    tables = open_tables(spark, source)

    def compute_upserts(
        table: KeyedTable, change_log: ChangeLog, pending: PendingChanges
    ) -> DataFrame:
        increments_df = (
            explode_changes(pending.changes)
            .groupBy(*MEMBER_KEY)
            .agg(
                F.count_distinct("change_id").alias("changes"),
                F.sum("net_seconds").alias("seconds"),
            )
        )
        members_df = _add_existing_totals(table, increments_df).join(
            deduplicate_assignments(tables.mapping), MEMBER_KEY, "left"
        )
        billable_df = filter_by_projects(
            members_df, filter_billable_projects(tables.projects)
        )
        return filter_by_users(billable_df, tables.users).select(
            *MEMBER_KEY,
            "changes",
            hours("seconds").alias("net_hours"),
            billing_amount(multiply_seconds("seconds", "hourly_rate")).alias(
                "net_amount"
            ),
            "seconds",
        )

    folder = f"{output_root(spark, output)}/live_billing_adjustments"
    return apply_change_feed(
        spark, tables, feed, folder, MEMBER_KEY, compute_upserts
    ).drop("seconds")


def stream_change_activity(
    spark: SparkSession,
    source: Source,
    *,
    window_hours: int = 24,
    slide_hours: int = 6,
    feed: Feed = BACKFILL,
    output: str | None = None,
) -> DataFrame:
    """Count inserts, updates and deletes per project and sliding window to detect heavy editing.

    A change is attributed to its new project, or to its old project if it is a delete.
    """
    require_positive(window_hours=window_hours, slide_hours=slide_hours)
    project_id = F.when(F.col("op") == "delete", F.col("old_project_id")).otherwise(
        F.col("new_project_id")
    )
    window = F.window("changed_at", f"{window_hours} hours", f"{slide_hours} hours")
    key_columns = ["project_id", "window_start"]

    def compute_upserts(
        table: KeyedTable, change_log: ChangeLog, pending: PendingChanges
    ) -> DataFrame:
        increments_df = (
            pending.changes.select(
                project_id.alias("project_id"), window.alias("window"), "op"
            )
            .dropna(subset="project_id")
            .groupBy("project_id", F.col("window.start").alias("window_start"))
            .agg(*(F.count_if(F.col("op") == op).alias(f"{op}s") for op in OPERATIONS))
        )
        return _add_existing_totals(table, increments_df)

    folder = f"{output_root(spark, output)}/live_change_activity"
    window_date = F.col("window_start").cast("date")
    return apply_change_feed(
        spark,
        open_tables(spark, source),
        feed,
        folder,
        key_columns,
        compute_upserts,
        part=window_date,
    )


def _add_existing_totals(table: KeyedTable, increments_df: DataFrame) -> DataFrame:
    """Add the table's existing totals to the increments with matching keys."""
    if not table.exists:
        return increments_df
    increments_df = materialize(increments_df)
    sum_exprs = (
        F.sum(name).alias(name)
        for name in increments_df.columns
        if name not in table.key
    )
    existing_df = table.read(matching=increments_df).select(*increments_df.columns)
    return increments_df.unionByName(existing_df).groupBy(*table.key).agg(*sum_exprs)

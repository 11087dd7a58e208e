"""Incremental updates to stored tables from change feeds, avoiding full rebuilds.

Each job initializes its table from the source if it does not exist under ``output``. Later feeds
may be new, overlap earlier ones or replay them; every change is applied exactly once.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.dates import month_label
from hourbook.functions.measures import hours, zero_if_null, sum_if
from hourbook.loading.change_log import ChangeLog, PendingChanges
from hourbook.operators.aggregates import deduplicate_assignments
from hourbook.operators.bloom import bloom_might_contain
from hourbook.operators.changes import explode_changes, sum_net_copies
from hourbook.operators.skew import replicate_rows
from hourbook.parameters import DateLike, parse_date
from hourbook.schemas import ENTRY_COLUMNS, MEMBER_KEY
from hourbook.session import run_concurrently, using_defaults
from hourbook.sinks.table import KeyedTable, StoredTable
from hourbook.sources.tables import Source, open_tables, with_duration_seconds
from hourbook.workspace import materialize, output_root

# Spark sorts a task's rows by output partition to keep a single file open. Tasks here have millions
# of rows but few months, so use one writer per month. Above this limit Spark falls back to sorting.
_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# Nearly all changes and entries are distinct, so a counting task holds its whole input in memory,
# at ten times the Parquet size. Month rewrites use full-size splits, which compacts small files.
_COUNT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}


def merge_timesheet_changes(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Apply a feed of inserts, updates and deletes to a stored copy of the timesheet.

    Entries have no key, so a change adds or removes one copy of a row matching on all six columns.
    """
    tables = open_tables(spark, source)
    base_path = f"{output_root(spark, output)}/merged_timesheet"
    table = StoredTable(spark, f"{base_path}/table", partition_by="task_month")
    change_log = ChangeLog(spark, f"{base_path}/changes")

    def initialize_table() -> None:
        if not table.exists:
            table.replace(_with_task_month(_with_unit_copies(tables.timesheet)))

    with using_defaults(spark, _WRITE_SETTINGS):
        with using_defaults(spark, _COUNT_SETTINGS):
            run_concurrently(
                spark, initialize_table, lambda: change_log.record(tables.changes)
            )
        if (pending := change_log.pending_for(table)).days:
            _merge_entries(table, pending)
    return table.read().filter(F.col("copies") > 0).select(*ENTRY_COLUMNS)


def _merge_entries(table: StoredTable, pending: PendingChanges) -> None:
    """Rewrite the affected month partitions that have deletes to apply, and append to the rest.

    An unmatched delete is stored as a tombstone (``copies`` = -1) and hidden from readers. It
    cancels the row if it arrives in a later feed, so feed order does not matter. Only rows that
    might match a delete are shuffled. They are aggregated into counts rather than joined, so
    heavily duplicated rows are reduced before the shuffle.
    """
    net_changes = _materialize_counts(
        _with_task_month(
            sum_net_copies(explode_changes(pending.changes)).filter("copies != 0")
        )
    )
    existing_rows = table.read(table.partitions_of(net_changes))
    months_to_rewrite = table.partitions_of(
        net_changes.unionByName(existing_rows).filter("copies < 0")
    )
    deletes = net_changes.filter("copies < 0").select(*ENTRY_COLUMNS)
    needs_merge = (F.col("copies") < 0) | bloom_might_contain(deletes)

    net_counts = sum_net_copies(
        table.read(months_to_rewrite).filter(needs_merge), net_changes
    )
    net_counts = _materialize_counts(net_counts.withColumn("rows", F.abs("copies")))
    replicated = replicate_rows(net_counts.filter("rows > 1"), "rows").drop("copy_no")
    merged = net_counts.filter("rows = 1").unionByName(replicated)
    merged = merged.select(
        *ENTRY_COLUMNS, F.signum("copies").cast("int").alias("copies")
    )
    table.append(
        _with_task_month(merged),
        replacing=months_to_rewrite,
        keep_if=~needs_merge,
        **pending.progress,
    )
    table.compact_partitions()


def _materialize_counts(counts: DataFrame) -> DataFrame:
    with using_defaults(counts.sparkSession, _COUNT_SETTINGS):
        return materialize(counts)


def _with_task_month(df: DataFrame) -> DataFrame:
    return df.withColumn("task_month", month_label())


def refresh_member_hours(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Refresh the stored totals per project and employee, upserting only the affected members.

    Their totals are recomputed from the timesheet and the full change log, because applying deltas
    could not advance a first date or ignore the deletion of a row that never existed. The source
    timesheet must therefore remain the initial snapshot that the feed started from.
    """
    tables = open_tables(spark, source)
    base_path = f"{output_root(spark, output)}/member_hours"
    table = KeyedTable(spark, f"{base_path}/table", MEMBER_KEY)
    change_log = ChangeLog(spark, f"{base_path}/changes")
    snapshot = _with_unit_copies(tables.timesheet.dropna(subset=MEMBER_KEY))

    def initialize_table() -> None:
        if not table.exists:
            table.upsert(_aggregate_member_totals(snapshot))

    run_concurrently(spark, initialize_table, lambda: change_log.record(tables.changes))
    if (pending := change_log.pending_for(table)).days:
        affected_keys = materialize(
            explode_changes(pending.changes).select(*MEMBER_KEY).dropna().distinct()
        )
        history = snapshot.unionByName(
            explode_changes(change_log.read()).select(*snapshot.columns)
        )
        net_counts = sum_net_copies(history.filter(bloom_might_contain(affected_keys)))
        totals = _aggregate_member_totals(net_counts).join(affected_keys, MEMBER_KEY)
        table.upsert(totals, delete_if=F.col("entries") == 0, **pending.progress)
    return table.read()


def _with_unit_copies(timesheet: DataFrame) -> DataFrame:
    return timesheet.withColumn("copies", F.lit(1))


def _aggregate_member_totals(net_counts: DataFrame) -> DataFrame:
    is_present = F.col("copies") > 0
    return (
        with_duration_seconds(net_counts)
        .groupBy(*MEMBER_KEY)
        .agg(
            zero_if_null(sum_if(is_present, "copies")).alias("entries"),
            hours(sum_if(is_present, F.col("task_seconds") * F.col("copies"))).alias(
                "hours"
            ),
            F.min(F.when(is_present, F.col("task_date"))).alias("first_date"),
            F.max(F.when(is_present, F.col("task_date"))).alias("last_date"),
        )
    )


def merge_rate_changes(
    spark: SparkSession,
    source: Source,
    *,
    as_of: DateLike = date(2025, 1, 31),
    output: str | None = None,
) -> DataFrame:
    """Upsert the rates effective on ``as_of`` into a table with one row per assignment.

    The effective rate overwrites the stored one even if it is null. Members with a rate but no
    assignment are inserted. Each row records the change that set it, so a late-arriving older
    change does not overwrite it. ``action`` is relative to the table's initial state.
    """
    as_of_date = parse_date(as_of, "as_of")
    tables = open_tables(spark, source)
    table = KeyedTable(
        spark, f"{output_root(spark, output)}/assignment_rates", MEMBER_KEY
    )
    if not table.exists:
        tracking_columns = {
            # Use a struct to distinguish a null initial rate from a row that did not exist yet.
            "starting": F.struct("hourly_rate"),
            "set_by": F.lit(None).cast(
                "struct<effective_date: date, change_id: bigint>"
            ),
        }
        table.upsert(
            deduplicate_assignments(tables.mapping).withColumns(tracking_columns)
        )

    ordering_key = F.struct("effective_date", "change_id")
    effective_rates = (
        tables.rate_changes.dropna(subset=MEMBER_KEY)
        .filter(F.col("effective_date") <= as_of_date)
        .groupBy(*MEMBER_KEY)
        .agg(
            F.max_by("hourly_rate", ordering_key).alias("new_rate"),
            F.max(ordering_key).alias("winner"),
        )
    )
    is_up_to_date = (F.col("set_by") >= F.col("winner")) & (
        F.col("set_by.effective_date") <= as_of_date
    )
    table.upsert(
        effective_rates.join(table.read(), MEMBER_KEY, "left")
        .filter(F.isnull("set_by") | ~is_up_to_date)
        .select(
            *MEMBER_KEY,
            zero_if_null("manager").alias("manager"),
            F.col("new_rate").alias("hourly_rate"),
            "starting",
            F.col("winner").alias("set_by"),
        )
    )
    action = (
        F.when(F.isnull("starting"), "inserted")
        .when(
            F.col("hourly_rate").eqNullSafe(F.col("starting.hourly_rate")), "unchanged"
        )
        .otherwise("updated")
    )
    return table.read().withColumn("action", action).drop("starting", "set_by")

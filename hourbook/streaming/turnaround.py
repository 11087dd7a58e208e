"""Time for new entries to reach status 1, the only status whose allocated time is reported."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.loading.change_log import ChangeLog, PendingChanges
from hourbook.operators.changes import entry_struct
from hourbook.operators.ordering import with_running_aggregate
from hourbook.operators.skew import lookup_join
from hourbook.parameters import require_positive
from hourbook.sinks.table import KeyedTable
from hourbook.sources.tables import Source, open_tables
from hourbook.streaming.changes import apply_change_feed
from hourbook.streaming.feed import BACKFILL, Feed
from hourbook.workspace import output_root


def stream_status_turnaround(
    spark: SparkSession,
    source: Source,
    *,
    within_days: int = 7,
    feed: Feed = BACKFILL,
    output: str | None = None,
) -> DataFrame:
    """Match each entry inserted without status 1 to the update that sets that status.

    The match is the earliest update, from the insert time until ``within_days`` later, whose old
    values equal the insert's new values. Events may arrive out of order, and one update can match
    multiple identical inserts. Unmatched inserts have a null ``update_id`` and ``wait_seconds``.
    """
    require_positive(within_days=within_days)
    output_path = f"{output_root(spark, output)}/live_status_turnaround"
    update_fn = partial(_rematch_inserts, within_days)
    tables = open_tables(spark, source)
    partition_day = F.col("inserted_at").cast("date")
    return apply_change_feed(
        spark, tables, feed, output_path, ["change_id"], update_fn, part=partition_day
    )


def _rematch_inserts(
    within_days: int, table: KeyedTable, log: ChangeLog, pending: PendingChanges
) -> DataFrame:
    """Recompute matches for inserts that pending changes could affect.

    Joining inserts to updates would be many-to-many for duplicate entries. Instead, scan each
    entry's events in reverse time order and track the next update with a running minimum.
    """
    affected_entries = (
        _extract_status_events(pending.changes).select("entry").distinct()
    )
    candidate_events = _extract_status_events(
        log.read(_get_days_around_pending(log, pending, within_days, within_days))
    )
    timeline = with_running_aggregate(
        lookup_join(candidate_events, affected_entries, "entry"),
        "update",
        "next_update",
        by=["entry"],
        order=[F.desc("changed_at"), F.isnull("update"), "change_id"],
        combine=F.min,
    )
    wait_time = F.col("next_update.changed_at") - F.col("changed_at")
    is_within_window = wait_time <= F.make_dt_interval(F.lit(within_days))
    # Skip later inserts: they are unaffected, and their matches may fall outside the days read.
    is_affected = F.col("change_day").isin(
        _get_days_around_pending(log, pending, within_days, 0)
    )
    return timeline.filter(F.isnull("update") & is_affected).select(
        "change_id",
        "entry.user_id",
        F.col("changed_at").alias("inserted_at"),
        F.when(is_within_window, F.col("next_update.change_id")).alias("update_id"),
        F.when(is_within_window, wait_time.cast("long")).alias("wait_seconds"),
    )


def _extract_status_events(changes: DataFrame) -> DataFrame:
    """Return inserts without status 1 and updates that set status 1, keyed by entry."""
    sets_target_status = F.col("new_status").eqNullSafe(1)
    is_update = (F.col("op") == "update") & sets_target_status
    is_insert = (F.col("op") == "insert") & ~sets_target_status
    return changes.filter(is_insert | is_update).select(
        F.when(is_update, entry_struct("old"))
        .otherwise(entry_struct("new"))
        .alias("entry"),
        F.when(is_update, F.struct("changed_at", "change_id")).alias("update"),
        "change_id",
        "changed_at",
        "change_day",
    )


def _get_days_around_pending(
    log: ChangeLog, pending: PendingChanges, days_before: int, days_after: int
) -> list[date]:
    """Return logged days from ``days_before`` before to ``days_after`` after any pending day."""
    day_ordinals = {
        day.toordinal() + offset
        for day in pending.days
        for offset in range(-days_before, days_after + 1)
    }
    return sorted(day for day in log.days() if day.toordinal() in day_ordinals)

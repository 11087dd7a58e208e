"""Streaming alerts for projects that reach a percentage of their planned hours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.measures import zero_if_null
from hourbook.loading.change_log import ChangeLog, PendingChanges
from hourbook.operators.bloom import bloom_might_contain
from hourbook.operators.changes import explode_changes
from hourbook.operators.filters import filter_planned_projects
from hourbook.operators.joins import with_project_seconds
from hourbook.operators.ordering import with_running_aggregate
from hourbook.operators.skew import lookup_join
from hourbook.sinks.table import KeyedTable
from hourbook.sources.tables import Source, Tables, open_tables
from hourbook.streaming.changes import apply_change_feed
from hourbook.streaming.feed import BACKFILL, Feed
from hourbook.workspace import materialize, output_root

ALERT_PERCENTS = [50, 80, 100]
_KEY = ["project_id", "percent"]
_ALERT_TYPE = (
    "struct<changed_at: timestamp_ntz, change_id: bigint, used_seconds: bigint>"
)


def stream_plan_alerts(
    spark: SparkSession,
    source: Source,
    *,
    feed: Feed = BACKFILL,
    output: str | None = None,
) -> DataFrame:
    """Emit one alert per threshold when a project reaches 50%, 80% or 100% of its planned hours.

    Totals are initialized from stored entries, and thresholds already reached produce no alert.
    Each alert references the first change, in event-time order, that reaches the threshold.
    A late-arriving change can therefore update or retract an alert.
    """
    tables = open_tables(spark, source)
    output_path = f"{output_root(spark, output)}/live_plan_alerts"
    alert_state = apply_change_feed(
        spark,
        tables,
        feed,
        output_path,
        _KEY,
        _recompute_alerts,
        _build_initial_alert_state(tables),
    )
    return alert_state.filter(F.isnotnull("alert")).select(
        *_KEY, "alert.change_id", "alert.changed_at", "alert.used_seconds"
    )


def _build_initial_alert_state(tables: Tables) -> DataFrame:
    """Return one row per unreached threshold, with the project's total and a null alert."""
    return (
        with_project_seconds(filter_planned_projects(tables.projects), tables.entries)
        .withColumn("percent", F.explode(F.lit(ALERT_PERCENTS)))
        .select(
            *_KEY,
            F.expr("planned_seconds div 100 * percent").alias("limit_seconds"),
            zero_if_null("task_seconds").alias("total_seconds"),
            F.lit(None).cast(_ALERT_TYPE).alias("alert"),
        )
        .filter(F.col("total_seconds") < F.col("limit_seconds"))
    )


def _recompute_alerts(
    watches: KeyedTable, log: ChangeLog, pending: PendingChanges
) -> DataFrame:
    """Recompute alerts for affected projects by replaying the log from the earliest pending day.

    Earlier data cannot have changed, so older alerts are retained and older days are not read.
    """
    first_day = min(pending.days)
    affected_projects = materialize(
        explode_changes(pending.changes)
        .filter(F.isnotnull("project_id"))
        .groupBy("project_id")
        .agg(F.sum("net_seconds").alias("new"))
    )
    deltas = (
        explode_changes(log.read(day for day in log.days() if day >= first_day))
        .filter(bloom_might_contain(affected_projects.select("project_id")))
        .groupBy("project_id", "changed_at", "change_id")
        .agg(F.sum("net_seconds").alias("seconds"))
        .filter(F.col("seconds") != 0)
    )
    event_order = ["changed_at", "change_id"]
    deltas = with_running_aggregate(
        deltas, "seconds", "so_far", by=["project_id"], order=event_order
    )

    replayed_totals = deltas.groupBy("project_id").agg(
        F.sum("seconds").alias("replayed")
    )
    updated_state = (
        watches.read(
            matching=affected_projects.withColumn(
                "percent", F.explode(F.lit(ALERT_PERCENTS))
            )
        )
        .join(affected_projects, "project_id")
        .join(replayed_totals, "project_id")
        .withColumn("total_seconds", F.col("total_seconds") + F.col("new"))
    )
    used_seconds = F.col("total_seconds") - F.col("replayed") + F.col("so_far")
    first_crossings = (
        lookup_join(deltas, updated_state, "project_id")
        .filter(used_seconds >= F.col("limit_seconds"))
        .groupBy(*_KEY)
        .agg(
            F.min(
                F.struct("changed_at", "change_id", used_seconds.alias("used_seconds"))
            ).alias("first")
        )
    )
    alert_predates_replay = F.col("alert.changed_at").cast("date") < first_day
    return updated_state.join(first_crossings, _KEY, "left").select(
        *_KEY,
        "limit_seconds",
        "total_seconds",
        F.when(alert_predates_replay, F.col("alert"))
        .otherwise(F.col("first"))
        .alias("alert"),
    )

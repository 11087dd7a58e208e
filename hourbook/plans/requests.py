"""Batch computation of the utilization report for multiple requested periods."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourbook.functions.chance import hash_to_bucket
from hourbook.functions.dates import month_start, strict_date
from hourbook.operators.aggregates import (
    merge_utilization_totals,
    aggregate_member_activity,
    utilization_hour_columns,
    aggregate_utilization,
)
from hourbook.operators.filters import filter_active_users, filter_by_period
from hourbook.parameters import DATE_PATTERN, Period
from hourbook.sinks.report import Report
from hourbook.sinks.table import StoredTable
from hourbook.sources.tables import Source, Tables, open_tables
from hourbook.workspace import materialize, output_root

# Number of hash partitions in the output table, independent of the number of requests.
REQUEST_GROUPS = 16

# Number of hash buckets used to parallelize the cross join of employees and requests.
USER_BUCKETS = 64


def utilization_for_requests(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Compute utilization for all requested periods in one pass, rejecting invalid requests.

    Each valid request overwrites its own rows in ``utilization_by_request``; rows from other
    requests are preserved. Invalid requests are published to ``rejected_requests`` with a reason.
    """
    tables = open_tables(spark, source)
    root = output_root(spark, output)
    requests = validate_requests(tables.requests)
    rejected_requests = requests.filter(F.isnotnull("reason")).select(
        *tables.requests.columns, "reason"
    )
    Report(spark, root, "rejected_requests").publish(rejected_requests)

    valid_requests = requests.filter(F.isnull("reason")).withColumn(
        "request_group", hash_to_bucket(REQUEST_GROUPS, "request_id")
    )
    all_buckets = F.explode(F.sequence(F.lit(0), F.lit(USER_BUCKETS - 1))).alias(
        "slice"
    )
    results = (
        filter_active_users(tables.users)
        .select("user_id", hash_to_bucket(USER_BUCKETS, "user_id").alias("slice"))
        .join(
            valid_requests.select("request_id", "request_group", all_buckets), "slice"
        )
        .join(
            _aggregate_request_totals(tables, valid_requests),
            ["request_id", "user_id"],
            "left",
        )
        .drop("slice")
    )
    table = StoredTable(
        spark, f"{root}/utilization_by_request", partition_by="request_group"
    )
    partitions = table.partitions_of(valid_requests)
    if table.exists:
        results = results.unionByName(
            table.read(partitions).join(valid_requests, "request_id", "left_anti")
        )
    table.replace_partitions(results, partitions)
    return (
        table.read(partitions)
        .join(valid_requests, "request_id", "left_semi")
        .drop("request_group")
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add parsed ``start`` and ``end`` dates and a rejection ``reason`` (null if valid)."""
    bounds = ("start", "end")
    errors = (
        F.when(
            F.coalesce(f"{bound}_text", F.lit("")) == "", f"{bound} date is missing"
        ).when(F.isnull(bound), f"{bound} date is not a real date written YYYY-MM-DD")
        for bound in bounds
    )
    return requests.withColumns(
        {bound: strict_date(f"{bound}_text", DATE_PATTERN) for bound in bounds}
    ).withColumn("reason", F.nullif(F.concat_ws("; ", *errors), F.lit("")))


def _aggregate_request_totals(tables: Tables, requests: DataFrame) -> DataFrame:
    """Aggregate utilization by request and user, for users with entries in the requested period.

    The period boundaries split the calendar into disjoint segments, so each request covers only
    whole segments. Entries are aggregated once per segment, and overlapping requests reuse those
    partial aggregates.
    """
    request_segments = materialize(_explode_request_segments(requests))
    segments = request_segments.select("month", "segment", "segment_end").distinct()
    min_start, max_end = requests.agg(
        F.min("start").cast("string"), F.max("end").cast("string")
    ).first()
    entries = (
        filter_by_period(tables.entries, Period.parse(min_start, max_end))
        if min_start
        else tables.entries
    )
    entries = (
        entries.withColumn("month", month_start())
        .join(segments, "month")
        .filter(F.col("task_date").between(F.col("segment"), F.col("segment_end")))
    )
    segment_totals = aggregate_utilization(
        aggregate_member_activity(entries, "segment"), tables.projects, "segment"
    )
    group_keys = ["request_id", "user_id"]
    return merge_utilization_totals(
        segment_totals.join(request_segments, "segment"), *group_keys
    ).select(
        *group_keys,
        *utilization_hour_columns(),
        "first_date",
        "last_date",
        "allocated_seconds",
    )


def _explode_request_segments(requests: DataFrame) -> DataFrame:
    """Return one row per request and covered segment. Segments are keyed by their start date.

    Periods are first split at month boundaries, so each entry joins to at most 31 candidate
    segments.
    """
    max_month_offset = F.months_between(month_start("end"), month_start("start")).cast(
        "int"
    )
    monthly_ranges = (
        requests.filter(F.col("start") <= F.col("end"))
        .withColumn("step", F.explode(F.sequence(F.lit(0), max_month_offset)))
        .withColumn("month", F.add_months(month_start("start"), F.col("step")))
        .select(
            "request_id",
            "month",
            F.greatest("start", "month").alias("start"),
            F.least("end", F.last_day("month")).alias("end"),
        )
    )
    next_boundary = F.lead("segment").over(
        Window.partitionBy("month").orderBy("segment")
    )
    segments = (
        monthly_ranges.select(
            "month", F.explode(F.array("start", F.date_add("end", 1))).alias("segment")
        )
        .distinct()
        .withColumn("segment_end", F.date_sub(next_boundary, 1))
    )
    return (
        monthly_ranges.join(segments, "month")
        .filter(F.col("segment").between(F.col("start"), F.col("end")))
        .select("request_id", "month", "segment", "segment_end")
    )

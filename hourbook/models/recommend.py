"""Project recommendations for employees."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.models.features import clamp
from hourbook.network.communities import detect_communities
from hourbook.operators.aggregates import aggregate_member_activity
from hourbook.operators.filters import filter_active_users, filter_billable_projects
from hourbook.operators.joins import filter_by_users
from hourbook.operators.ordering import with_running_aggregate, top_n_per_group
from hourbook.operators.skew import lookup_join, replicate_rows
from hourbook.parameters import DateLike, parse_date, require_positive
from hourbook.schemas import MEMBER_KEY
from hourbook.sources.tables import Source, Tables, open_tables
from hourbook.workspace import materialize

# Decay time for a new member as a demand signal, and the remaining duration a new member needs.
HORIZON_DAYS = 90

# Affinity for a project that none of the employee's peers has worked on.
DEFAULT_AFFINITY = 0.02

_GLOBAL_GROUP = "everybody"


def recommend_staffing(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: DateLike = date(2024, 10, 1),
    top: int = 5,
    peer_resolution: float = 4.0,
) -> DataFrame:
    """Recommend open billable projects that each active employee has not yet worked on.

    Employees are clustered into peer groups by their project history before the cutoff. A project's
    score is the share of its staff who are the employee's peers, times its demand, which combines
    recent new members and remaining duration. ``peer_resolution`` is the modularity resolution per
    thousand employees: higher values give smaller groups, and group size is stable as headcount grows.

    Scores are identical within a peer group, so projects are ranked once per group. For an employee
    already on ``n`` open projects, the first ``top + n`` rows of the group and global rankings
    contain the exact top results, which avoids a cross join with all projects.
    """
    require_positive(top=top, peer_resolution=peer_resolution)
    cutoff_date = parse_date(cutoff, "cutoff")
    interactions = materialize(
        _build_interactions(open_tables(spark, source), cutoff_date)
    )
    (num_employees,) = interactions.agg(F.count_distinct("user_id")).first()
    peer_groups = (
        detect_communities(
            interactions.select(*MEMBER_KEY, "weight"),
            1 + peer_resolution * num_employees / 1000,
        )
        .filter(F.col("node_type") == "user")
        .select(
            F.col("node_id").alias("user_id"),
            F.col("label").cast("string").alias("audience"),
        )
    )
    rankings = _rank_projects(
        interactions.filter("is_open").join(peer_groups, "user_id"), cutoff_date
    )

    candidate_limits = interactions.groupBy("user_id").agg(
        (F.count_if("is_open") + top).alias("depth")
    )
    user_audiences = peer_groups.join(candidate_limits, "user_id").withColumn(
        "audience", F.explode(F.array("audience", F.lit(_GLOBAL_GROUP)))
    )
    lookup_keys = replicate_rows(user_audiences, "depth").withColumnRenamed(
        "copy_no", "position"
    )
    candidates = (
        lookup_join(lookup_keys, rankings, ["audience", "position"])
        .groupBy(*MEMBER_KEY)
        .agg(F.max("score").alias("score"))
        .join(interactions, MEMBER_KEY, "left_anti")
    )
    recommendations = top_n_per_group(
        candidates, top, "place", by=["user_id"], order=[F.desc("score"), "project_id"]
    )
    return recommendations.select("user_id", "place", "project_id", "score")


def _build_interactions(tables: Tables, cutoff: date) -> DataFrame:
    activity = aggregate_member_activity(
        tables.entries.filter(F.col("task_date") < cutoff)
    )
    return (
        filter_by_users(activity, filter_active_users(tables.users))
        .join(filter_billable_projects(tables.projects), "project_id")
        .select(
            *MEMBER_KEY,
            F.ceil(F.log1p("entries") * 100).alias("weight"),
            "first_date",
            "end_date",
            (F.isnull("end_date") | (F.col("end_date") >= cutoff)).alias("is_open"),
        )
    )


def _rank_projects(members: DataFrame, cutoff: date) -> DataFrame:
    """Compute the ``score`` and ``position`` of open projects, per peer group and globally."""
    # Cast to decimal before summing so that scores do not depend on row order.
    recency = F.exp(F.datediff("first_date", F.lit(cutoff)) / HORIZON_DAYS).cast(
        "decimal(10,9)"
    )
    remaining_share = clamp(
        (F.datediff(F.max("end_date"), F.lit(cutoff)) + 1) / HORIZON_DAYS, 0, 1
    )
    project_stats = members.groupBy("project_id").agg(
        F.count("*").alias("staff"),
        (F.sum(recency).cast("double") * F.coalesce(remaining_share, F.lit(1.0))).alias(
            "demand"
        ),
    )
    peer_counts = members.groupBy("audience", "project_id").agg(
        F.count("*").alias("peers")
    )
    global_defaults = project_stats.select("project_id").withColumns(
        {"audience": F.lit(_GLOBAL_GROUP), "peers": F.lit(0)}
    )
    score = (F.col("peers") / F.col("staff") + DEFAULT_AFFINITY) * F.col("demand")
    scored = lookup_join(
        peer_counts.unionByName(global_defaults), project_stats, "project_id"
    ).select("audience", "project_id", score.alias("score"), F.lit(1).alias("one"))
    rank_order = [F.desc("score"), "project_id"]
    return with_running_aggregate(
        scored, "one", "position", by=["audience"], order=rank_order
    )

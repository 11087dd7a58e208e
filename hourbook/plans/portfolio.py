"""Project summary metrics aggregated by manager."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.measures import hours, planned_seconds
from hourbook.operators.aggregates import deduplicate_assignments
from hourbook.operators.filters import filter_manager_rows
from hourbook.operators.joins import (
    filter_by_users,
    filter_by_projects,
    with_project_seconds,
)
from hourbook.operators.skew import lookup_join
from hourbook.schemas import MEMBER_KEY
from hourbook.sources.tables import Source, open_tables
from hourbook.workspace import materialize

# Projects with more managers than this are treated as skewed (``is_crowd``) and excluded from the
# manager-to-member join to limit fan-out.
CROWD_MANAGERS = 16


def manager_portfolio(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate team size, planned hours, budget, used hours and overruns per manager.

    A project counts once, in full, for each of its managers. Team size is the number of other
    distinct users mapped to any of the manager's projects, including those missing from ``users``.
    """
    tables = open_tables(spark, source)
    members = deduplicate_assignments(tables.mapping)
    skew_flags = members.groupBy("project_id").agg(
        (F.sum("manager") > CROWD_MANAGERS).alias("is_crowd")
    )
    assignments = materialize(
        lookup_join(
            members, filter_by_projects(skew_flags, tables.projects), "project_id"
        )
    )
    manager_assignments = filter_by_users(
        filter_manager_rows(assignments), tables.users
    )

    projects = lookup_join(
        manager_assignments,
        with_project_seconds(tables.projects, tables.entries),
        "project_id",
    )
    is_overrun = (F.col("total_hours") > 0) & (
        F.col("task_seconds") > planned_seconds()
    )
    portfolios = projects.groupBy("user_id").agg(
        F.count("*").alias("projects"),
        F.sum("total_hours").alias("planned_hours"),
        F.sum("budget").alias("budget"),
        hours(F.sum("task_seconds")).alias("used_hours"),
        F.count_if(is_overrun).alias("overrun_projects"),
    )
    return portfolios.join(
        _count_people_per_manager(manager_assignments, assignments), "user_id"
    ).select(
        "user_id",
        "projects",
        (F.col("people") - 1).alias("team_size"),
        "planned_hours",
        "budget",
        "used_hours",
        "overrun_projects",
    )


def _count_people_per_manager(
    manager_assignments: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Count the distinct ``people`` across each manager's projects, including the manager.

    Members are grouped by their set of skewed projects, and managers by the set they manage. These
    groups are joined and the member counts summed. Other projects have few managers, so joining
    managers directly to members stays linear; members already counted through a skewed project are
    excluded from that result.
    """

    def collect_skewed_projects(df: DataFrame, output_col: str) -> DataFrame:
        project_ids = F.sort_array(F.collect_list("project_id")).alias(output_col)
        return df.filter("is_crowd").groupBy("user_id").agg(project_ids)

    manager_project_sets = collect_skewed_projects(manager_assignments, "led")
    member_project_sets = collect_skewed_projects(assignments, "joined")
    member_groups = (
        member_project_sets.groupBy("joined")
        .count()
        .withColumn("project_id", F.explode("joined"))
    )
    skewed_headcounts = (
        manager_project_sets.select("led")
        .distinct()
        .withColumn("project_id", F.explode("led"))
        .join(member_groups, "project_id")
        .select("led", "joined", "count")
        .distinct()
        .groupBy("led")
        .agg(F.sum("count").alias("people"))
    )
    non_skewed_pairs = (
        manager_assignments.filter("NOT is_crowd")
        .select(*MEMBER_KEY)
        .join(
            assignments.filter("NOT is_crowd").selectExpr(
                "project_id", "user_id AS peer"
            ),
            "project_id",
        )
        .select("user_id", "peer")
        .distinct()
    )
    non_skewed_pairs = lookup_join(
        non_skewed_pairs, manager_project_sets, "user_id", "left"
    )
    non_skewed_pairs = lookup_join(
        non_skewed_pairs,
        member_project_sets.withColumnRenamed("user_id", "peer"),
        "peer",
        "left",
    )
    uncounted_pairs = non_skewed_pairs.filter(
        ~F.arrays_overlap("led", "joined").eqNullSafe(True)
    )
    return (
        lookup_join(manager_project_sets, skewed_headcounts, "led")
        .select("user_id", "people")
        .unionByName(uncounted_pairs.select("user_id", F.lit(1).alias("people")))
        .groupBy("user_id")
        .agg(F.sum("people").alias("people"))
    )

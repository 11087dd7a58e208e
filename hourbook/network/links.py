"""Graph construction and labelling helpers shared by the network jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.operators.filters import filter_by_period
from hourbook.operators.joins import aggregate_billable_members
from hourbook.operators.skew import lookup_join
from hourbook.parameters import Period
from hourbook.sources.tables import Tables
from hourbook.workspace import materialize


def build_work_links(tables: Tables, period: Period) -> DataFrame:
    """Build weighted links between known employees and billable projects.

    ``weight`` is the total seconds booked in the period. Only links with positive weight are kept.
    """
    members = aggregate_billable_members(
        filter_by_period(tables.entries, period), tables.projects, tables.users
    )
    return materialize(
        members.withColumnRenamed("task_seconds", "weight").filter("weight > 0")
    )


def with_node_weights(links: DataFrame) -> DataFrame:
    """Add the weighted degree of each endpoint as ``user_weight`` and ``project_weight``."""
    weighted_links = links
    for kind in ("project", "user"):
        totals = links.groupBy(f"{kind}_id").agg(
            F.sum("weight").alias(f"{kind}_weight")
        )
        weighted_links = lookup_join(weighted_links, totals, f"{kind}_id")
    return weighted_links


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge between ``a`` and ``b`` in both directions, as ``node`` and ``other``."""
    both_directions = F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("other")),
    )
    return edges.select(F.inline(both_directions), *edges.drop("a", "b").columns)


def remap_labels(df: DataFrame, label_mapping: DataFrame, *columns: str) -> DataFrame:
    """Apply a ``node`` to ``into`` mapping to ``columns``, leaving unmapped labels unchanged."""
    for column in columns:
        df = (
            lookup_join(
                df,
                label_mapping.select("node", "into").toDF(column, "_moved"),
                column,
                "left",
            )
            .withColumn(column, F.coalesce("_moved", column))
            .drop("_moved")
        )
    return df


def build_nodes(users: DataFrame, projects: DataFrame) -> DataFrame:
    """Union users and projects, tagged with ``node_type`` because their ids may overlap."""

    def with_node_type(nodes: DataFrame, kind: str) -> DataFrame:
        value_cols = nodes.drop(f"{kind}_id").columns
        return nodes.selectExpr(
            f"'{kind}' AS node_type", f"{kind}_id AS node_id", *value_cols
        )

    return with_node_type(users, "user").unionByName(
        with_node_type(projects, "project")
    )


def summarize_groups(nodes: DataFrame) -> DataFrame:
    """Replace each arbitrary ``label`` with its group's lowest project id and node counts by type."""
    is_project = F.col("node_type") == "project"
    group_stats = nodes.groupBy("label").agg(
        F.min(F.when(is_project, F.col("node_id"))).alias("group_id"),
        F.count_if(~is_project).alias("group_users"),
        F.count_if(is_project).alias("group_projects"),
    )
    return lookup_join(nodes, group_stats, "label").drop("label")

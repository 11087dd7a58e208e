"""Connected components of the employee-project graph."""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.network.links import (
    build_nodes,
    symmetrize_edges,
    summarize_groups,
    remap_labels,
    build_work_links,
)
from hourbook.operators.skew import lookup_join
from hourbook.parameters import DEFAULT_END, DEFAULT_START, DateLike, Period
from hourbook.sources.tables import Source, open_tables
from hourbook.workspace import materialize

# Reusing a random order for a few iterations lets a merged component keep absorbing its neighbours.
PASSES_PER_SHUFFLE = 5


def staffing_components(
    spark: SparkSession,
    source: Source,
    *,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Split employees and billable projects into components that can be planned independently.

    Two nodes are in the same component if a path of any length connects them. Each component is
    identified by its lowest project id.
    """
    links = build_work_links(open_tables(spark, source), Period.parse(start, end))
    return summarize_groups(label_connected_components(links))


def label_connected_components(links: DataFrame) -> DataFrame:
    """Assign each node a ``label`` that identifies its connected component.

    Each user is first contracted into one of their projects, leaving a project-only graph.
    """
    users = links.groupBy("user_id").agg(F.min("project_id").alias("label"))
    projects = links.select("project_id", F.col("project_id").alias("label")).distinct()
    edges = lookup_join(links, users, "user_id").selectExpr(
        "project_id AS a", "label AS b"
    )
    return merge_labels(build_nodes(users, projects), edges)


def merge_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge ``label`` values that are connected by a path of ``edges`` between ``a`` and ``b``.

    Uses randomized contraction: each label maps to the first of itself and its neighbours in a
    random order, until no edges remain. On average, an iteration removes at least a quarter of the
    labels regardless of topology, so even a long path needs few iterations, each on a smaller graph
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings = []
    for iteration in count():
        edges = materialize(
            edges.filter("a != b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
        if edges.isEmpty():
            break
        mappings.append(_find_merge_targets(edges, iteration // PASSES_PER_SHUFFLE))
        edges = remap_labels(edges, mappings[-1], "a", "b")

    if mappings:
        # Each mapping only remaps targets of the previous one. Compose them in reverse, smallest
        # first, into a single lookup table so that the nodes are shuffled only once.
        label_mapping = reduce(
            lambda acc, mapping: remap_labels(mapping, acc, "into"), reversed(mappings)
        )
        nodes = remap_labels(nodes, label_mapping, "label")
    return materialize(nodes)


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(column, F.lit(seed)).alias("rank"), F.col(column).alias("id")
        )

    representative = F.min(F.least(sort_key("node"), sort_key("other")))
    return (
        symmetrize_edges(edges).groupBy("node").agg(representative["id"].alias("into"))
    )

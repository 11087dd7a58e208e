"""Community detection by modularity optimization, using merges and local node moves."""

from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.chance import hash_to_fraction
from hourbook.functions.measures import zero_if_null, sum_if
from hourbook.network.components import label_connected_components
from hourbook.network.links import (
    build_nodes,
    symmetrize_edges,
    summarize_groups,
    remap_labels,
    with_node_weights,
    build_work_links,
)
from hourbook.operators.skew import lookup_join
from hourbook.parameters import DEFAULT_END, DEFAULT_START, DateLike, Period
from hourbook.sources.tables import Source, open_tables
from hourbook.workspace import materialize


def working_communities(
    spark: SparkSession,
    source: Source,
    *,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Detect informal teams as communities of employees and billable projects.

    Each community is connected, contains a project and is identified by its lowest project id. A
    project shared by all employees does not collapse them into one. The result is deterministic.
    """
    links = build_work_links(open_tables(spark, source), Period.parse(start, end))
    nodes = _split_disconnected_communities(
        _refine_by_local_moves(links, detect_communities(links))
    )
    return summarize_groups(nodes).select(
        "node_type", "node_id", F.col("group_id").alias("community_id")
    )


def detect_communities(links: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign a community ``label`` to every node. Weights must be positive integers.

    Each user starts with the project whose share of their time most exceeds its overall share.
    Adjacent communities then merge in parallel, contracting the graph on each iteration, until no
    merge increases modularity. A ``resolution`` above 1 produces smaller communities.
    """
    (total_weight,) = links.agg(zero_if_null(F.sum("weight"))).first()
    weighted_links = with_node_weights(links)
    excess_share = (
        F.col("weight") / F.col("user_weight") - F.col("project_weight") / total_weight
    )
    best_project = F.max(F.struct(excess_share, "project_id"))["project_id"]
    users = materialize(
        weighted_links.groupBy("user_id").agg(best_project.alias("label"))
    )
    projects = links.select("project_id", F.col("project_id").alias("label")).distinct()

    nodes = build_nodes(users, projects)
    edges = symmetrize_edges(
        links.join(users, "user_id").selectExpr("project_id a", "label b", "weight")
    )
    for iteration in count():
        edges = materialize(
            edges.groupBy("node", "other").agg(F.sum("weight").alias("weight"))
        )
        proposals = materialize(
            _find_best_merges(edges, total_weight / resolution, iteration)
        )
        # The highest-gain proposal is always mutual, so the graph shrinks and the loop terminates.
        if proposals.isEmpty():
            break
        label_mapping = materialize(
            _resolve_merges(proposals, total_weight / resolution, iteration)
        )
        nodes = remap_labels(nodes, label_mapping, "label")
        edges = remap_labels(edges, label_mapping, "node", "other")
    return materialize(nodes)


def _find_best_merges(edges: DataFrame, total_weight: float, seed: int) -> DataFrame:
    """Find each community's merge target (``other``) with the highest positive modularity gain.

    Gains get up to 10% jitter, identical in both directions of an edge. Without it, a chain of
    increasing gains would yield only one mutual pair per iteration.
    """
    volumes = edges.groupBy("node").agg(F.sum("weight").alias("volume"))
    pairs = lookup_join(edges.filter("node != other"), volumes, "node")
    pairs = lookup_join(pairs, volumes.toDF("other", "other_volume"), "other")
    gain = F.col("weight") - F.col("volume") / (2.0 * total_weight) * F.col(
        "other_volume"
    )
    jitter = hash_to_fraction(
        F.least("node", "other"), F.greatest("node", "other"), F.lit(seed)
    )
    jittered_gain = F.col("gain") * (1 + jitter / 10)
    return (
        pairs.withColumn("gain", gain)
        .filter("gain > 0")
        .groupBy("node", "volume")
        .agg(F.max(F.struct(jittered_gain, "other", "gain")).alias("best"))
        .select("node", "volume", "best.other", "best.gain")
    )


def _resolve_merges(proposals: DataFrame, total_weight: float, seed: int) -> DataFrame:
    """Select the merge proposals to apply in the same iteration.

    Mutual proposals are always accepted. A community with no incoming proposals may also merge into
    its target, but competing merges into that target reduce its gain. These one-way proposals are
    sampled at a rate that accepts only as many as can still gain, so a hub can grow in a single
    iteration without absorbing the whole graph.
    """
    incoming_volumes = proposals.groupBy(F.col("other").alias("node")).agg(
        F.sum("volume").alias("suitors")
    )
    candidates = proposals.join(incoming_volumes, "node", "left")
    targets = candidates.selectExpr(
        "node AS other", "other AS their_choice", "suitors AS crowd"
    )
    candidates = lookup_join(candidates, targets, "other")

    mutual_proposals = candidates.filter("their_choice = node AND other < node")
    mutual_merges = mutual_proposals.select("node", F.col("other").alias("into"))
    contention_penalty = (
        F.col("volume") / (2.0 * total_weight) * (F.col("crowd") - F.col("volume"))
    )
    is_accepted = F.col("gain") > contention_penalty * hash_to_fraction(
        "node", F.lit(seed)
    )
    one_way_proposals = candidates.filter(F.isnull("suitors") & is_accepted)
    one_way_merges = one_way_proposals.select("node", F.col("other").alias("partner"))
    one_way_merges = remap_labels(
        one_way_merges, mutual_merges, "partner"
    ).withColumnRenamed("partner", "into")
    return mutual_merges.unionByName(one_way_merges)


def _refine_by_local_moves(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the links with ``project_label`` and ``user_label`` refined by single-node moves.

    This corrects early misassignments that merging cannot undo. All projects move, then all users,
    so adjacent nodes never move simultaneously. Repeats until modularity stops improving.
    """
    for kind in ("project", "user"):
        labels = nodes.filter(F.col("node_type") == kind).select("node_id", "label")
        links = links.join(labels.toDF(f"{kind}_id", f"{kind}_label"), f"{kind}_id")
    links = materialize(links)
    modularity = _compute_modularity(links)
    while True:
        new_links = _apply_best_moves(
            _apply_best_moves(links, "project", "user"), "user", "project"
        )
        if (new_modularity := _compute_modularity(new_links)) <= modularity:
            return links
        links, modularity = new_links, new_modularity


def _compute_community_volumes(links: DataFrame) -> DataFrame:
    """Compute each community's ``volume`` and the part from internal edges (``inside``)."""
    edges = symmetrize_edges(
        links.selectExpr("project_label AS a", "user_label AS b", "weight")
    )
    internal_weight = sum_if(F.col("node") == F.col("other"), "weight").alias("inside")
    return edges.groupBy(F.col("node").alias("label")).agg(
        F.sum("weight").alias("volume"), internal_weight
    )


def _compute_modularity(links: DataFrame) -> Fraction:
    """Compute modularity exactly, so the convergence check does not depend on summation order."""
    volume = F.col("volume").cast("decimal(19,0)")
    sums = _compute_community_volumes(links).agg(
        F.sum("inside"), F.sum("volume"), F.sum(volume * volume)
    )
    internal_weight, total_volume, sum_of_squares = (
        int(value or 0) for value in sums.first()
    )
    return Fraction(
        internal_weight * total_volume - sum_of_squares, total_volume**2 or 1
    )


def _apply_best_moves(links: DataFrame, kind: str, other_kind: str) -> DataFrame:
    """Move each node of type ``kind`` to the adjacent community with the highest modularity gain."""
    (total_weight,) = links.agg(zero_if_null(F.sum("weight"))).first()
    id_col, label_col = f"{kind}_id", f"{kind}_label"
    candidates = links.groupBy(
        id_col, label_col, F.col(f"{other_kind}_label").alias("label")
    ).agg(F.sum("weight").alias("shared"))
    candidates = lookup_join(
        candidates, links.groupBy(id_col).agg(F.sum("weight").alias("degree")), id_col
    )
    volume_without_node = F.col("volume") - F.when(
        F.col("label") == F.col(label_col), F.col("degree")
    ).otherwise(0)
    gain = (
        F.col("shared") - F.col("degree") / (2.0 * total_weight) * volume_without_node
    )
    best_labels = (
        lookup_join(candidates, _compute_community_volumes(links), "label")
        .groupBy(id_col)
        .agg(F.max(F.struct(gain, "label"))["label"].alias(label_col))
    )
    return materialize(lookup_join(links.drop(label_col), best_labels, id_col))


def _split_disconnected_communities(links: DataFrame) -> DataFrame:
    """Relabel nodes, splitting communities disconnected by local moves into their components.

    Users move last, so each has a link within its community. A project may be isolated.
    """
    internal_links = links.filter("project_label = user_label")
    isolated_projects = (
        links.groupBy("project_id")
        .agg(
            F.bool_and(F.col("project_label") != F.col("user_label")).alias("is_alone")
        )
        .filter("is_alone")
        .selectExpr(
            "'project' AS node_type", "project_id AS node_id", "project_id AS label"
        )
    )
    return label_connected_components(internal_links).unionByName(isolated_projects)

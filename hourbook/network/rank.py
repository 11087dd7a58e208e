"""PageRank centrality on the employee-project graph of billable work."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.network.links import build_nodes, with_node_weights, build_work_links
from hourbook.operators.skew import lookup_join
from hourbook.parameters import (
    DEFAULT_END,
    DEFAULT_START,
    DateLike,
    Period,
    require_positive,
)
from hourbook.sources.tables import Source, open_tables
from hourbook.workspace import materialize

MAX_ITERATIONS = 200


def key_person_rank(
    spark: SparkSession,
    source: Source,
    *,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
    damping: float = 0.85,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compute a centrality score for each employee and project to identify key-person risk.

    The score is PageRank weighted by time booked. Scores sum to 1, and each has a relative error
    of at most ``tolerance``.
    """
    require_positive(tolerance=tolerance)
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
    links = build_work_links(open_tables(spark, source), Period.parse(start, end))
    return page_rank(links, damping, tolerance)


def page_rank(links: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Solve ``visits = 1 + damping * (incoming visits)`` and normalize the scores to sum to 1.

    The graph is bipartite, so each iteration propagates from users to projects and back. The
    iteration matrix has eigenvalues between 0 and damping squared, so Chebyshev acceleration
    converges in about eight iterations, compared with over twenty for plain power iteration.

    If an iteration changes no user's visits by more than ``e``, every node has a relative error of
    at most ``e``, because the exact solution is the accumulated effect of a unit residual at every
    node.
    """
    links = materialize(with_node_weights(links))

    def propagate(visits: DataFrame, src: str, dst: str) -> DataFrame:
        contribution = F.col("visits") * F.col("weight") / F.col(f"{src}_weight")
        return (
            lookup_join(links, visits.select(f"{src}_id", "visits"), f"{src}_id")
            .groupBy(f"{dst}_id")
            .agg((1 + damping * F.sum(contribution)).alias("visits"))
        )

    # Total visits are known in advance. Initialize to that total, which every iteration preserves.
    num_users, num_projects = links.agg(
        *map(F.count_distinct, ("user_id", "project_id"))
    ).first()
    total_visits = (num_users + num_projects) / (1 - damping)
    initial = F.lit((1 + damping * num_projects / max(num_users, 1)) / (1 - damping**2))
    users = (
        links.select("user_id")
        .distinct()
        .withColumns({"visits": initial, "previous": initial})
    )

    step_size = 2 / (2 - damping**2)
    spectral_radius = damping**2 / (2 - damping**2)
    momentum = 1.0
    residual = F.col("walked") - F.col("visits")
    for iteration in range(MAX_ITERATIONS):
        propagated = propagate(propagate(users, "user", "project"), "project", "user")
        users = materialize(
            users.join(propagated.withColumnRenamed("visits", "walked"), "user_id")
        )
        if users.filter(F.abs(residual) > tolerance).isEmpty():
            break
        extrapolated = F.col("visits") + step_size * residual
        users = users.select(
            "user_id",
            (F.col("previous") + momentum * (extrapolated - F.col("previous"))).alias(
                "visits"
            ),
            F.col("visits").alias("previous"),
        )
        momentum = 1 / (
            1 - spectral_radius**2 * momentum / (2 if iteration == 0 else 4)
        )
    else:
        raise RuntimeError(
            f"scores are not within {tolerance} after {MAX_ITERATIONS} passes"
        )

    users = users.select("user_id", F.col("walked").alias("visits"))
    nodes = build_nodes(users, propagate(users, "user", "project"))
    return nodes.select(
        "node_type", "node_id", (F.col("visits") / total_visits).alias("score")
    )

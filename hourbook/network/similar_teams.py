"""Exact set similarity join to find projects with nearly identical teams."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.operators.aggregates import deduplicate_assignments
from hourbook.operators.filters import filter_billable_projects
from hourbook.operators.joins import filter_by_projects
from hourbook.operators.ordering import with_running_aggregate
from hourbook.operators.skew import blocked_join, lookup_join, with_group_total
from hourbook.schemas import MEMBER_KEY
from hourbook.sources.tables import Source, open_tables
from hourbook.workspace import materialize


def similar_project_teams(
    spark: SparkSession, source: Source, *, least_similarity: float = 0.6
) -> DataFrame:
    """Find all pairs of billable projects with a team similarity of at least ``least_similarity``.

    Uses Jaccard similarity: the users in both teams divided by the users in either. Identical teams
    are deduplicated before comparison, and members are never collected into a single row, so a
    project may have any number of them.
    """
    if not 0 < least_similarity <= 1:
        raise ValueError(
            f"least_similarity must be above 0 and at most 1, got {least_similarity}"
        )
    threshold = Fraction(least_similarity).limit_denominator(10_000)
    tables = open_tables(spark, source)
    members = filter_by_projects(
        deduplicate_assignments(tables.mapping),
        filter_billable_projects(tables.projects),
    )
    members = members.select(*MEMBER_KEY)

    projects = materialize(_with_team_id(members))
    teams = projects.filter("project_id = team")
    team_members = _order_users_by_frequency(
        members.join(teams, "project_id").select("team", "size", "user_id")
    )
    similar_pairs = _count_shared_users(
        _find_candidate_pairs(team_members, threshold), members
    ).filter(_meets_similarity_threshold("shared_users", threshold))
    identical_pairs = teams.filter("projects > 1").selectExpr(
        "team",
        "size",
        "team AS other_team",
        "size AS other_size",
        "size AS shared_users",
    )
    return _expand_to_project_pairs(
        similar_pairs.unionByName(identical_pairs), projects
    )


def _with_team_id(members: DataFrame) -> DataFrame:
    """Assign each project a ``team`` ID: the lowest project ID with the same set of users.

    ``projects`` counts the projects that share the team. Sets are identified by their size and an
    order-independent 128-bit digest.
    """
    digests = (
        F.bit_xor(F.xxhash64("user_id", F.lit(n))).alias(f"digest_{n}") for n in (1, 2)
    )
    signatures = members.groupBy("project_id").agg(F.count("*").alias("size"), *digests)
    join_keys = ["size", "digest_1", "digest_2"]
    teams = signatures.groupBy(*join_keys).agg(
        F.min("project_id").alias("team"), F.count("*").alias("projects")
    )
    return lookup_join(signatures, teams, join_keys).select(
        "project_id", "team", "size", "projects"
    )


def _order_users_by_frequency(team_members: DataFrame) -> DataFrame:
    """Add each user's frequency (``teams``) and suffix length within the team (``rest``).

    With a team's users ordered rarest first, the suffix is the current user and all later ones.
    """
    frequencies = with_group_total(
        team_members.withColumn("one", F.lit(1)), "user_id", "one", "teams"
    )
    return with_running_aggregate(
        frequencies,
        "one",
        "rest",
        by=["team"],
        order=[F.desc("teams"), F.desc("user_id")],
    )


def _find_candidate_pairs(team_members: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs by prefix filtering, with ``other_team`` no smaller than ``team``.

    The overlap of two teams is bounded by the suffix length at their rarest shared user. That user
    must therefore be in both prefixes, so only prefixes are joined (Xiao et al., "Efficient
    similarity joins for near duplicate detection", 2008). A user who is on every project sorts last
    and generates no candidates unless the prefix covers the whole team.
    """
    suffix_length, size = F.col("rest"), F.col("size")
    smaller = team_members.filter(
        suffix_length * (threshold.numerator + threshold.denominator)
        >= size * (2 * threshold.numerator)
    ).select("user_id", "teams", "team", "size", "rest")
    larger = team_members.filter(
        suffix_length * threshold.denominator >= size * threshold.numerator
    ).selectExpr(
        "user_id",
        "teams",
        "team AS other_team",
        "size AS other_size",
        "rest AS other_rest",
    )
    return (
        blocked_join(
            larger, smaller, "user_id", key_rows="teams", spread_by="other_team"
        )
        .filter("size < other_size OR (size = other_size AND team < other_team)")
        .filter(_meets_similarity_threshold(F.least("rest", "other_rest"), threshold))
        .select("team", "size", "other_team", "other_size")
        .distinct()
    )


def _meets_similarity_threshold(overlap: Column | str, threshold: Fraction) -> Column:
    """Check the Jaccard threshold using integer arithmetic, so the boundary is exact."""
    overlap = F.col(overlap) if isinstance(overlap, str) else overlap
    union_size = F.col("size") + F.col("other_size") - overlap
    return overlap * threshold.denominator >= union_size * threshold.numerator


def _count_shared_users(candidates: DataFrame, members: DataFrame) -> DataFrame:
    return (
        lookup_join(candidates, members.toDF("team", "user_id"), "team")
        .join(members.toDF("other_team", "user_id"), ["other_team", "user_id"])
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared_users"))
    )


def _expand_to_project_pairs(team_pairs: DataFrame, projects: DataFrame) -> DataFrame:
    """Expand each team pair into the corresponding project pairs."""
    project_counts = projects.filter("project_id = team").selectExpr(
        "team AS other_team", "projects"
    )
    left = team_pairs.join(project_counts, "other_team").join(
        projects.select("team", "project_id"), "team"
    )
    right = projects.selectExpr(
        "team AS other_team", "project_id AS other_id", "projects"
    )
    union_size = F.col("size") + F.col("other_size") - F.col("shared_users")
    return (
        blocked_join(
            left, right, "other_team", key_rows="projects", spread_by="project_id"
        )
        .filter("team != other_team OR project_id < other_id")
        .select(
            F.least("project_id", "other_id").alias("project_a"),
            F.greatest("project_id", "other_id").alias("project_b"),
            "shared_users",
            union_size.alias("all_users"),
            (F.col("shared_users") / union_size).alias("similarity"),
        )
    )

"""Project classification suggestions from a naive Bayes model."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourbook.functions.measures import planned_seconds, safe_ratio
from hourbook.functions.text import classification_label, statement_of_work
from hourbook.models.features import planned_days
from hourbook.operators.aggregates import (
    deduplicate_assignments,
    aggregate_member_activity,
)
from hourbook.operators.skew import lookup_join
from hourbook.sources.tables import Source, Tables, open_tables
from hourbook.workspace import materialize

# Bins per unit for each log-scaled feature. Coarse bins suit labels with few examples, and fine
# bins help to distinguish between many labels.
BIN_RESOLUTIONS = (1, 4, 16, 128, 1024)

# Pseudo-count added to each label, following the bin distribution of all projects.
SMOOTHING = 50.0

# A project's bins are highly correlated, so their log-likelihood is down-weighted by this factor.
EVIDENCE_WEIGHT = 0.22


def suggest_project_classification(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest a classification for every project, including those that already have one.

    The model is naive Bayes computed from grouped counts, so it supports any number of labels.
    Scoring is leave-one-out: a project is excluded from the counts, so its own label never leaks
    into its suggestion. ``confidence`` estimates the probability that the suggestion is correct.
    Both are null only if no other project has a label.
    """
    bins = _feature_bins()
    profiles = _build_project_profiles(open_tables(spark, source))
    projects = materialize(
        profiles.select("project_id", "label", F.array(*bins).alias("bins"))
    )
    scores = _score_candidate_labels(projects, len(bins))
    relative_score = F.col("score") - F.max("score").over(
        Window.partitionBy("project_id")
    )
    suggestions = (
        scores.withColumn("lead", relative_score)
        .groupBy("project_id")
        .agg(
            F.min(F.when(F.col("lead") == 0, F.col("candidate"))).alias("suggestion"),
            (1 / F.sum(F.exp("lead"))).alias("confidence"),
        )
    )
    return projects.drop("bins").join(suggestions, "project_id", "left")


def _score_candidate_labels(projects: DataFrame, num_bins: int) -> DataFrame:
    """Return each project's log-odds ``score`` for every ``candidate`` label other projects have.

    A bin contributes a term only for the labels observed in it. One bin contains all projects.
    """
    project_bins = projects.select(
        "project_id", "label", F.explode("bins").alias("bin")
    )
    bin_frequencies = project_bins.groupBy("bin").agg(
        (F.count("*") / projects.count()).alias("share")
    )
    candidate = F.col("label").alias("candidate")
    bin_label_counts = (
        project_bins.dropna(subset="label")
        .groupBy("bin", candidate)
        .agg(F.count("*").alias("seen"))
    )
    label_counts = (
        projects.dropna(subset="label")
        .groupBy(candidate)
        .agg(F.count("*").alias("size"))
    )

    is_own_label = (
        F.col("label").eqNullSafe(F.col("candidate")).cast("int").alias("own")
    )
    log_lift = F.log1p((F.col("seen") - is_own_label) / (SMOOTHING * F.col("share")))
    # Sum as fixed-point integers so that scores do not depend on row order.
    log_lifts = (
        lookup_join(project_bins, bin_label_counts.join(bin_frequencies, "bin"), "bin")
        .groupBy("project_id", "candidate", is_own_label)
        .agg((F.sum((log_lift * 1e9).cast("long")) / 1e9).alias("lift"))
    )
    num_examples = F.col("size") - F.col("own")
    log_likelihood_ratio = F.col("lift") - num_bins * F.log1p(num_examples / SMOOTHING)
    score = (F.log(num_examples) + EVIDENCE_WEIGHT * log_likelihood_ratio).alias(
        "score"
    )
    candidates = lookup_join(log_lifts, label_counts, "candidate").filter(
        num_examples > 0
    )
    return candidates.select("project_id", "candidate", score)


def _feature_bins() -> list[Column]:
    """Return expressions for a project's hashed feature bins. Null values get their own bin."""
    bins = [F.lit(0).cast("long")]
    for index, feature in enumerate(_feature_columns()):
        scaled = F.asinh(feature.cast("double") * 10)
        for resolution in BIN_RESOLUTIONS:
            bins.append(
                F.xxhash64(
                    F.lit(index), F.lit(resolution), F.floor(scaled * resolution)
                )
            )
    return bins


def _build_project_profiles(tables: Tables) -> DataFrame:
    """Return each project with its label and its staffing and timesheet aggregates."""
    staffing = (
        deduplicate_assignments(tables.mapping)
        .groupBy("project_id")
        .agg(F.count("*").alias("assigned"), F.avg("hourly_rate").alias("mean_rate"))
    )
    activity = (
        aggregate_member_activity(tables.entries)
        .groupBy("project_id")
        .agg(
            F.count("*").alias("workers"),
            F.sum("entries").alias("entries"),
            F.sum("task_seconds").alias("seconds"),
            F.datediff(F.max("last_date"), F.min("first_date")).alias("days_spanned"),
        )
    )
    return (
        tables.projects.withColumn("label", F.nullif(classification_label(), F.lit("")))
        .join(staffing, "project_id", "left")
        .join(activity, "project_id", "left")
        .drop("project_name", "project_classification")
    )


def _feature_columns() -> list[Column]:
    base_columns = (
        "billable",
        "utilization",
        "total_hours",
        "assigned",
        "mean_rate",
        "workers",
    )
    return [
        *map(F.col, base_columns),
        statement_of_work() != "",
        planned_days(),
        safe_ratio("budget", "total_hours"),
        safe_ratio("total_hours", planned_days()),
        safe_ratio("seconds", planned_seconds()),
        safe_ratio("seconds", "entries"),
        safe_ratio("entries", "days_spanned"),
    ]

"""Clustering of employees by their time-tracking patterns."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.dates import is_weekend
from hourbook.functions.measures import SECONDS_PER_HOUR, zero_if_null, sum_if
from hourbook.models.features import feature_vector, repartition_and_sort
from hourbook.operators.aggregates import select_project_flags
from hourbook.operators.filters import filter_by_period, is_flag_set
from hourbook.operators.joins import filter_by_users
from hourbook.parameters import DEFAULT_YEAR, Period
from hourbook.schemas import MEMBER_KEY
from hourbook.session import run_concurrently
from hourbook.sources.tables import Source, Tables, open_tables
from hourbook.workspace import materialize

PATTERN_FEATURES = (
    "hours_per_day",
    "entries_per_day",
    "billable_share",
    "weekend_share",
)
NUM_RESTARTS = 3
MAX_ITERATIONS = 100


def cluster_work_patterns(
    spark: SparkSession,
    source: Source,
    *,
    year: int = DEFAULT_YEAR,
    clusters: int = 4,
    seed: int = 42,
) -> DataFrame:
    """Cluster known employees by work pattern so that utilization can be compared among peers.

    Four features from the year's positive-duration entries are standardized and clustered with
    k-means. Since k-means can reach a poor local optimum, it runs with several seeds and the
    lowest-cost model is kept. Raises ``RuntimeError`` if that model has not converged.
    """
    patterns = materialize(work_patterns(open_tables(spark, source), Period.year(year)))
    scaled_features = _standardize_features(patterns)
    if not scaled_features:
        return patterns.withColumn("cluster", F.lit(0))

    features_df = repartition_and_sort(patterns, "user_id").withColumn(
        "features", feature_vector(scaled_features)
    )
    seeds = range(seed, seed + NUM_RESTARTS)
    estimators = (
        KMeans(k=clusters, seed=run_seed, maxIter=MAX_ITERATIONS, tol=5e-3)
        for run_seed in seeds
    )
    models = run_concurrently(
        spark, *(partial(estimator.fit, features_df) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    if best_model.summary.numIter >= MAX_ITERATIONS:
        raise RuntimeError(
            f"k-means did not converge within {MAX_ITERATIONS} iterations"
        )
    return best_model.transform(features_df).select(
        "user_id", *PATTERN_FEATURES, F.col("prediction").alias("cluster")
    )


def work_patterns(tables: Tables, year: Period) -> DataFrame:
    """Compute the four features per employee. Monthly bitmaps deduplicate days across projects."""
    member_months = (
        filter_by_period(tables.entries, year)
        .filter(F.col("task_seconds") > 0)
        .groupBy(*MEMBER_KEY, F.month("task_date").alias("month"))
        .agg(
            F.bit_or(F.expr("shiftleft(1L, day(task_date))")).alias("days"),
            F.count("*").alias("entries"),
            F.sum("task_seconds").alias("seconds"),
            sum_if(is_weekend(), "task_seconds").alias("weekend"),
        )
    )
    days_worked = F.sum(F.bit_count("days"))
    total_seconds = F.sum("seconds")
    user_features = (
        member_months.join(select_project_flags(tables.projects), "project_id", "left")
        .groupBy("user_id", "month")
        .agg(
            F.bit_or("days").alias("days"),
            *(F.sum(name).alias(name) for name in ("entries", "seconds", "weekend")),
            sum_if(is_flag_set("billable"), "seconds").alias("billed"),
        )
        .groupBy("user_id")
        .agg(
            (total_seconds / (days_worked * SECONDS_PER_HOUR)).alias("hours_per_day"),
            (F.sum("entries") / days_worked).alias("entries_per_day"),
            (zero_if_null(F.sum("billed")) / total_seconds).alias("billable_share"),
            (zero_if_null(F.sum("weekend")) / total_seconds).alias("weekend_share"),
        )
    )
    return filter_by_users(user_features, tables.users)


def _standardize_features(patterns: DataFrame) -> list[Column]:
    """Return the non-constant features, scaled to zero mean and unit variance."""
    feature_stats = patterns.agg(
        *(
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
            for name in PATTERN_FEATURES
        )
    ).first()
    return [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in zip(PATTERN_FEATURES, feature_stats)
        if has_variance
    ]

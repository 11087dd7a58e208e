"""Suggested hourly rates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.chance import hash_to_bucket
from hourbook.functions.measures import zero_if_null, safe_ratio
from hourbook.functions.text import classification_label
from hourbook.operators.aggregates import deduplicate_assignments
from hourbook.operators.filters import filter_billable_projects
from hourbook.operators.skew import lookup_join
from hourbook.schemas import MEMBER_KEY
from hourbook.sources.tables import Source, Tables, open_tables
from hourbook.workspace import materialize

NUM_FOLDS = 5

# Store log rates as fixed-point integers so that sums do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000

# Effects in fitting order, as (grouping columns, shrinkage). Shrinkage is a pseudo-count of
# zero-effect observations. The user effect is fitted twice because project effects confound it.
_EFFECTS = (
    (["classification", "price_band"], 10.0),
    (["user_id"], 0.2),
    (["project_id"], 0.5),
    (["user_id"], 0.2),
)


def suggest_hourly_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest a rate for each billable assignment, to impute missing rates and spot outliers.

    A rate is modelled as a baseline rate times project type, user and project effects. Predictions
    are out-of-fold, so a member's own rate never leaks into its suggestion. The models for all
    folds are fitted in parallel.
    """
    members = materialize(_build_member_features(open_tables(spark, source)))
    model_ids = F.explode(F.lit(list(range(NUM_FOLDS))))
    estimates = members.withColumn("model", model_ids).withColumn(
        "estimate", _baseline_log_rate(members)
    )
    for step, (group_cols, shrinkage) in enumerate(_EFFECTS):
        estimates = _add_effect(
            materialize(estimates) if step else estimates, group_cols, shrinkage
        )
    return estimates.filter("model = fold").select(
        *MEMBER_KEY,
        "known_rate",
        F.exp(F.col("estimate") / _FIXED_POINT_SCALE).alias("suggested_rate"),
    )


def _build_member_features(tables: Tables) -> DataFrame:
    rate = F.col("hourly_rate")
    members = deduplicate_assignments(
        tables.mapping.withColumn("hourly_rate", F.when(rate > 0, rate))
    )
    price_band = F.floor(F.log(safe_ratio("budget", "total_hours")) * 4)
    return members.join(filter_billable_projects(tables.projects), "project_id").select(
        *MEMBER_KEY,
        hash_to_bucket(NUM_FOLDS, *MEMBER_KEY).alias("fold"),
        rate.alias("known_rate"),
        F.round(F.log(rate) * _FIXED_POINT_SCALE).cast("long").alias("log_rate"),
        classification_label().alias("classification"),
        zero_if_null(price_band).alias("price_band"),
    )


def _baseline_log_rate(members: DataFrame) -> Column:
    """Return the out-of-fold mean log rate, falling back to the leave-one-out mean."""
    agg_exprs = F.sum("log_rate").alias("total"), F.count("*").alias("rated")
    fold_stats = (
        members.dropna(subset="log_rate").groupBy("fold").agg(*agg_exprs).collect()
    )

    total = sum(row.total for row in fold_stats)
    num_rated = sum(row.rated for row in fold_stats)
    mean = safe_ratio(
        total - zero_if_null("log_rate"),
        num_rated - F.isnotnull("log_rate").cast("int"),
    )
    for model_id in range(NUM_FOLDS):
        if train_folds := [row for row in fold_stats if row.fold != model_id]:
            train_mean = sum(row.total for row in train_folds) / sum(
                row.rated for row in train_folds
            )
            mean = F.when(F.col("model") == model_id, train_mean).otherwise(mean)
    return mean


def _add_effect(
    estimates: DataFrame, group_cols: list[str], shrinkage: float
) -> DataFrame:
    """Adjust each estimate by the regularized mean training residual for its model and group."""
    residual = F.round(F.col("log_rate") - F.col("estimate")).cast("long")
    effects = (
        estimates.filter("model != fold")
        .groupBy("model", *group_cols)
        .agg((F.sum(residual) / (F.count(residual) + shrinkage)).alias("effect"))
    )
    return (
        lookup_join(estimates, effects, ["model", *group_cols], "left")
        .withColumn("estimate", F.col("estimate") + zero_if_null("effect"))
        .drop("effect")
    )

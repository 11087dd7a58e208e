"""Early prediction of projects that will exceed their planned hours."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.measures import zero_if_null, safe_ratio, sum_if
from hourbook.functions.text import classification_label
from hourbook.models.features import clamp, feature_vector, planned_days
from hourbook.operators.filters import is_flag_set, filter_planned_projects
from hourbook.parameters import DateLike, Period, parse_date
from hourbook.sources.tables import Source, Tables, open_tables
from hourbook.workspace import materialize

EARLY_DAYS = 30
CLASSIFICATION_BUCKETS = 32


def predict_project_overrun(
    spark: SparkSession,
    source: Source,
    *,
    started_from: DateLike = date(2023, 1, 1),
    started_through: DateLike = date(2024, 12, 1),
    finished_before: DateLike = date(2024, 7, 1),
) -> DataFrame:
    """Predict the probability of a project exceeding its planned hours, 30 days after it starts.

    Trains a logistic regression on planned projects that ended before ``finished_before`` and
    scores the rest. Features use only project attributes and the first 30 days; ``overran`` is the
    observed outcome to date. If the training set has fewer than two classes, the risk falls back
    to the smoothed base rate.
    """
    start_period = Period.parse(started_from, started_through)
    is_finished = (
        F.col("end_date") < parse_date(finished_before, "finished_before")
    ).eqNullSafe(True)
    projects = materialize(
        _compute_early_progress(open_tables(spark, source), start_period)
    )
    projects = projects.withColumn("features", feature_vector(_feature_columns()))
    train_df = projects.filter(is_finished).withColumn(
        "label", F.col("overran").cast("double")
    )
    scoring_df = projects.filter(~is_finished)

    num_examples, num_overruns = train_df.agg(
        F.count("*"), F.count_if("overran")
    ).first()
    if 0 < num_overruns < num_examples:
        # Regularization equals a fixed number of examples, so it weakens as the training set grows.
        model = LogisticRegression(regParam=10 / num_examples, tol=1e-4).fit(train_df)
        scoring_df = model.transform(scoring_df)
        risk = vector_to_array(F.col("probability"))[1]
    else:
        risk = F.lit((num_overruns + 1) / (num_examples + 2))
    return scoring_df.select("project_id", "overran", risk.alias("risk"))


def _compute_early_progress(tables: Tables, start_period: Period) -> DataFrame:
    eligible_projects = filter_planned_projects(tables.projects).filter(
        F.col("start_date").between(start_period.start, start_period.end)
    )
    daily_totals = tables.entries.groupBy("project_id", "task_date").agg(
        F.sum("task_seconds").alias("seconds"), F.count("*").alias("entries")
    )
    age_days = F.datediff("task_date", "start_date")
    is_early = age_days < EARLY_DAYS
    progress = (
        daily_totals.join(
            eligible_projects.select("project_id", "start_date"), "project_id"
        )
        .groupBy("project_id")
        .agg(
            F.sum("seconds").alias("all_seconds"),
            sum_if(is_early, "seconds").alias("early_seconds"),
            sum_if(is_early & (age_days >= EARLY_DAYS // 2), "seconds").alias(
                "latter_seconds"
            ),
            sum_if(is_early, "entries").alias("early_entries"),
            F.count_if(is_early).alias("early_days"),
        )
    )
    return (
        eligible_projects.join(progress, "project_id", "left")
        .withColumn("overran", zero_if_null("all_seconds") > F.col("planned_seconds"))
        .drop("all_seconds", "project_name", "sow_id")
    )


def _feature_columns() -> list[Column]:
    """Return the features, chiefly the projected share of planned hours at the early burn rate."""
    duration_days = F.coalesce(
        F.when(planned_days() < 3650, planned_days()), F.lit(365)
    )
    early_usage = zero_if_null("early_seconds") / F.col("planned_seconds")
    projected_usage = early_usage * duration_days / EARLY_DAYS
    bucket = F.pmod(F.hash(classification_label()), F.lit(CLASSIFICATION_BUCKETS))
    return [
        clamp(projected_usage, 0, 3),
        F.log(clamp(projected_usage, 0.1, 10)),
        clamp(early_usage, 0, 2),
        clamp(safe_ratio("latter_seconds", "early_seconds"), 0, 1),
        F.log1p("early_entries"),
        F.col("early_days"),
        F.log(duration_days),
        F.log("total_hours"),
        is_flag_set("billable"),
        *(bucket == n for n in range(CLASSIFICATION_BUCKETS)),
    ]

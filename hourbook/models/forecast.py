"""Weekly hours forecast for active projects."""

from datetime import date, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.measures import SECONDS_PER_HOUR, zero_if_null, sum_if
from hourbook.models.features import clamp, feature_vector
from hourbook.operators.aggregates import sum_task_seconds
from hourbook.parameters import DateLike, parse_date
from hourbook.sources.tables import Source, Tables, open_tables
from hourbook.workspace import materialize

HORIZON_WEEKS = 4

# Ridge penalty on deviations from the baseline, equivalent to about ten weeks of history.
BASELINE_SHRINKAGE = 1.0


def forecast_project_hours(
    spark: SparkSession, source: Source, *, cutoff: DateLike = date(2024, 12, 2)
) -> DataFrame:
    """Forecast each active project's hours for the four weeks starting at the cutoff.

    A project is active if it has an entry in the preceding four weeks. ``baseline_hours`` is its
    weekly mean over that window; ``actual_hours`` holds the observed hours for evaluation. A single
    linear model for all projects is trained on residuals from the baseline, using rolling origins
    over the full history. Entries on or after the cutoff are excluded from training. With less
    history, the forecast shrinks toward the baseline.
    """
    cutoff_date = parse_date(cutoff, "cutoff")
    feature_cols = _feature_columns()
    examples = materialize(
        _build_forecast_examples(open_tables(spark, source), cutoff_date)
    )
    examples = examples.withColumn("features", feature_vector(feature_cols))
    train_df = examples.filter(F.col("origin") < 0).select(
        "features",
        (F.col("actual_hours") - F.col("baseline_hours")).alias("label"),
        # Errors scale with project size, so large projects would dominate an unweighted fit.
        (1 / F.pow(F.abs("baseline_hours") + F.abs("last_hours") + 40, 2)).alias(
            "weight"
        ),
    )
    # Encode the penalty as one synthetic row per feature so its weight is independent of data size.
    one_hot = [(F.col("id") == index) for index in range(len(feature_cols))]
    penalty_df = spark.range(0, len(feature_cols), 1, 1).select(
        feature_vector(one_hot), F.lit(0.0), F.lit(BASELINE_SHRINKAGE)
    )
    estimator = LinearRegression(
        weightCol="weight", solver="normal", fitIntercept=False
    )
    predictions = estimator.fit(train_df.union(penalty_df)).transform(
        examples.filter(F.col("origin") == 0)
    )
    predicted_hours = F.col("baseline_hours") + F.col("prediction")
    forecast = F.greatest(predicted_hours, F.lit(0.0)).alias("forecast_hours")
    return predictions.select(
        "project_id", "week_start", "baseline_hours", "actual_hours", forecast
    )


def _build_forecast_examples(tables: Tables, cutoff: date) -> DataFrame:
    """Build one row per project, forecast origin (week offset from the cutoff) and horizon week.

    Origins are four weeks apart, so the last training horizon ends where the forecast begins.
    """
    entries = tables.entries.filter(
        F.col("task_date") < cutoff + timedelta(weeks=HORIZON_WEEKS)
    )
    week = F.floor(F.datediff("task_date", F.lit(cutoff)) / 7).alias("week")
    week_origin = F.floor(F.col("week") / HORIZON_WEEKS) * HORIZON_WEEKS
    offset = F.col("week") - F.col("origin")

    def sum_hours_if(condition: Column) -> Column:
        return zero_if_null(sum_if(condition, "task_seconds")) / SECONDS_PER_HOUR

    week_start = F.date_add(
        F.lit(cutoff), ((F.col("origin") + F.col("ahead")) * 7).cast("int")
    )
    return (
        sum_task_seconds(entries, "project_id", week)
        .withColumn(
            "origin", F.explode(F.array(week_origin, week_origin + HORIZON_WEEKS))
        )
        .filter(F.col("origin") <= 0)
        .groupBy("project_id", "origin")
        .agg(
            F.count_if(offset < 0).alias("weeks_booked"),
            (sum_hours_if(offset < 0) / HORIZON_WEEKS).alias("baseline_hours"),
            sum_hours_if(offset == -1).alias("last_hours"),
            F.array(
                *(sum_hours_if(offset == step) for step in range(HORIZON_WEEKS))
            ).alias("actuals"),
        )
        .filter(F.col("weeks_booked") > 0)
        .join(tables.projects.select("project_id", "end_date"), "project_id")
        .select("*", F.posexplode("actuals").alias("ahead", "actual_hours"))
        .withColumn("week_start", week_start)
        .drop("actuals")
    )


def _feature_columns() -> list[Column]:
    """Return interaction terms between three recent burn rates and the week's project phase."""
    days_to_end = F.datediff("end_date", "week_start") + 1
    active_share = F.coalesce(clamp(days_to_end / 5, 0, 1), F.lit(1.0))
    overdue = zero_if_null((days_to_end + F.col("ahead") * 7 <= 0).cast("int"))
    just_ended = (1 - active_share) * (days_to_end > -7).cast("int")
    phases = (
        active_share,
        active_share * F.col("ahead"),
        1 - active_share,
        just_ended,
        overdue,
    )
    steady_rate = F.when(
        F.col("weeks_booked") == HORIZON_WEEKS, F.col("baseline_hours")
    )
    burn_rates = (F.col("baseline_hours"), F.col("last_hours"), steady_rate)
    return [rate * phase for rate in burn_rates for phase in phases]

"""Effective-dated hourly rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourbook.schemas import MEMBER_KEY


def get_latest_daily_rates(rate_changes: DataFrame) -> DataFrame:
    """Return the latest recorded rate for each member and effective date.

    A null rate clears the previous rate. With at most one row per day, a member's history is
    bounded by the number of calendar days and fits safely in a window partition.
    """
    return (
        rate_changes.dropna(subset=[*MEMBER_KEY, "effective_date"])
        .groupBy(*MEMBER_KEY, "effective_date")
        .agg(F.max_by("hourly_rate", "change_id").alias("hourly_rate"))
    )


def with_effective_rate(member_days: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the ``hourly_rate`` in effect on each date. Rows must be unique per member and date.

    This is an as-of join. Days and rate changes are unioned and the latest rate is forward-filled
    per member, so each day matches at most one rate.
    """
    # The struct distinguishes a cleared (null) rate, which must be forward-filled, from no change.
    rate_events = rates.select(
        *MEMBER_KEY,
        F.col("effective_date").alias("task_date"),
        F.struct("hourly_rate").alias("_set")
    )
    as_of_window = (
        Window.partitionBy(*MEMBER_KEY)
        .orderBy("task_date", F.isnull("_set"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        member_days.unionByName(rate_events, allowMissingColumns=True)
        .withColumn(
            "hourly_rate",
            F.last("_set", ignorenulls=True).over(as_of_window)["hourly_rate"],
        )
        .filter(F.isnull("_set"))
        .drop("_set")
    )

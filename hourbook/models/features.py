"""Feature engineering helpers shared by the models."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.session import shuffle_partitions

ROWS_PER_TRAINING_TASK = 25_000


def feature_vector(columns: Sequence[Column], fill_value: float = 0.0) -> Column:
    """Assemble columns into an MLlib ``features`` vector, replacing nulls with ``fill_value``."""
    filled = (
        F.coalesce(column.cast("double"), F.lit(fill_value)) for column in columns
    )
    return array_to_vector(F.array(*filled)).alias("features")


def repartition_and_sort(materialized_df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` and sort each partition by it.

    MLlib samples rows by position, so this keeps training reproducible, even after executor loss.
    """
    target_partitions = materialized_df.count() // ROWS_PER_TRAINING_TASK + 2
    num_partitions = min(
        target_partitions, shuffle_partitions(materialized_df.sparkSession)
    )
    return materialized_df.repartition(num_partitions, key).sortWithinPartitions(key)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def planned_days() -> Column:
    """Return a project's planned duration in days, or null if its dates are missing or reversed."""
    days = F.datediff("end_date", "start_date") + 1
    return F.when(days > 0, days)

"""Transformations for the timesheet change data capture (CDC) feed.

An insert adds its new values, a delete removes its old values, and an update does both. Other
operations are ignored, as are old values on an insert and new values on a delete.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.functions.durations import duration_seconds
from hourbook.functions.measures import zero_if_null
from hourbook.schemas import ENTRY_COLUMNS

OPERATIONS = ("insert", "update", "delete")


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Drop unsupported operations and duplicate changes.

    Redeliveries are identical rows, so partial aggregation reduces them before the shuffle.
    """
    return changes.filter(F.col("op").isin(*OPERATIONS)).distinct()


def entry_struct(prefix: str) -> Column:
    """Pack a change's ``old`` or ``new`` values into a struct for null-safe comparison."""
    fields = ", ".join(f"{prefix}_{name} AS {name}" for name in ENTRY_COLUMNS)
    return F.expr(f"struct({fields})")


def explode_changes(changes: DataFrame) -> DataFrame:
    """Explode each change into one row per added or removed entry, keeping its metadata columns.

    ``copies`` is 1 for an addition and -1 for a removal. ``net_seconds`` is the entry's duration
    with that sign, or 0 if the duration is missing or malformed.
    """
    op = F.col("op")
    signs = (
        F.when(op == "insert", F.lit([1]))
        .when(op == "update", F.lit([1, -1]))
        .when(op == "delete", F.lit([-1]))
    )
    entry = F.when(F.col("copies") == 1, entry_struct("new")).otherwise(
        entry_struct("old")
    )
    metadata_cols = [
        name for name in changes.columns if not name.startswith(("old_", "new_"))
    ]
    return (
        changes.withColumn("copies", F.explode(signs))
        .withColumn("entry", entry)
        .select(*metadata_cols, "entry.*", "copies")
        .withColumn(
            "net_seconds",
            zero_if_null(duration_seconds("task_hours")) * F.col("copies"),
        )
    )


def sum_net_copies(*dfs: DataFrame) -> DataFrame:
    """Sum ``copies`` per distinct entry across DataFrames. The sum may be zero or negative."""
    combined, *others = (df.select(*ENTRY_COLUMNS, "copies") for df in dfs)
    for other in others:
        combined = combined.unionByName(other)
    return combined.groupBy(*ENTRY_COLUMNS).agg(F.sum("copies").alias("copies"))

"""Running aggregates and rankings that avoid shuffling an entire group to a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourbook.workspace import materialize


def with_running_aggregate(
    df: DataFrame,
    value_col: str,
    output_col: str,
    *,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    combine: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add ``output_col``: the aggregate of ``value_col`` over the group through the current row.

    Equivalent to a cumulative window, but scales to groups of any size or a whole table. Rows are
    range-partitioned, and each partition is seeded with the aggregate of the preceding ones, so the
    only group-wide step processes one row per partition. ``combine`` must be associative, like sum,
    min and max, and ``order`` must have no ties within a group.
    """
    # Range boundaries are sampled. Materialize so both branches below see the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumns(
            {"_range": F.spark_partition_id(), "_is_row": F.lit(True)}
        )
    )
    preceding_window = (
        Window.partitionBy(*by, "_is_row")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        partitioned.groupBy(*by, "_is_row", "_range")
        .agg(combine(value_col).alias(value_col))
        .withColumns(
            {
                value_col: combine(value_col).over(preceding_window),
                "_is_row": F.lit(False),
            }
        )
        .filter(F.isnotnull(value_col))
    )
    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy("_is_row", *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(output_col, combine(value_col).over(running_window))
        .filter("_is_row")
        .drop("_range", "_is_row")
    )


def top_n_per_group(
    df: DataFrame,
    n: int,
    rank_col: str,
    *,
    by: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Keep the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the row number limit before the shuffle, so each task emits at most ``n``
    rows per group. This holds for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)

"""Transformations that preserve parallelism under data skew.

Jobs first pre-aggregate to a fine grain, such as project and employee, which reduces repeated rows
before any shuffle. These operators handle the remaining skew from hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.functions.chance import hash_to_bucket
from hourbook.session import shuffle_partitions

# Per-task limits: copies generated from one row, and rows read from one side of one join key.
COPIES_PER_BLOCK = 10_000
ROWS_PER_JOIN_BLOCK = 256


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a derived lookup with one row per key, allowing hot keys to be split.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle. An aggregate or join on the same key is already partitioned and is not
    reshuffled, which would leave the hot key in a single task. Repartitioning that side by a
    different hash forces the shuffle. A table that is only scanned and filtered does not need this.
    """
    join_keys = [on] if isinstance(on, str) else on
    return facts.join(lookup.repartition(F.xxhash64(*join_keys)), join_keys, how)


def blocked_join(
    left: DataFrame, right: DataFrame, key: str, key_rows: str, spread_by: str
) -> DataFrame:
    """Perform a salted many-to-many join, distributing a large result across tasks.

    Both sides must have the column ``key_rows``, the row count for the key. Left rows are salted
    into blocks by hashing ``spread_by``, and right rows are replicated to every block of their key.
    """
    num_blocks = F.ceil(F.col(key_rows) / ROWS_PER_JOIN_BLOCK).cast("int")
    salted = left.withColumn("_block", hash_to_bucket(num_blocks, spread_by))
    replicated = right.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    ).drop(key_rows)
    # Set the partition count explicitly, or AQE would coalesce these small input partitions.
    num_partitions = shuffle_partitions(left.sparkSession)
    join_keys = [key, "_block"]
    return (
        salted.repartition(num_partitions, *join_keys)
        .join(replicated.hint("merge"), join_keys)
        .drop("_block")
    )


def with_group_total(df: DataFrame, key: str, value_col: str, name: str) -> DataFrame:
    """Add a column ``name`` with the sum of ``value_col`` over all rows with the same key.

    Aggregates and joins the totals back, because a window would shuffle each group to one task.
    """
    return lookup_join(df, df.groupBy(key).agg(F.sum(value_col).alias(name)), key)


def replicate_rows(df: DataFrame, copies: str) -> DataFrame:
    """Replicate each row by the count in column ``copies``, numbering from 1 in ``copy_no``.

    The copies are first split into blocks, which are distributed across all tasks. The split takes
    two steps to keep arrays small, even for trillions of copies.
    """
    count = F.col(copies)
    start = F.col("copy_no")
    block_size = COPIES_PER_BLOCK

    def explode_range(span: int, step: int) -> Column:
        return F.explode(
            F.sequence(start, F.least(start + (span - 1), count), F.lit(step))
        )

    return (
        df.filter(count > 0)
        .withColumn(
            "copy_no",
            F.explode(F.sequence(F.lit(1), count.cast("long"), F.lit(block_size**2))),
        )
        .withColumn("copy_no", explode_range(block_size**2, block_size))
        .repartition(shuffle_partitions(df.sparkSession), *df.columns, "copy_no")
        .withColumn("copy_no", explode_range(block_size, 1))
    )

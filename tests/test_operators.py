"""Tests that skew-handling operators match standard Spark results and balance partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hourbook.operators import bloom, skew
from hourbook.operators.ordering import with_running_aggregate, top_n_per_group
from tests.comparison import count_rows_as_text, executed_plan


def make_skewed_df(spark, num_rows):
    """Build a DataFrame in which half the rows have key 0 and some have a null key."""
    return spark.range(0, num_rows, 1, 8).selectExpr(
        "id",
        "if(id % 2 = 0, 0, nullif(id % 23, 5)) AS key",
        "nullif(hash(id) % 9, 0) AS value",
    )


def largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("combine", "by"), [(F.sum, ["key"]), (F.min, ["key"]), (F.sum, [])]
)
def test_running_aggregate_matches_cumulative_window(
    spark, many_partitions, combine, by
):
    df = make_skewed_df(spark, 600)
    result = with_running_aggregate(
        df, "value", "so_far", by=by, order=[F.desc("id")], combine=combine
    )
    window = Window.partitionBy(*by).orderBy(F.desc("id"))
    assert count_rows_as_text(result) == count_rows_as_text(
        df.withColumn("so_far", combine("value").over(window))
    )


def test_running_aggregate_splits_single_group_across_partitions(
    spark, many_partitions, settings
):
    settings({"spark.sql.shuffle.partitions": "16"})
    hot_key_df = make_skewed_df(spark, 4000).filter("key = 0")
    result = with_running_aggregate(
        hot_key_df, "id", "so_far", by=["key"], order=["id"]
    )
    assert largest_partition_fraction(result.filter("so_far >= 0")) < 0.3


def test_top_n_applies_limit_before_shuffle(spark):
    result = top_n_per_group(
        make_skewed_df(spark, 1000), 2, "place", by=["key"], order=[F.desc("id")]
    )
    assert [(row.place, row.id) for row in result.collect() if row.key == 0] == [
        (1, 998),
        (2, 996),
    ]
    assert "row_number(), 2, Partial" in executed_plan(result)


def test_group_total_uses_aqe_skew_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = make_skewed_df(spark, 20_000)
    result = skew.with_group_total(df, "key", "value", "total")
    expected = df.withColumn("total", F.sum("value").over(Window.partitionBy("key")))
    assert count_rows_as_text(result) == count_rows_as_text(
        expected.dropna(subset="key").select(*result.columns)
    )
    assert "skew=true" in executed_plan(result)


@pytest.mark.parametrize("most_bytes", [bloom.MAX_FILTER_BYTES, 8])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, most_bytes
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", most_bytes)
    df = make_skewed_df(spark, 30_000)
    keys_df = df.filter("id % 31 = 0")
    matched_df = df.filter(bloom.bloom_might_contain(keys_df))
    assert keys_df.exceptAll(matched_df).isEmpty()
    assert most_bytes == 8 or matched_df.count() < keys_df.count() + 1500


@pytest.mark.parametrize("most_words", [bloom.MAX_FILTER_WORDS, 1])
def test_flag_possible_matches_flags_all_keys_and_preserves_rows(
    spark, monkeypatch, most_words
):
    monkeypatch.setattr(bloom, "MAX_FILTER_WORDS", most_words)
    df = make_skewed_df(spark, 30_000).union(
        spark.sql("VALUES (NULL, NULL, NULL), (NULL, NULL, NULL)")
    )
    keys_df = df.filter("id % 31 = 0 OR id IS NULL")
    flagged_df = bloom.flag_possible_matches(df, keys_df, "flag")
    matched_df, unmatched_df = (
        flagged_df.filter(predicate).drop("flag") for predicate in ("flag", "NOT flag")
    )
    assert count_rows_as_text(matched_df) + count_rows_as_text(
        unmatched_df
    ) == count_rows_as_text(df)
    assert keys_df.exceptAll(matched_df).isEmpty()
    assert most_words == 1 or matched_df.count() < keys_df.count() + 300
    assert (
        bloom.flag_possible_matches(df, keys_df.limit(0), "flag")
        .filter("flag")
        .isEmpty()
    )


def test_blocked_join_matches_inner_join_and_balances_partitions(
    spark, settings, monkeypatch
):
    settings({"spark.sql.shuffle.partitions": "16"})
    monkeypatch.setattr(skew, "ROWS_PER_JOIN_BLOCK", 4)
    left = make_skewed_df(spark, 200).select(
        "key", "id", F.expr("count(*) OVER (PARTITION BY key) AS n")
    )
    right = left.withColumnRenamed("id", "other")
    result = skew.blocked_join(left, right, "key", key_rows="n", spread_by="id")
    assert count_rows_as_text(result) == count_rows_as_text(
        left.join(right.drop("n"), "key")
    )
    assert largest_partition_fraction(result) < 0.3


def test_replicate_rows_numbers_copies_and_balances_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "COPIES_PER_BLOCK", 10)
    counts = [-1, 0, 1, 10, 11, 100, 101, 1234]
    result = skew.replicate_rows(
        spark.createDataFrame([(n,) for n in counts], "n long"), "n"
    )
    assert sorted(result.collect()) == [
        (n, copy) for n in counts for copy in range(1, n + 1)
    ]
    assert largest_partition_fraction(result) < 0.4

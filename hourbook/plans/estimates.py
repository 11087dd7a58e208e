"""Approximate aggregations and sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.chance import hash_to_fraction
from hourbook.functions.dates import enclosing_periods, month_start
from hourbook.functions.text import classification_label
from hourbook.operators.aggregates import aggregate_member_activity
from hourbook.operators.bloom import bloom_might_contain
from hourbook.operators.filters import filter_billable_projects
from hourbook.operators.joins import filter_by_projects
from hourbook.operators.ordering import top_n_per_group
from hourbook.parameters import require_positive
from hourbook.schemas import MEMBER_KEY
from hourbook.sinks.table import StoredTable
from hourbook.sources.tables import Source, Tables, open_tables
from hourbook.workspace import output_root

# 2^15 registers make a sketch of at most 16 KiB with a standard error of about 0.6%.
SKETCH_BITS = 15

# The reciprocal of a quantile's maximum relative rank error.
QUANTILE_ACCURACY = 1000


def build_headcount_sketches(tables: Tables) -> DataFrame:
    """Build a HyperLogLog sketch of user ids and count entries per classification and month."""
    entries = tables.entries.dropna(subset=["user_id", "task_date"])
    projects = tables.projects.select(
        "project_id", classification_label().alias("classification")
    )
    return (
        aggregate_member_activity(entries, month_start().alias("month"))
        .join(projects, "project_id")
        .groupBy("classification", "month")
        .agg(
            F.sum("entries").alias("entries"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per month, year and all time by merging the monthly sketches."""
    return (
        sketches.withColumn("period", F.explode(enclosing_periods("month")))
        .groupBy("classification", "period")
        .agg(
            F.sum("entries").alias("entries"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_employees"),
        )
    )


def approx_headcount_rollup(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write monthly sketches, then estimate headcount per classification from the stored table."""
    table = StoredTable(spark, f"{output_root(spark, output)}/headcount_sketches")
    table.replace(build_headcount_sketches(open_tables(spark, source)))
    return roll_up_sketches(table.read())


def approx_duration_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the maximum entry duration per project.

    Each quantile is an observed duration with a rank error of at most 0.1% of the project's entries.
    """
    tables = open_tables(spark, source)
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "task_seconds", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    project_stats = tables.entries.groupBy("project_id").agg(
        F.count("task_seconds").alias("entries"),
        *(
            quantiles[i].alias(f"p{percentile}_seconds")
            for i, percentile in enumerate(percentiles)
        ),
        F.max("task_seconds").alias("max_seconds"),
    )
    return filter_by_projects(
        project_stats.filter(F.col("entries") > 0), tables.projects
    )


def billing_audit_sample(
    spark: SparkSession, source: Source, *, per_project: int = 20, seed: int = 42
) -> DataFrame:
    """Draw a deterministic sample of entries, stratified by billable project, with sampling weights.

    Each entry with a valid duration gets a pseudorandom sampling key, and the lowest keys per project
    are selected. Keys are hashed from the entry and the seed, so row order and task retries cannot
    change the sample. Duplicate entries are sampled separately, each with its own key.
    """
    require_positive(per_project=per_project)
    tables = open_tables(spark, source)
    entry_cols = [*MEMBER_KEY, "task_date", "task_seconds"]
    billable_projects = filter_billable_projects(tables.projects).select("project_id")
    entry_counts = (
        tables.entries.dropna(subset="project_id")
        .filter(bloom_might_contain(billable_projects))
        .groupBy(*entry_cols)
        .agg(F.count("task_seconds").alias("copies"))
        .filter(F.col("copies") > 0)
    )
    population_sizes = entry_counts.groupBy("project_id").agg(
        F.sum("copies").alias("population")
    )
    ranks = F.sequence(F.lit(1), F.least("copies", F.lit(per_project)).cast("int"))
    candidates = entry_counts.withColumn("rank", F.explode(ranks)).withColumn(
        "ticket", _sampling_key(entry_cols, seed)
    )
    sampled_entries = top_n_per_group(
        candidates,
        per_project,
        "draw",
        by=["project_id"],
        order=["ticket", *entry_cols[1:]],
    )
    weight = F.col("population") / F.least("population", F.lit(per_project))
    return sampled_entries.join(
        filter_by_projects(population_sizes, billable_projects), "project_id"
    ).select(
        "project_id", "draw", *entry_cols[1:], "population", weight.alias("weight")
    )


def _sampling_key(entry_cols: list[str], seed: int) -> Column:
    """Return the ``rank``-th smallest exponential sampling key among ``copies`` duplicate entries.

    The spacing between consecutive exponential order statistics is an exponential variate divided
    by the number of keys remaining. The smallest keys can therefore be computed without generating
    the rest, regardless of the number of duplicates.
    """

    def compute_spacing(rank: Column) -> Column:
        uniform_value = hash_to_fraction(F.lit(seed), *entry_cols, rank)
        return -F.log(uniform_value) / (F.col("copies") - rank + 1)

    cumulative_spacing = F.aggregate(
        F.sequence(F.lit(1), "rank"),
        F.lit(0.0),
        lambda acc, i: acc + compute_spacing(i),
    )
    return F.when(F.col("rank") == 1, compute_spacing(F.lit(1))).otherwise(
        cumulative_spacing
    )

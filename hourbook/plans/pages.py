"""Pagination of the project summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.text import collation_key
from hourbook.operators.joins import filter_by_users, count_manager_rows
from hourbook.operators.ordering import with_running_aggregate
from hourbook.operators.skew import replicate_rows
from hourbook.parameters import require_positive
from hourbook.schemas import MEMBER_KEY
from hourbook.sources.tables import Source, open_tables


def project_summary_pages(
    spark: SparkSession, source: Source, *, page_size: int = 1000
) -> DataFrame:
    """Assign row and page numbers to the project summary, ordered by project name.

    Ties are broken by ascending project id, then manager id. Duplicate mapping rows get consecutive
    positions; they are collapsed into one row with a count before the sort and expanded afterward.
    """
    require_positive(page_size=page_size)
    tables = open_tables(spark, source)
    summary_df = filter_by_users(count_manager_rows(tables.mapping), tables.users).join(
        tables.projects.select("project_id", "project_name"), "project_id"
    )
    cumulative_counts = with_running_aggregate(
        summary_df, "copies", "last", order=[collation_key("project_name"), *MEMBER_KEY]
    )
    return (
        replicate_rows(cumulative_counts, "copies")
        .withColumn("position", F.col("last") - F.col("copies") + F.col("copy_no"))
        .withColumn("page", F.expr(f"(position - 1) div {int(page_size)} + 1"))
        .select("position", "page", *MEMBER_KEY, "project_name")
    )

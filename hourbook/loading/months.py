"""The timesheet as a typed table partitioned by month.

Durations are stored in seconds, and a report on a period reads only that period's partitions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.dates import UNDATED, month_label
from hourbook.operators.filters import is_in_period
from hourbook.parameters import Period
from hourbook.sinks.table import StoredTable
from hourbook.sources.tables import Source, open_tables
from hourbook.workspace import output_root


class MonthlyEntries:
    """The ``entries_by_month`` table under ``root``. Undated entries have their own partition."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = StoredTable(
            spark, f"{root}/entries_by_month", partition_by="task_month"
        )

    def load(self, entries: DataFrame) -> None:
        """Overwrite the whole table."""
        self.table.replace(entries.withColumn("task_month", month_label()))

    def reload_month(self, entries: DataFrame, month: str) -> None:
        """Overwrite one partition (``YYYY-MM`` or ``undated``), leaving the others untouched."""
        month_entries = entries.filter(_is_in_month(month)).withColumn(
            "task_month", month_label()
        )
        self.table.replace_partitions(month_entries, {month})

    def read(self) -> DataFrame:
        """Read the entries in the format expected by ``Tables.using_entries``."""
        return self.table.read()

    def control_totals(self) -> DataFrame:
        """Return counts and sums per month for reconciliation with the source."""
        return (
            self.read()
            .groupBy(F.col("task_month").alias("month"))
            .agg(
                F.count("*").alias("entries"),
                F.count_distinct("user_id").alias("employees"),
                F.sum("task_seconds").alias("task_seconds"),
                F.sum("allocated_seconds").alias("allocated_seconds"),
            )
        )


def _is_in_month(month: str) -> Column:
    """Build a predicate on the raw date so it can be pushed down to Parquet or the database."""
    return (
        F.isnull("task_date") if month == UNDATED else is_in_period(Period.month(month))
    )


def load_timesheet_by_month(
    spark: SparkSession,
    source: Source,
    *,
    month: str = "2024-03",
    output: str | None = None,
) -> DataFrame:
    """Reload one partition of ``entries_by_month`` and return the table's control totals.

    If the table does not exist yet, all entries are loaded first.
    """
    _is_in_month(month)
    entries = open_tables(spark, source).entries
    monthly_entries = MonthlyEntries(spark, output_root(spark, output))
    if not monthly_entries.table.exists:
        monthly_entries.load(entries)
    monthly_entries.reload_month(entries, month)
    return monthly_entries.control_totals()

"""A common interface to the input tables across all source types."""

from collections.abc import Callable, Mapping
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from hourbook.functions.durations import duration_seconds
from hourbook.schemas import SCHEMAS, conform_to_schema
from hourbook.session import SKEW_SETTINGS, set_defaults
from hourbook.sources.extracts import ExtractSource
from hourbook.sources.jdbc import Database


def with_duration_seconds(timesheet_df: DataFrame) -> DataFrame:
    """Add both durations of each entry as ``task_seconds`` and ``allocated_seconds``."""
    return timesheet_df.withColumns(
        {
            "task_seconds": duration_seconds("task_hours"),
            "allocated_seconds": duration_seconds("calc_allocated_hours"),
        }
    )


def _table_property(name: str) -> property:
    return property(lambda tables: tables.table(name), doc=f"The table ``{name}``.")


class Tables:
    """The input tables, conformed to their declared schemas and opened lazily on first access."""

    users = _table_property("user_details")
    projects = _table_property("project_details")
    mapping = _table_property("project_user_mapping")
    timesheet = _table_property("timesheet")
    changes = _table_property("timesheet_changes")
    uploads = _table_property("timesheet_uploads")
    rate_changes = _table_property("rate_changes")
    requests = _table_property("report_requests")

    def __init__(
        self,
        read_table: Callable[[str], DataFrame],
        extracts: ExtractSource | None = None,
    ) -> None:
        self.extracts = extracts
        self.table = cache(
            lambda name: conform_to_schema(read_table(name), SCHEMAS[name], name)
        )

    def complete(self, name: str) -> DataFrame:
        """Like ``table``, but also validate that every file contains all columns.

        This scans every column, so use it where spurious nulls would permanently corrupt output.
        """
        if self.extracts is None:
            return self.table(name)
        return self.extracts.read_complete(name, SCHEMAS[name])

    @cached_property
    def entries(self) -> DataFrame:
        """The timesheet with its durations in seconds."""
        return with_duration_seconds(self.timesheet)

    def using_entries(self, entries_df: DataFrame) -> "Tables":
        """Return a copy whose timesheet is ``entries_df``, with durations already in seconds."""
        tables = Tables(
            lambda name: entries_df if name == "timesheet" else self.table(name)
        )
        tables.entries = entries_df
        return tables


Source = str | Database | Mapping[str, DataFrame] | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a job's input: a folder of extracts, a database, or DataFrames by table name."""
    set_defaults(spark, SKEW_SETTINGS)
    if isinstance(source, Tables):
        return source
    if isinstance(source, Database):
        return Tables(lambda name: source.read_table(spark, name))
    if isinstance(source, Mapping):
        return Tables(source.__getitem__)
    extracts = ExtractSource(spark, source)
    return Tables(extracts.read_table, extracts)

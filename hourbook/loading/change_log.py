"""A log of received timesheet changes, with tracking of which ones a table has applied."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.operators.changes import deduplicate_changes
from hourbook.sinks.table import KeyedTable, StoredTable


@dataclass(frozen=True)
class PendingChanges:
    """Logged changes not yet applied to a table, and the days on which they were made.

    ``progress`` must be written to the table's notes in the same commit that applies the changes.
    A restarted job then sees them as pending only if it was interrupted before that commit.
    """

    changes: DataFrame
    days: set[date]
    progress: dict[str, int]


class ChangeLog:
    """A deduplicated log of changes, partitioned by change date.

    A redelivered change keeps its original timestamp, so deduplication only reads that day's
    partition. The cost of a batch therefore scales with the days it covers rather than the size of
    the log, and there is no need for a watermark that would drop late-arriving changes.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, partition_by="change_day")

    def record(self, batch: DataFrame) -> None:
        """Append the changes in ``batch`` that are not already logged."""
        self._table.compact_partitions()
        batch = batch.withColumn("change_day", F.col("changed_at").cast("date"))
        new_changes = deduplicate_changes(batch)
        if self._table.exists:
            existing_changes = self._table.read(self._table.partitions_of(batch))
            new_changes = new_changes.join(existing_changes, "change_id", "left_anti")
        self._table.append(
            new_changes.withColumn("logged_in", F.lit(self._table.version + 1))
        )

    def days(self, after_version: int = 0) -> set[date]:
        return set(map(date.fromisoformat, self._table.partitions(after_version)))

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read all changes, or only those made on the given days."""
        return self._table.read(
            None if days is None else {day.isoformat() for day in days}
        )

    def pending_for(self, table: StoredTable | KeyedTable) -> PendingChanges:
        applied_version = table.notes.get("log_version", 0)
        days = self.days(applied_version)
        changes = self.read(days).filter(F.col("logged_in") > applied_version)
        return PendingChanges(changes, days, {"log_version": self._table.version})

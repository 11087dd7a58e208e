"""File source and trigger configuration for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from hourbook.files import Folder
from hourbook.parameters import require_positive
from hourbook.schemas import SCHEMAS
from hourbook.session import STATE_SETTINGS, using_defaults
from hourbook.sinks.versions import VersionedDestination, Manifest
from hourbook.sources.parquet import read_complete
from hourbook.sources.tables import Tables


@dataclass(frozen=True)
class Feed:
    """The input source and trigger settings of a streaming job.

    ``inbox`` is a landing folder into which fully written Parquet files are moved, under any name
    and in any subfolder that Spark does not treat as hidden. Files must match the table's declared
    schema, and each micro-batch reads at most ``files_per_batch`` of them. Without an inbox, the
    job backfills from the source table in about ``backfill_batches`` batches, and a later run can
    continue from an inbox. With ``poll_seconds`` the job runs until it is stopped; otherwise it
    ends once all available input is processed.
    """

    inbox: str | None = None
    files_per_batch: int = 1000
    poll_seconds: int | None = None
    backfill_batches: int = 3

    def __post_init__(self) -> None:
        require_positive(
            files_per_batch=self.files_per_batch, backfill_batches=self.backfill_batches
        )

    def open(
        self, spark: SparkSession, tables: Tables, name: str, folder: str
    ) -> DataFrame:
        """Open the input table ``name`` as a stream for the job whose state is in ``folder``."""
        # By default, Spark ignores files more than a week older than the newest one seen.
        reader = spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)
        if self.inbox is None:
            path, file_count = self._snapshot(spark, tables, name, folder)
            max_files = min(
                self.files_per_batch, max(file_count // self.backfill_batches, 1)
            )
            return (
                reader.schema(SCHEMAS[name])
                .options(maxFilesPerTrigger=max_files)
                .parquet(path)
            )
        if not Folder(spark, self.inbox).exists("."):
            raise FileNotFoundError(f"the inbox {self.inbox} does not exist")
        reader = reader.options(maxFilesPerTrigger=self.files_per_batch)
        return read_complete(reader, SCHEMAS[name], self.inbox)

    def run(
        self,
        stream_df: DataFrame,
        folder: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``process_batch`` with each micro-batch's new or updated rows and its batch ID.

        Delivery is at-least-once: the last batch may be replayed after a restart.
        """
        writer = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{folder}/checkpoint")
            .foreachBatch(process_batch)
        )
        if self.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.poll_seconds} seconds")
        with using_defaults(stream_df.sparkSession, STATE_SETTINGS):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _snapshot(
        self, spark: SparkSession, tables: Tables, name: str, folder: str
    ) -> tuple[str, int]:
        """Snapshot the table with its declared types and return the snapshot's path and file count.

        The snapshot holds exactly what a batch job would read, regardless of the source layout, and
        needs no shuffle. It is written only once, so a restarted job cannot reprocess the same rows
        as new data, even if the source files have since been compacted or replaced.
        """
        snapshot = VersionedDestination(spark, f"{folder}/backfill")

        def write_snapshot(subfolder: str) -> Manifest:
            records_per_file = max(
                ceil(tables.table(name).count() / self.backfill_batches), 1
            )
            writer = tables.complete(name).write.options(
                maxRecordsPerFile=records_per_file
            )
            writer.parquet(snapshot.folder.path_of(subfolder))
            file_count = sum(
                file.endswith(".parquet")
                for file in snapshot.folder.names_in(subfolder)
            )
            return {"folders": [subfolder], "files": file_count}

        if not snapshot.version:
            snapshot.publish(write_snapshot)
        return snapshot.current_folders()[0], snapshot.manifest["files"]


BACKFILL = Feed()

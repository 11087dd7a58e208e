"""Parquet tables that support atomic, incremental writes."""

from collections import Counter
from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourbook.functions.chance import DEFAULT_HASH, hash_to_bucket
from hourbook.schemas import empty_dataframe
from hourbook.session import shuffle_partitions
from hourbook.sinks.versions import VersionedDestination, Manifest, parse_folder_version

# Maximum number of writes that a table or partition may accumulate before it is compacted.
MAX_PIECES = 16

_PARTITION_COLUMN = "key_part"


class StoredTable:
    """A Parquet table, optionally partitioned by the column ``partition_by``.

    Partition values must be simple and non-null, such as months or numbers. Each write may include
    ``notes``, metadata that is committed atomically with the data. Jobs store their progress there
    so that it is always consistent with the data.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.partition_by = partition_by
        self._destination = VersionedDestination(spark, path)

    @property
    def version(self) -> int:
        """The current version, equal to the number of committed writes."""
        return self._destination.version

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def notes(self) -> dict[str, Any]:
        return self._destination.manifest["notes"] if self.exists else {}

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._destination.manifest["schema"])

    @property
    def folders(self) -> list[str]:
        """The data folders of the current version, relative to the table path."""
        return self._destination.manifest["folders"] if self.exists else []

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        schema = self.schema
        root = self._destination.folder
        selected_folders = [
            f
            for f in self.folders
            if partitions is None or _parse_partition_value(f) in partitions
        ]
        if not selected_folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", root.path)
        return reader.parquet(*map(root.path_of, selected_folders)).selectExpr(
            *schema.names
        )

    def partitions(self, written_after: int = 0) -> set[str]:
        """Return all partition values, or only those written to after the given version."""
        return {
            _parse_partition_value(f)
            for f in self.folders
            if parse_folder_version(f) > written_after
        }

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df`` as strings."""
        values_df = df.select(F.col(self.partition_by).cast("string")).distinct()
        return {value for (value,) in values_df.collect()}

    def replace(self, df: DataFrame, **notes: Any) -> None:
        self._write(self._laid_out(df), [], notes)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str], **notes: Any
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving all other partitions untouched.

        A listed partition with no rows in ``df`` is emptied. A row in an unlisted partition raises
        ``ValueError``.
        """
        self._write(
            self._laid_out(df), self._folders_outside(partitions), notes, partitions
        )

    def append(
        self,
        df: DataFrame,
        replacing: Collection[str] = (),
        keep_if: Column | None = None,
        **notes: Any,
    ) -> None:
        """Append ``df`` and drop the existing rows of the ``replacing`` partitions in one commit.

        Existing rows that match ``keep_if`` are retained and rewritten without a shuffle.
        """
        df = self._laid_out(df)
        if keep_if is not None:
            df = df.unionByName(self.read(replacing).filter(keep_if))
        self._write(df, self._folders_outside(replacing), notes)

    def pieces(self) -> Counter[str]:
        """Count the data folders in each partition, one per uncompacted write."""
        return Counter(map(_parse_partition_value, self.folders))

    def compact_partitions(self) -> None:
        """Compact the partitions that have more than ``MAX_PIECES`` data folders."""
        fragmented = {
            partition
            for partition, count in self.pieces().items()
            if count > MAX_PIECES
        }
        if fragmented:
            self.replace_partitions(self.read(fragmented), fragmented)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one file and large ones are split across tasks."""
        return (
            df if self.partition_by is None else df.hint("rebalance", self.partition_by)
        )

    def _folders_outside(self, partitions: Collection[str]) -> list[str]:
        return [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) not in partitions
        ]

    def _write(
        self,
        df: DataFrame,
        kept: list[str],
        notes: dict[str, Any],
        allowed_partitions: Collection[str] | None = None,
    ) -> None:
        if kept and (actual := df.schema.simpleString()) != (
            expected := self.schema.simpleString()
        ):
            raise ValueError(
                f"the table has the columns {expected}, but the rows have {actual}"
            )

        def write_version(folder: str) -> Manifest:
            new_folders = self._write_files(df, folder)
            if allowed_partitions is not None and (
                unexpected := set(map(_parse_partition_value, new_folders))
                - set(allowed_partitions)
            ):
                raise ValueError(
                    f"rows fall outside the partitions to replace: {sorted(unexpected)}"
                )
            return {
                "schema": df.schema.jsonValue(),
                "folders": kept + new_folders,
                "notes": {**self.notes, **notes},
            }

        self._destination.publish(write_version)

    def _write_files(self, df: DataFrame, folder: str) -> list[str]:
        root = self._destination.folder
        if self.partition_by is None:
            df.write.parquet(root.path_of(folder))
            return [folder]
        df.write.partitionBy(self.partition_by).parquet(root.path_of(folder))
        prefix = f"{self.partition_by}="
        return [
            f"{folder}/{name}"
            for name in root.names_in(folder)
            if name.startswith(prefix)
        ]


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by upserts.

    The table is partitioned by the expression ``part``, whose value must never change for a key.
    It defaults to a hash bucket of the key, and a new table gets one bucket per shuffle partition
    of the session. An existing table keeps the ``bucket_hash`` that it was created with.

    An upsert writes only the incoming rows, and a lookup scans only the relevant partitions.
    Reads deduplicate to the latest row per key, and upserts compact fragmented partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        part: Column | None = None,
        bucket_hash: str = DEFAULT_HASH,
    ) -> None:
        self.key = list(key)
        self._rows = StoredTable(spark, path, partition_by=_PARTITION_COLUMN)
        self._buckets = self.notes.get("buckets") or shuffle_partitions(spark)
        self._hash = (
            self.notes.get("hash", DEFAULT_HASH) if self.exists else bucket_hash
        )
        if part is None:
            part = hash_to_bucket(self._buckets, *key, by=self._hash)
        self._part = part.cast("string")

    @property
    def exists(self) -> bool:
        return self._rows.exists

    @property
    def notes(self) -> dict[str, Any]:
        return self._rows.notes

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, or only those with a key in ``matching`` (evaluated twice)."""
        if matching is None:
            return self._latest(self._rows.read(), self._rows.partitions())
        partitions = self._rows.partitions_of(
            matching.withColumn(_PARTITION_COLUMN, self._part)
        )
        matched_df = self._rows.read(partitions).join(
            matching.select(*self.key), self.key, "left_semi"
        )
        return self._latest(matched_df, partitions)

    def upsert(
        self, df: DataFrame, delete_if: Column | None = None, **notes: Any
    ) -> None:
        """Upsert ``df`` (one row per key). A row that matches ``delete_if`` deletes its key."""
        upsert_number = self.notes.get("upserts", 0) + 1
        if fragmented := {
            partition
            for partition, count in self._rows.pieces().items()
            if count >= MAX_PIECES
        }:
            compacted_df = self._stamped(
                self._latest(self._rows.read(fragmented), fragmented), upsert_number - 1
            )
            self._rows.replace_partitions(compacted_df, fragmented)
        df = self._stamped(df, upsert_number, delete_if)
        self._rows.append(
            df, upserts=upsert_number, buckets=self._buckets, hash=self._hash, **notes
        )

    def _latest(self, df: DataFrame, partitions: Collection[str]) -> DataFrame:
        columns = [
            n
            for n in self._rows.schema.names
            if n not in (_PARTITION_COLUMN, "_upsert_no", "_deleted")
        ]
        folder_counts = self._rows.pieces()
        if any(folder_counts[partition] > 1 for partition in partitions):
            value_columns = [name for name in columns if name not in self.key] + [
                "_deleted"
            ]
            latest_exprs = (
                F.max_by(name, "_upsert_no").alias(name) for name in value_columns
            )
            df = df.groupBy(*self.key).agg(*latest_exprs)
        return df.filter(~F.col("_deleted")).select(*columns)

    def _stamped(
        self, df: DataFrame, upsert_number: int, delete_if: Column | None = None
    ) -> DataFrame:
        is_deleted = F.lit(False) if delete_if is None else delete_if.eqNullSafe(True)
        metadata_columns = {
            "_upsert_no": F.lit(upsert_number).cast("long"),
            "_deleted": is_deleted,
            _PARTITION_COLUMN: self._part,
        }
        return df.withColumns(metadata_columns)

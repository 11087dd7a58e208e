"""Helpers for reading, batching and partitioning documents for the corpus operators."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.chance import hash_to_bucket
from hourbook.llm.texts import split_batches_by_bytes
from hourbook.parameters import require_positive
from hourbook.session import SKEW_SETTINGS, set_defaults, using_defaults
from hourbook.sources.extracts import ExtractSource
from hourbook.workspace import materialize, distribute_package

# Bytes of text a task holds in memory at once. Its working arrays need about 20 times as much.
BLOCK_BYTES = 8 << 20

# Per-document operations use smaller batches so that the working arrays fit in the CPU cache.
BATCH_BYTES = 1 << 18

_MATERIALIZE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a directory on any file system that Spark supports."""
    return ExtractSource(spark, folder).read_table(name)


def prepare_session(spark: SparkSession) -> None:
    set_defaults(spark, SKEW_SETTINGS)
    distribute_package(spark)


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def select_documents(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, sanitized ``text`` and ``extra_cols``, dropping rows with a null id."""
    prepare_session(docs.sparkSession)
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return docs.filter(F.isnotnull("doc_id")).select(
        doc_id, sanitized_text(), *extra_cols
    )


def pack_attributes(docs: DataFrame) -> Column:
    """Pack all columns except ``text`` into a struct to avoid column name collisions."""
    return F.struct(*map(_quote_identifier, docs.drop("text").columns)).alias(
        "attributes"
    )


def restore_document_columns(docs: DataFrame, result_df: DataFrame) -> DataFrame:
    """Restore the columns of ``docs`` from a result's new ``text`` and ``pack_attributes(docs)``.

    If present, ``n_chars`` is recomputed for rows where ``n_removed`` is positive.
    """

    def restore_column(name: str, dtype: str) -> Column:
        if name.lower() == "text":
            return F.col("text")
        original = F.col(f"attributes.{_quote_identifier(name)}")
        if name.lower() == "n_chars":
            return F.when(
                F.col("n_removed") > 0, F.length("text").cast(dtype)
            ).otherwise(original)
        return original

    return result_df.select(
        *(restore_column(name, dtype).alias(name) for name, dtype in docs.dtypes)
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def map_text_batches(
    docs: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to batches of about ``batch_bytes`` of text, with no shuffle."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(batch_fn, split_batches_by_bytes(batches, batch_bytes))

    return docs.mapInArrow(process_batches, schema)


def materialize_compact(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with zstd compression and clean up its shuffle files immediately."""
    with using_defaults(df.sparkSession, _MATERIALIZE_SETTINGS):
        return materialize(df)


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is neither null nor in ``rejected_df``.

    The ids are materialized first so that Spark knows their size and can broadcast a small set
    instead of shuffling the text.
    """
    valid_docs = docs.filter(F.isnotnull("doc_id"))
    rejected_ids = materialize_compact(rejected_df.select("doc_id"))
    return valid_docs.join(
        rejected_ids, valid_docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


@dataclass(frozen=True)
class Blocks:
    """Documents hash-partitioned into ``count`` blocks, each sized to fit in one task's memory.

    Blocks are assigned by hashing the id. This ignores source and content, so hot keys in either
    cannot cause skew, and a retried task receives the same documents.
    """

    documents: DataFrame
    count: int
    seed: int = 0

    @classmethod
    def of(
        cls, docs: DataFrame, block_bytes: int, min_blocks: int = 1, seed: int = 0
    ) -> "Blocks":
        require_positive(block_bytes=block_bytes)
        # Add a fixed per-row overhead so that many empty texts cannot overload a block.
        (total_bytes,) = docs.agg(
            F.sum(F.octet_length("text").cast("long") + 64)
        ).first()
        return cls(docs, max(min_blocks, ceil((total_bytes or 0) / block_bytes)), seed)

    def grouped(self, df: DataFrame | None = None) -> GroupedData:
        """Group ``df`` (default: the documents) by the ``block`` that each ``doc_id`` hashes to."""
        block = hash_to_bucket(self.count, "doc_id", F.lit(self.seed))
        df = self.documents if df is None else df
        return df.withColumn("block", block).groupBy("block")


def sort_block(block: pa.Table) -> pa.Table:
    """Sort a block by id and then text, since row order after a shuffle is nondeterministic."""
    return block.sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    ).combine_chunks()

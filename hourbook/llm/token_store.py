"""Storage for a tokenized corpus in Parquet list columns, optimized for selective reads."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourbook.llm.arrays import build_list_array
from hourbook.llm.corpus import BLOCK_BYTES, select_documents
from hourbook.llm.encoding import Vocabulary
from hourbook.llm.texts import Texts, split_batches_by_bytes
from hourbook.parameters import require_positive

_TOKENS_SCHEMA = (
    "doc_id long, part int, part_start long, n_tokens long, token_ids array<int>"
)
_PARTS_SCHEMA = "part int, first_token long, part_tokens long, longest long"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding and size settings for the token files.

    ``encoding`` is "dictionary", which suits natural-language token ids, or "delta". Other columns
    are always delta encoded. Readers skip row groups using statistics and skip pages using the page
    index, so ``page_bytes`` is roughly the minimum amount of data a read must decode.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"encoding must be dictionary or delta, got {self.encoding!r}"
            )
        require_positive(
            row_group_bytes=self.row_group_bytes,
            page_bytes=self.page_bytes,
            page_rows=self.page_rows,
        )

    def writer_options(self) -> dict[str, str | int | bool]:
        return {
            "compression": "zstd",
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Rows are large, so check sizes more often than the default of every 100 rows.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


DEFAULT_LAYOUT = StorageLayout()


class TokenStore:
    """A store under ``path`` with ``tokens`` (one row per document) and ``parts`` (one per file).

    Files and rows are sorted by ``doc_id`` and form one token stream. ``parts`` records each file's
    offset in that stream. It is written last, so a partially written store cannot be read.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.tokens_path = f"{path}/tokens"
        self._parts_path = f"{path}/parts"

    def write(
        self,
        docs: DataFrame,
        *,
        end_id: int | None,
        tokenizer: str | None = None,
        layout: StorageLayout = DEFAULT_LAYOUT,
    ) -> "TokenStore":
        """Tokenize each text in full, append ``end_id``, and write the store, which must not exist.

        A null or empty text is stored as just ``end_id``. Rows sharing an id are all stored,
        ordered by text. Rows with a null id and any extra columns are dropped. Empty input creates
        an empty store.
        """
        vocabulary = Vocabulary.load(self.spark, tokenizer)

        def tokenize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tokens_written = 0
            for batch in split_batches_by_bytes(batches, BLOCK_BYTES):
                ids, offsets = vocabulary.encoder().encode(
                    Texts.of(batch["text"]), end_id
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "part": batch["part"],
                        "part_start": offsets[:-1] + tokens_written,
                        "n_tokens": np.diff(offsets),
                        "token_ids": build_list_array(offsets, ids),
                    }
                )
                tokens_written += len(ids)

        (
            select_documents(docs)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
            .withColumn("part", F.spark_partition_id())
            .mapInArrow(tokenize_partition, _TOKENS_SCHEMA)
            .write.options(**layout.writer_options())
            .parquet(self.tokens_path)
        )
        cumulative_tokens = F.sum("part_tokens").over(Window.orderBy("part"))
        (
            self._tokens()
            .groupBy("part")
            .agg(
                F.sum("n_tokens").alias("part_tokens"),
                F.max("n_tokens").alias("longest"),
            )
            .withColumn("first_token", cumulative_tokens - F.col("part_tokens"))
            .write.parquet(self._parts_path)
        )
        return self

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``token_ids`` per document.

        Filters on ``doc_id`` are pushed down to the page index, and token ids are only read when
        selected.
        """
        return _with_global_offsets(self._tokens(), self._parts())

    def read_range(self, start: int, end: int) -> DataFrame:
        """Like ``read``, but sliced to the range ``[start, end)`` of the token stream."""
        first_token = F.col("first_token")
        parts = self._parts().filter(
            (first_token < end) & (first_token + F.col("part_tokens") > start)
        )
        part_metadata = F.struct("part", "first_token", "longest")
        first_part, last_part = parts.agg(
            F.min(part_metadata), F.max(part_metadata)
        ).first()
        if first_part is None:
            return self.read().limit(0)

        # Use only stored columns and literals so the predicate can be pushed down to Parquet.
        part = F.col("part")
        part_start = F.col("part_start")
        pushdown_filter = (
            part.between(first_part.part, last_part.part)
            & (
                (part > first_part.part)
                | (part_start > start - first_part.first_token - first_part.longest)
            )
            & ((part < last_part.part) | (part_start < end - last_part.first_token))
        )
        slice_start = F.greatest("start", F.lit(start))
        slice_length = (
            F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
        )
        ids = F.slice(
            "token_ids",
            (slice_start - F.col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        return (
            _with_global_offsets(self._tokens().filter(pushdown_filter), parts)
            .filter(slice_length > 0)
            .select(
                "doc_id",
                slice_start.alias("start"),
                slice_length.alias("n_tokens"),
                ids.alias("token_ids"),
            )
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(self.tokens_path)

    def _parts(self) -> DataFrame:
        return self.spark.read.schema(_PARTS_SCHEMA).parquet(self._parts_path)


def _with_global_offsets(tokens: DataFrame, parts: DataFrame) -> DataFrame:
    start = (F.col("first_token") + F.col("part_start")).alias("start")
    return tokens.join(parts, "part").select("doc_id", start, "n_tokens", "token_ids")

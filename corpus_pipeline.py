"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the input
columns, regardless of their names. Every stage processes full texts and drops rows with a null id.
"""

from pyspark.sql import DataFrame, SparkSession

from hourbook.llm.corpus import read_table, materialize_compact
from hourbook.llm.decontamination import drop_contaminated
from hourbook.llm.packing import pack_sequences
from hourbook.llm.queries import (
    MAX_PADDING,
    PACKED_END_ID,
    explode_pieces,
    fit_toxicity_with_holdout,
)
from hourbook.llm.simhash import drop_near_duplicates
from hourbook.llm.suffix_dedup import deduplicate_byte_spans
from hourbook.llm.toxicity import drop_toxic


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table.

    Null and empty texts are kept. Rows with the same id are kept or dropped together.
    """
    return drop_toxic(docs, fit_toxicity_with_holdout(spark, sf_dir))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the lowest id in each near-duplicate cluster.

    Null and blank texts form a single cluster. At most one copy of a duplicate row is kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate spans of at least 100 bytes, keeping the first, and update ``n_chars``.

    Documents that become empty are dropped. Null and empty input texts pass through unchanged.
    """
    return deduplicate_byte_spans(docs, length=100)


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept. If the benchmark is empty, all documents are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning one row per piece with its token ids.

    A null or empty text produces only the end-of-document token.
    """
    sequences = pack_sequences(
        docs, end_id=PACKED_END_ID, capacity=2048, max_padding=MAX_PADDING
    )
    return explode_pieces(sequences)


STAGES = [
    ("toxicity", reject_toxic),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", reject_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input produces an empty result.

    Each stage's output is materialized as Parquet in the shared directory, so losing an
    executor requires recomputing at most part of one stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_compact(stage(spark, docs, sf_dir))
    return docs

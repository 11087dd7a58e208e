"""Queries that run the LLM data operators on a folder of tables and return compact, auditable results.

The folder contains ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as ``<name>.parquet``.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.llm.corpus import read_table
from hourbook.llm.decontamination import find_contamination
from hourbook.llm.packing import BYTES_PER_ID, pack_sequences
from hourbook.llm.permutation_index import PermutationIndex
from hourbook.llm.simhash import simhash_groups
from hourbook.llm.substring_dedup import remove_repeated_windows
from hourbook.llm.suffix_dedup import remove_repeated_bytes
from hourbook.llm.token_store import TokenStore
from hourbook.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from hourbook.workspace import scratch_path

STORED_END_ID = 2
PACKED_END_ID = 1

# Maximum fraction of padding in packed sequences before short documents are split to fill it.
MAX_PADDING = 0.005

# DuckDB reference implementation of ``repeated_word_windows``. Not designed to scale.
REPEATED_WORD_WINDOWS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead AS width
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, width = 13 AND doc_id > min(doc_id) OVER (PARTITION BY content) AS repeated
    FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id,
       count(word) AS n_words,
       count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents that contain a benchmark item, even with different names, numbers or units."""
    return find_contamination(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )


def stored_token_ids(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write all documents to a token store, read them back, and return their offsets and checksums."""
    store = TokenStore(spark, output or scratch_path(spark))
    store.write(_read_texts(spark, folder), end_id=STORED_END_ID)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return store.read().mapInArrow(_with_checksums, schema)


def _with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_lists = batch["token_ids"]
        ids = token_lists.values.to_numpy().astype("<i4", copy=False)
        checksums = [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(token_lists.offsets.to_numpy())
        ]
        yield batch.drop_columns("token_ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )


def nearest_vectors(
    spark: SparkSession, folder: str, *, every: int = 20, k: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is a multiple of ``every``."""
    embeddings = read_table(spark, folder, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % every == 0)
    return PermutationIndex.build(embeddings).search(queries, k=k)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = simhash_groups(_read_texts(spark, folder))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def repeated_word_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest."""
    result = remove_repeated_windows(_read_texts(spark, folder))
    normalized_text = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return result.select("doc_id", "n_words", "n_removed", digest)


def repeated_byte_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and spans that duplicate earlier content, and hash the rest."""
    return remove_repeated_bytes(_read_texts(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    scores = score_toxicity(
        _read_texts(spark, folder), fit_toxicity_with_holdout(spark, folder)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "spans"
    )


def fit_toxicity_with_holdout(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit a toxicity model on the folder's labels, holding out about 20% for evaluation."""
    train_labels = read_table(spark, folder, "labels").filter(~_is_held_out())
    return fit_toxicity(_read_texts(spark, folder), train_labels)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences and return each piece with a checksum of its packed ids."""
    sequences = pack_sequences(
        _read_texts(spark, folder), end_id=PACKED_END_ID, max_padding=MAX_PADDING
    )
    return explode_pieces(sequences).drop("token_ids")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``token_ids`` and their CRC-32."""
    start_byte = F.col("offset") * BYTES_PER_ID + 1
    num_bytes = F.col("length") * BYTES_PER_ID
    ids = F.col("token_ids").substr(start_byte.cast("int"), num_bytes.cast("int"))
    return sequences.select("sequence_id", "token_ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        ids.alias("token_ids"),
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")

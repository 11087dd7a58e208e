"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hourbook.functions.chance import hash_to_bucket
from hourbook.llm.corpus import (
    select_documents,
    map_text_batches,
    prepare_session,
    materialize_compact,
    sanitized_text,
)
from hourbook.llm.pigeonhole import (
    FINGERPRINT_BITS,
    SECTION_BITS,
    Partitioning,
    unpack_bits,
    partition_bits,
    partition_count,
    section_values,
)
from hourbook.network.components import merge_labels
from hourbook.operators.ordering import top_n_per_group
from hourbook.operators.skew import lookup_join
from hourbook.parameters import require_positive

SHINGLE_SEED = 42

# Target fingerprints per page. Longer posting lists are split into pages, all of which are probed.
PAGE_SIZE = 1024

# A task flushes its partial spanning forest once it reaches this many edges.
_MAX_FOREST_SIZE = 1 << 19

_VOTES_PER_STEP = 1 << 15


def simhash_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    The result has ``doc_id``, ``fingerprint`` as a signed integer, and ``component_id``, the
    smallest id in the group. No match is missed, and groups are never expanded into all pairs.

    Null or blank text has fingerprint zero, which is matched like any other. Rows with duplicate
    ids each produce a result. Rows with a null id and any other columns are dropped. Empty input
    produces empty output.
    """
    groups = _groups(docs, shingle_words, max_distance, page_size)
    return groups.select(
        "doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row with the smallest id per ``simhash_groups`` group, preserving all columns."""
    groups = _groups(docs, shingle_words, max_distance, PAGE_SIZE)
    key_cols = ["doc_id", "text_hash"]
    canonical_keys = materialize_compact(
        groups.filter(F.struct(*key_cols) == F.col("keeper")).select(*key_cols)
    )
    keyed_docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(sanitized_text()).alias("text_hash"),
        F.struct("*").alias("row"),
    )
    canonical_docs = keyed_docs.join(canonical_keys, key_cols, "left_semi")
    # Rows with the same id and text all pass the semi join, so use the other columns to pick one.
    tiebreaker = F.col("row").dropFields("text").cast("string")
    return top_n_per_group(
        canonical_docs, 1, "place", by=key_cols, order=[tiebreaker]
    ).select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only A to Z are
    lowercased, words are split on ASCII whitespace, and every occurrence of a shingle counts. A
    text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED))
    hashes = np.fromiter(digests, np.uint64)
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_STEP):
        bit_counts += unpack_bits(hashes[start : start + _VOTES_PER_STEP]).sum(
            axis=0, dtype=np.uint16
        )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view(np.int64)[0]
    )


def _groups(
    docs: DataFrame, shingle_words: int, max_distance: int, page_size: int
) -> DataFrame:
    """Return each row's id, text hash and fingerprint, along with its group's canonical key.

    The ``keeper`` column holds that key as a struct of ``doc_id`` and ``text_hash``.
    """
    require_positive(shingle_words=shingle_words)

    def add_fingerprints(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        fingerprints = pa.array(
            [fingerprint(text, shingle_words) for text in texts], pa.int64()
        )
        return batch.drop_columns("text").append_column("fingerprint", fingerprints)

    documents = select_documents(docs).withColumn("text_hash", F.xxhash64("text"))
    schema = "doc_id long, text_hash long, fingerprint long"
    hashed_docs = materialize_compact(
        map_text_batches(documents, add_fingerprints, schema)
    )
    min_key = F.min(F.struct("doc_id", "text_hash")).alias("keeper")
    fingerprints_df = materialize_compact(
        hashed_docs.groupBy("fingerprint").agg(min_key)
    )

    edges = find_spanning_edges(
        fingerprints_df.select("fingerprint"), max_distance, page_size
    )
    labelled = merge_labels(
        fingerprints_df.withColumn("label", F.col("fingerprint")), edges
    )
    canonical_keys = labelled.groupBy("label").agg(F.min("keeper").alias("keeper"))
    return lookup_join(
        hashed_docs,
        lookup_join(labelled.drop("keeper"), canonical_keys, "label"),
        "fingerprint",
    )


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) forming the same components as all pairs within ``max_distance``.

    ``fingerprints_df`` must be materialized and unique on ``fingerprint``. Each fingerprint probes
    the posting lists of its bit partitions using its own thresholds, and candidates are verified
    in the join. Each task reduces its matches to a spanning forest, so the full set of pairs is
    never shuffled or stored.
    """
    require_positive(page_size=page_size)
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}, got {max_distance}"
        )
    prepare_session(fingerprints_df.sparkSession)
    count = fingerprints_df.count()
    if not count:
        return fingerprints_df.selectExpr("fingerprint AS a", "fingerprint AS b")
    partitioning = _build_partitioning(fingerprints_df, count, max_distance)
    schema = "partition int, key long, fingerprint long"
    probes = fingerprints_df.mapInArrow(partial(_generate_probes, partitioning), schema)

    # Matching is symmetric, so only emit a pair from its larger fingerprint.
    def is_match(candidate: Column) -> Column:
        query = F.col("fingerprint")
        return (candidate < query) & (
            F.bit_count(query.bitwiseXOR(candidate)) <= max_distance
        )

    return (
        lookup_join(
            probes,
            _build_posting_pages(fingerprints_df, partitioning, page_size),
            ["partition", "key"],
        )
        .select("fingerprint", F.filter("members", is_match).alias("near"))
        .filter(F.size("near") > 0)
        .mapInArrow(_reduce_to_forests, "a long, b long")
    )


def _build_partitioning(
    fingerprints_df: DataFrame, count: int, distance: int
) -> Partitioning:
    def count_bit_pairs(fingerprints: np.ndarray) -> np.ndarray:
        bits = unpack_bits(fingerprints).astype(float)
        return (bits.T @ bits).astype(np.int64)

    partitions = partition_bits(
        _sum_over_fingerprints(fingerprints_df, count_bit_pairs),
        count,
        partition_count(count, distance),
    )

    def compute_histograms(fingerprints: np.ndarray) -> np.ndarray:
        sections = section_values(partitions, fingerprints)
        return np.stack(
            [np.bincount(values, minlength=1 << SECTION_BITS) for values in sections]
        )

    return Partitioning.of(
        partitions,
        distance,
        _sum_over_fingerprints(fingerprints_df, compute_histograms),
    )


def _sum_over_fingerprints(
    fingerprints_df: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``count_fn`` to each batch of fingerprints and sum the fixed-shape count arrays."""
    total = count_fn(np.zeros(0, np.int64))

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.ravel(
            sum(count_fn(batch["fingerprint"].to_numpy()) for batch in batches)
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts != 0]}
        )

    cell_counts = (
        fingerprints_df.mapInArrow(sum_batches, "cell long, count long")
        .groupBy("cell")
        .sum("count")
    )
    for cell, count in cell_counts.collect():
        total.flat[cell] = count
    return total


def _build_posting_pages(
    fingerprints_df: DataFrame, split: Partitioning, page_size: int
) -> DataFrame:
    keys = F.array(*(F.col("fingerprint").bitwiseAND(mask) for mask in split.masks))
    postings = fingerprints_df.select(
        F.posexplode(keys).alias("partition", "key"), "fingerprint"
    )
    num_pages = F.ceil(F.count("*") / page_size).alias("pages")
    hot_keys = materialize_compact(
        postings.groupBy("partition", "key").agg(num_pages).filter("pages > 1")
    )
    return (
        postings.join(hot_keys, ["partition", "key"], "left")
        .groupBy(
            "partition",
            "key",
            hash_to_bucket(F.col("pages"), "fingerprint").alias("page"),
        )
        .agg(F.collect_list("fingerprint").alias("members"))
    )


def _generate_probes(
    split: Partitioning, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        queries = batch["fingerprint"].to_numpy()
        for partition, (mask, thresholds) in enumerate(
            zip(split.masks, split.thresholds(queries))
        ):
            for num_flips in range(thresholds.max(initial=-1) + 1):
                active_queries = queries[thresholds >= num_flips]
                flip_masks = split.flips(partition, num_flips)
                keys = ((active_queries & mask)[:, None] ^ flip_masks).ravel()
                yield pa.record_batch(
                    {
                        "partition": np.full(len(keys), partition, np.int32),
                        "key": keys,
                        "fingerprint": active_queries.repeat(len(flip_masks)),
                    }
                )


def _reduce_to_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forest = empty_forest = np.zeros((2, 0), np.int64)
    for batch in batches:
        neighbours = batch["near"]
        sources = (
            batch["fingerprint"]
            .to_numpy()
            .repeat(neighbours.value_lengths().to_numpy())
        )
        forest = _to_star_edges(
            np.hstack([forest, [sources, neighbours.flatten().to_numpy()]])
        )
        if forest.shape[1] >= _MAX_FOREST_SIZE:
            yield pa.record_batch({"a": forest[0], "b": forest[1]})
            forest = empty_forest
    yield pa.record_batch({"a": forest[0], "b": forest[1]})


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return one edge from each non-root node to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(edges.shape)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[roots]])[:, roots != np.arange(len(nodes))]

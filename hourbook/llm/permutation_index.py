"""Approximate maximum inner product search using a permutation index.

Each vector is represented by a permutation prefix (its nearest pivots, in order) and added to each
of those pivots' posting lists along with the pivot's rank. Similar vectors have similar
permutations, so the Spearman footrule distance, computed from the postings alone, selects a small
candidate set for exact scoring
(Amato and Savino, "Approximate similarity search in metric spaces using inverted files", 2008).
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.chance import hash_to_bucket
from hourbook.llm.arrays import lengths_to_offsets, expand_ranges, run_offsets
from hourbook.llm.corpus import prepare_session, materialize_compact
from hourbook.llm.fitted import load_model_params, save_model_params
from hourbook.llm.hashing import mix64
from hourbook.operators.ordering import top_n_per_group
from hourbook.parameters import require_positive

# Target number of vectors per index shard and per query block. A task holds one of each in memory.
SHARD_ROWS = 8192

_ROWS_PER_STEP = 512
_CALIBRATION_ROWS = 64

# Number of queries per block that are scored against a full shard to estimate recall on it.
_PROBE_QUERIES = 128

_BLOCK_SCHEMA = "block int, ids binary, vectors binary, orders binary"
_SHARD_SCHEMA = "shard int, ids binary, vectors binary, offsets binary, members binary, places binary"
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Pivots:
    """Unit-length pivot vectors. Each input vector is encoded by its ``prefix`` nearest pivots."""

    directions: np.ndarray
    prefix: int

    def orders(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each vector's nearest pivots by cosine, nearest first."""
        permutations = np.empty((len(vectors), self.prefix), np.uint16)
        for start in range(0, len(vectors), _ROWS_PER_STEP):
            rows = slice(start, start + _ROWS_PER_STEP)
            distances = -(_normalize_vectors(vectors[rows]) @ self.directions.T)
            nearest = distances.argpartition(self.prefix - 1)[:, : self.prefix]
            by_distance = np.take_along_axis(distances, nearest, 1).argsort()
            permutations[rows] = np.take_along_axis(nearest, by_distance, 1)
        return permutations

    def cosines_by_footrule(self) -> np.ndarray:
        """Return a strictly decreasing lookup table from footrule distance to estimated cosine.

        The table is calibrated by quantile matching over pairs of pivots. Permutations ignore
        magnitude, so distances are converted to cosines that can be weighted by the vector norm.
        """
        permutations = self.orders(self.directions)
        inverted_index = InvertedFiles.of(permutations, len(permutations))
        distances = np.sort(
            [
                inverted_index.footrule(perm)
                for perm in permutations[:_CALIBRATION_ROWS]
            ],
            None,
        )
        cosines = np.sort(
            self.directions[:_CALIBRATION_ROWS] @ self.directions.T, None
        )[::-1]
        run_starts = run_offsets(distances)[:-1]
        distance_grid = np.arange(self.prefix * (self.prefix + 1) + 1)
        return (
            np.interp(distance_grid, distances[run_starts], cosines[run_starts])
            - distance_grid * 1e-12
        )


@dataclass(frozen=True)
class InvertedFiles:
    """Inverted index from pivots to vectors.

    The posting list of pivot ``p`` is ``members[offsets[p] : offsets[p + 1]]``. The same slice of
    ``places`` holds the pivot's rank in each of those vectors' permutations.
    """

    offsets: np.ndarray
    members: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, permutations: np.ndarray, pivots: int) -> "InvertedFiles":
        members, ranks = np.divmod(
            permutations.ravel().argsort(kind="stable"), permutations.shape[1]
        )
        offsets = lengths_to_offsets(
            np.bincount(permutations.ravel(), minlength=pivots)
        )
        return cls(offsets, members.astype(np.int32), ranks.astype(np.uint16))

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return the Spearman footrule distance from ``permutation`` to every indexed vector.

        A pivot missing from a prefix is assigned rank ``prefix``. Disjoint prefixes are therefore
        ``prefix * (prefix + 1)`` apart, and each shared pivot reduces the distance by
        ``2 * (prefix - r)``, where ``r`` is the larger of its two zero-based ranks.
        """
        prefix = len(permutation)
        sizes = np.diff(self.offsets)[permutation]
        postings = expand_ranges(self.offsets[permutation], sizes)
        query_ranks = np.arange(prefix, dtype=np.uint16).repeat(sizes)
        weights = prefix - np.maximum(self.places[postings], query_ranks)
        overlap = np.bincount(
            self.members[postings], weights, len(self.members) // prefix
        )
        return prefix * (prefix + 1) - 2 * overlap.astype(np.int64)


@dataclass(frozen=True)
class PermutationIndex:
    """Materialized index with one row per hash shard, holding its vectors and inverted files.

    Sharding by vector rather than by pivot avoids task skew from popular pivots.
    """

    shards: DataFrame
    shard_count: int
    dimension: int
    pivots: Broadcast

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        *,
        pivots: int = 2048,
        prefix: int = 128,
        shard_rows: int = SHARD_ROWS,
    ) -> "PermutationIndex":
        """Build an index over ``embeddings`` (``vec_id``, ``embedding``).

        The pivots are the distinct normalized vectors among ``pivots`` rows sampled by id hash;
        nothing else is fitted. Each permutation holds ``prefix`` pivots, or all if there are fewer.

        A row is dropped if its id or vector is null, or if the vector is zero, has a null or
        non-finite component, or does not have the most common dimension. Rows are deduplicated by
        id deterministically. Other columns are ignored, and empty input produces an empty index.
        """
        require_positive(pivots=pivots, prefix=prefix, shard_rows=shard_rows)
        if pivots >= 1 << 16:
            raise ValueError(f"pivots must be under {1 << 16}, got {pivots}")
        vectors = _filter_valid_embeddings(embeddings)
        dimension_counts = vectors.groupBy(
            F.size("embedding").alias("dimension")
        ).count()
        dimension, num_vectors = dimension_counts.orderBy(
            F.desc("count"), "dimension"
        ).first() or (1, 0)
        vectors = vectors.filter(F.size("embedding") == dimension)

        sample = (
            vectors.orderBy(F.xxhash64("vec_id"), "content").limit(pivots).collect()
        )
        sample = np.array([row.embedding for row in sample] or [[1.0]])
        directions = np.unique(_normalize_vectors(sample), axis=0)
        pivots_bc = embeddings.sparkSession.sparkContext.broadcast(
            Pivots(directions, min(prefix, len(directions)))
        )

        def build_shard(rows: pa.Table) -> pa.Table:
            ids, matrix = _to_matrix(rows)
            inverted_index = InvertedFiles.of(
                pivots_bc.value.orders(matrix), len(pivots_bc.value.directions)
            )
            return _pack_row(
                rows, "shard", ids=ids, vectors=matrix, **vars(inverted_index)
            )

        shard_count = max(ceil(num_vectors / shard_rows), 1)
        sharded = vectors.withColumn("shard", hash_to_bucket(shard_count, "vec_id"))
        shards = materialize_compact(
            sharded.groupBy("shard").applyInArrow(build_shard, _SHARD_SCHEMA)
        )
        return cls(shards, shard_count, dimension, pivots_bc)

    def save(self, path: str) -> None:
        """Write the index to a new directory so that it outlives the Spark application.

        The pivots are written last, so a partially written index cannot be loaded.
        """
        self.shards.write.parquet(f"{path}/shards", compression="zstd")
        metadata = {"shard_count": self.shard_count, "dimension": self.dimension}
        save_model_params(
            self.shards.sparkSession, path, **metadata, **vars(self.pivots.value)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PermutationIndex":
        params = load_model_params(spark, path)
        shard_count = params.pop("shard_count")
        dimension = params.pop("dimension")
        shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
        return cls(
            shards,
            shard_count,
            dimension,
            spark.sparkContext.broadcast(Pivots(**params)),
        )

    def search(
        self,
        queries: DataFrame,
        *,
        k: int = 20,
        rerank_share: float = 0.1,
        rerank_factor: int = 10,
        least_recall: float = 0.95,
        block_rows: int = SHARD_ROWS,
    ) -> DataFrame:
        """Return the approximate top ``k`` by inner product per query (``vec_id``, ``embedding``).

        Every query block is searched against every shard. Within a shard, the ``rerank_share``
        fraction of vectors nearest by footrule distance, and at least ``rerank_factor * k``, is
        scored exactly. To account for magnitude, candidates are ranked by their estimated cosine
        times their norm.

        The candidate set then grows adaptively. Probe queries are scored against the full shard,
        and the candidate count is raised to cover ``least_recall`` of their true neighbours. Each
        query then doubles its own count, up to the full shard, while too many of its top results
        come from the second half of its candidates, as happens in clusters of near-duplicates. A
        ``least_recall`` of 1 scores every vector and is exact.

        The result has ``query_id``, a one-based ``rank``, ``vec_id`` and the exact ``score``; ties
        go to the smaller id. A query never matches its own id, and returns all other rows if there
        are fewer than ``k``. Queries are filtered by the same rules as indexed rows.
        """
        require_positive(k=k, rerank_factor=rerank_factor, block_rows=block_rows)
        if not 0 < least_recall <= 1:
            raise ValueError(
                f"least_recall must be above 0 and at most 1, got {least_recall}"
            )
        pivots_bc = self.pivots
        cosines = self.pivots.value.cosines_by_footrule()
        queries = _filter_valid_embeddings(queries).filter(
            F.size("embedding") == self.dimension
        )
        block_count = max(ceil(queries.count() / block_rows), 1)

        def build_query_block(rows: pa.Table) -> pa.Table:
            ids, matrix = _to_matrix(rows)
            permutations = pivots_bc.value.orders(matrix)
            return _pack_row(
                rows, "block", ids=ids, vectors=matrix, orders=permutations
            )

        def search_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not (len(shard) and len(block)):
                return _build_neighbours_table(np.zeros(0, np.int64), [], [])
            min_candidates = rerank_factor * k
            return _search_shard(
                shard, block, cosines, k, rerank_share, min_candidates, least_recall
            )

        blocks = (
            queries.withColumn("block", hash_to_bucket(block_count, "vec_id"))
            .groupBy("block")
            .applyInArrow(build_query_block, _BLOCK_SCHEMA)
            .withColumn("shard", _explode_range(self.shard_count))
        )
        shard_results = (
            self.shards.withColumn("block", _explode_range(block_count))
            .groupBy("shard", "block")
            .cogroup(blocks.groupBy("shard", "block"))
            .applyInArrow(search_cogroup, _NEIGHBOURS_SCHEMA)
        )
        top_k = top_n_per_group(
            shard_results, k, "rank", by=["query_id"], order=[F.desc("score"), "vec_id"]
        )
        return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    prepare_session(embeddings.sparkSession)
    vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("embedding"),
    )
    # Also rejects NaN, which Spark orders above infinity, and nulls, which make the predicate null.
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    return vectors.filter(is_valid).withColumn("content", F.xxhash64("embedding"))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row, rescaling first to avoid overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / _l2_norms(vectors)[:, None]


def _to_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate by ``vec_id`` and return the sorted ids and their embedding matrix."""
    rows = rows.sort_by([("vec_id", "ascending"), ("content", "ascending")])
    rows = rows.take(run_offsets(rows["vec_id"].to_numpy())[:-1])
    components = rows["embedding"].combine_chunks().flatten().to_numpy()
    return rows["vec_id"].to_numpy(), components.reshape(len(rows), -1)


def _pack_row(rows: pa.Table, key: str, **arrays: np.ndarray) -> pa.Table:
    packed = {name: [array.tobytes()] for name, array in arrays.items()}
    return pa.table({key: rows[key].slice(0, 1), **packed})


def _unpack_array(row: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(row[name][0].as_py(), kind)


def _search_shard(
    shard: pa.Table,
    block: pa.Table,
    cosines: np.ndarray,
    k: int,
    rerank_share: float,
    min_candidates: int,
    target_recall: float,
) -> pa.Table:
    ids = _unpack_array(shard, "ids", np.int64)
    query_ids = _unpack_array(block, "ids", np.int64)
    vectors = _unpack_array(shard, "vectors", np.float64).reshape(len(ids), -1)
    queries = _unpack_array(block, "vectors", np.float64).reshape(len(query_ids), -1)
    permutations = _unpack_array(block, "orders", np.uint16).reshape(len(query_ids), -1)
    inverted_index = InvertedFiles(
        _unpack_array(shard, "offsets", np.int64),
        _unpack_array(shard, "members", np.int32),
        _unpack_array(shard, "places", np.uint16),
    )
    norms = _l2_norms(vectors)

    def rank_candidates(row: int) -> np.ndarray:
        ranking = np.argsort(
            -cosines[inverted_index.footrule(permutations[row])] * norms, kind="stable"
        )
        return ranking[ids[ranking] != query_ids[row]]

    num_candidates = (
        len(ids)
        if target_recall == 1
        else max(ceil(rerank_share * len(ids)), min_candidates)
    )
    if num_candidates < len(ids):
        probes = mix64(query_ids.view(np.uint64)).argsort()[:_PROBE_QUERIES]
        ranks = [
            _rerank(vectors, rank_candidates(row), queries[row], k, len(ids), 1)[0]
            for row in probes
        ]
        num_candidates = max(
            num_candidates,
            np.quantile(np.concatenate(ranks), target_recall, method="higher") + 1,
        )

    neighbour_ids, scores = [], []
    for row, query in enumerate(queries):
        ranking = rank_candidates(row)
        top_positions, top_scores = _rerank(
            vectors, ranking, query, k, num_candidates, target_recall
        )
        neighbour_ids.append(ids[ranking[top_positions]])
        scores.append(top_scores)
    return _build_neighbours_table(query_ids, neighbour_ids, scores)


def _rerank(
    vectors: np.ndarray,
    ranking: np.ndarray,
    query: np.ndarray,
    k: int,
    num_candidates: int,
    target_recall: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions in ``ranking`` of the top ``k`` candidates, and their exact scores.

    Scores the first ``num_candidates`` entries, doubling that count until the first half contains
    ``target_recall`` of the top ``k`` or the ranking is exhausted.
    """
    scores = np.zeros(0)
    while True:
        # Unlike a matrix product, this sums every row in the same order, so identical vectors tie.
        scores = np.append(
            scores, (vectors[ranking[len(scores) : num_candidates]] * query).sum(axis=1)
        )
        by_id = ranking[:num_candidates].argsort()
        top_positions = by_id[_top_k_indices(scores[by_id], k)]
        if (
            num_candidates >= len(ranking)
            or np.mean(2 * top_positions < num_candidates) >= target_recall
        ):
            return top_positions, scores[top_positions]
        num_candidates *= 2


def _build_neighbours_table(
    query_ids: np.ndarray, ids: list[np.ndarray], scores: list[np.ndarray]
) -> pa.Table:
    return pa.table(
        {
            "query_id": query_ids.repeat([len(neighbour_ids) for neighbour_ids in ids]),
            "vec_id": np.concatenate([np.zeros(0, np.int64), *ids]),
            "score": np.concatenate([np.zeros(0), *scores]),
        }
    )


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the ``k`` largest values, breaking ties by lowest index."""
    if len(values) <= k:
        return np.arange(len(values))
    threshold = np.partition(values, -k)[-k]
    selected = values > threshold
    selected[np.flatnonzero(values == threshold)[: k - np.count_nonzero(selected)]] = (
        True
    )
    return np.flatnonzero(selected)

"""Tests for the permutation index, validated against brute-force search."""

import numpy as np
import pytest

from hourbook.llm.permutation_index import InvertedFiles, PermutationIndex
from hourbook.llm.queries import nearest_vectors
from tests.llm.corpora import (
    create_dataframe,
    read_table_rows,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(result, matrix, query_ids, k):
    """Validate the rank and score of every result row, and return recall@k."""
    hits = 0
    assert len(result) == k * len(query_ids)
    for query_id in query_ids:
        scores = matrix @ matrix[query_id]
        scores[query_id] = -np.inf
        neighbours = sorted(row for row in result if row.query_id == query_id)
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[r.vec_id] for r in neighbours], 1e-12
        )
        hits += len({row.vec_id for row in neighbours} & set(np.argsort(-scores)[:k]))
    return hits / len(result)


def test_inverted_files_compute_footrule_distance():
    permutations = (
        np.random.default_rng(1).random((30, 12)).argsort()[:, :5].astype(np.uint16)
    )
    ranks = np.full((30, 12), 5)
    np.put_along_axis(ranks, permutations.astype(int), np.arange(5), axis=1)
    distances = InvertedFiles.of(permutations, 12).footrule(permutations[3])
    assert distances.tolist() == np.abs(ranks - ranks[3]).sum(axis=1).tolist()


@pytest.mark.parametrize("size", ["medium_company", "large_company"])
def test_recall_on_sample_tables(spark, request, size):
    data_dir = request.getfixturevalue(size)
    rows = sorted(read_table_rows(data_dir, "embeddings", "vec_id", "embedding"))
    matrix = np.array([vector for _, vector in rows])
    result = nearest_vectors(spark, data_dir).collect()
    assert (
        validate_and_compute_recall(result, matrix, range(0, len(rows), 20), 20) >= 0.9
    )


def test_recall_with_multiple_shards_and_varying_norms(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(6000, 32)) * rng.lognormal(0, 0.5, (6000, 1))
    vectors = create_dataframe(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    index = PermutationIndex.build(vectors, shard_rows=1500)
    result = index.search(
        vectors.filter("vec_id % 100 = 0"), k=10, block_rows=25
    ).collect()
    assert validate_and_compute_recall(result, matrix, range(0, 6000, 100), 10) >= 0.9


def random_unit_vectors(rng, num_rows, dimension):
    matrix = rng.normal(size=(num_rows, dimension))
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.mark.parametrize("copies_asked", [100, 4])
def test_recall_when_a_third_of_rows_are_near_duplicates(spark, copies_asked):
    rng = np.random.default_rng(5)
    matrix = random_unit_vectors(rng, 4500, 64)
    matrix[:1500] = matrix[0] + rng.normal(0, 0.01, (1500, 64))
    vectors = create_dataframe(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    queries = vectors.filter(f"vec_id < {copies_asked} OR vec_id >= 4300")
    result = PermutationIndex.build(vectors).search(queries).collect()
    for query_ids in (range(copies_asked), range(4300, 4500)):
        assert (
            validate_and_compute_recall(
                [row for row in result if row.query_id in query_ids],
                matrix,
                query_ids,
                20,
            )
            >= 0.9
        )


@pytest.mark.parametrize("dimension", [256, 768])
def test_recall_in_high_dimensions(spark, dimension):
    matrix = random_unit_vectors(np.random.default_rng(6), 5000, dimension)
    vectors = create_dataframe(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    result = (
        PermutationIndex.build(vectors)
        .search(vectors.filter("vec_id % 25 = 0"))
        .collect()
    )
    assert validate_and_compute_recall(result, matrix, range(0, 5000, 25), 20) >= 0.9


def test_target_recall_of_one_is_exact_even_with_few_pivots(spark):
    matrix = random_unit_vectors(np.random.default_rng(7), 1500, 32)
    vectors = create_dataframe(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    index = PermutationIndex.build(vectors, pivots=2)
    result = index.search(vectors.filter("vec_id < 200"), k=3, least_recall=1).collect()
    assert validate_and_compute_recall(result, matrix, range(200), 3) == 1
    with pytest.raises(ValueError, match="least_recall"):
        index.search(vectors, least_recall=1.5)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [0.0, 2.0]),
        (3, [-3.0, 1.0]),
        (4, None),
    ]
    rows += [
        (5, [0.0, 0.0]),
        (6, [1.0, None]),
        (7, [np.nan, 1.0]),
        (8, [1.0, -np.inf]),
        (9, []),
    ]
    rows += [(10, [1.0, 1.0, 1.0]), (None, [1.0, 1.0])]
    vectors = with_conflicting_columns(create_dataframe(spark, rows, VECTORS_SCHEMA))
    result = (
        PermutationIndex.build(vectors, shard_rows=1)
        .search(vectors, block_rows=1)
        .collect()
    )
    assert sorted(map(tuple, result)) == [
        (1, 1, 2, 0.0),
        (1, 2, 3, -3.0),
        (2, 1, 3, 2.0),
        (2, 2, 1, 0.0),
        (3, 1, 2, 2.0),
        (3, 2, 1, -3.0),
    ]


def test_breaks_ties_between_duplicates_by_smallest_id(spark):
    matrix = np.random.default_rng(3).normal(size=(1500, 16))
    matrix[::3] = matrix[0] * 9
    vectors = create_dataframe(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    result = PermutationIndex.build(vectors, shard_rows=700).search(
        vectors.filter("vec_id = 6"), k=4
    )
    assert [row.vec_id for row in sorted(result.collect())] == [0, 3, 9, 12]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors = create_dataframe(spark, rows, VECTORS_SCHEMA)
    assert PermutationIndex.build(vectors).search(vectors).collect() == []


def test_save_and_load_preserves_search_results(spark, output):
    matrix = np.random.default_rng(4).normal(size=(900, 16))
    vectors = create_dataframe(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    index = PermutationIndex.build(vectors, shard_rows=400)
    queries = vectors.filter("vec_id < 5")
    with pytest.raises(FileNotFoundError):
        PermutationIndex.load(spark, output)
    index.save(output)
    result = PermutationIndex.load(spark, output).search(queries, k=3).collect()
    assert sorted(result) == sorted(index.search(queries, k=3).collect())
    assert len(result) == 15

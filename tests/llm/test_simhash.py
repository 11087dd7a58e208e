"""Test SimHash grouping and pigeonhole search against brute-force implementations."""

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from hourbook.llm import simhash
from hourbook.llm.pigeonhole import (
    SECTION_BITS,
    Partitioning,
    allocate_thresholds,
    unpack_bits,
    partition_bits,
    partition_count,
    section_values,
)
from hourbook.llm.queries import near_duplicate_groups
from tests.llm.corpora import (
    documents,
    create_dataframe,
    normalize_rows,
    edge_case_rows,
    read_table_rows,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_by_hamming_distance(values, max_distance):
    pairs = combinations(set(values), 2)
    return connected_components(
        values,
        [p for p in pairs if ((p[0] ^ p[1]) % 2**64).bit_count() <= max_distance],
    )


def brute_force_dedup(rows):
    fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in normalize_rows(rows)
    ]
    groups = group_by_hamming_distance([value for _, value in fingerprints], 3)
    return sorted(
        (
            doc_id,
            value,
            min(
                other_id
                for other_id, other_value in fingerprints
                if other_value in groups[value]
            ),
        )
        for doc_id, value in fingerprints
    )


def test_edge_cases_match_brute_force(spark):
    actual = simhash.simhash_groups(documents(spark, edge_case_rows())).collect()
    assert sorted(
        (doc_id, value % 2**64, group_id) for doc_id, value, group_id in actual
    ) == brute_force_dedup(edge_case_rows())


def test_near_duplicate_groups_match_brute_force(spark, small_company):
    expected = brute_force_dedup(
        read_table_rows(small_company, "documents", "doc_id", "text")
    )
    actual = sorted(map(tuple, near_duplicate_groups(spark, small_company).collect()))
    assert actual == [
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected
    ]


@pytest.mark.parametrize(
    "partitions, distance", [(2, 3), (3, 3), (4, 3), (1, 0), (3, 5)]
)
def test_spanning_edges_preserve_components_for_any_partition_count(
    spark, monkeypatch, partitions, distance
):
    monkeypatch.setattr(simhash, "partition_count", lambda *_: partitions)
    rng, values = random.Random(1), []
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 6)))
            values.append(value)
    dense_cluster = [values[0] ^ rng.getrandbits(16) for _ in range(300)]
    values = [value - 2**63 for value in {*values, *dense_cluster}]
    fingerprints_df = create_dataframe(
        spark, [(value,) for value in values], "fingerprint long"
    )
    edges = simhash.find_spanning_edges(
        fingerprints_df, distance, page_size=16
    ).collect()
    assert connected_components(values, edges) == group_by_hamming_distance(
        values, distance
    )
    assert len(edges) <= 4 * len(values)


def test_thresholds_minimize_cost_of_exact_search():
    costs = np.random.default_rng(1).exponential(size=(3, 40, 5)).cumsum(axis=2)
    valid_allocations = [
        t for t in product(range(-1, 4), repeat=3) if sum(t) == 3 - 3 + 1
    ]
    for query, thresholds in enumerate(allocate_thresholds(costs).T):
        assert tuple(thresholds) == min(
            valid_allocations, key=lambda t: costs[range(3), query, np.add(t, 1)].sum()
        )


def test_correlated_bits_share_a_partition_that_is_skipped_when_skewed():
    rng = np.random.default_rng(2)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 4))
    values = (
        rng.integers(-(2**63), 2**63, 5000) & ~correlated_mask
        | rng.integers(0, 2, 5000) * correlated_mask
    )
    bits = unpack_bits(values).astype(int)
    partitions = partition_bits(bits.T @ bits, len(values), 4)
    assert sorted(partitions[0]) == list(range(0, 64, 4))
    assert sorted(np.concatenate(partitions)) == list(range(64))

    sections = section_values(partitions, values)
    counts = np.stack(
        [np.bincount(section, minlength=1 << SECTION_BITS) for section in sections]
    )
    thresholds = Partitioning.of(partitions, 3, counts).thresholds(values)
    assert (thresholds[0] == -1).all() and (thresholds.sum(axis=0) == 0).all()


def test_partition_count_decreases_as_corpus_grows():
    assert [partition_count(10**power, 3) for power in (5, 8, 11)] == [4, 2, 2]


def test_empty_input_returns_no_rows(spark):
    assert simhash.simhash_groups(documents(spark, [])).collect() == []

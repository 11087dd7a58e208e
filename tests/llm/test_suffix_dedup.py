"""Test suffix arrays and byte-span deduplication against brute-force implementations."""

import os
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourbook.llm.arrays import find_true_runs
from hourbook.llm.queries import repeated_byte_spans
from hourbook.llm.suffix_array import permuted_lcp, build_suffix_array
from hourbook.llm.suffix_dedup import remove_repeated_bytes, deduplicate_byte_spans
from tests.llm.corpora import (
    documents,
    create_dataframe,
    normalize_rows,
    edge_case_rows,
    generate_text,
    read_table_rows,
)

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"abaab" * 5, b"\x00", b"\xff"])
)


@settings(deadline=None, max_examples=200, derandomize=True)
@given(st.binary(max_size=80) | REPETITIVE_CHUNKS.map(b"".join))
def test_suffix_array_and_lcp_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = sorted(text[i:] for i in range(len(text)))
    assert [text[i:] for i in suffix_array] == suffixes
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp


def brute_force_dedup(rows, length):
    seen = set()
    for doc_id, text in normalize_rows(rows):
        data = text.encode()
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                removed_mask[i : i + length] = True
            seen.add(data[i : i + length])
        retained_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        yield doc_id, len(data), removed_mask.sum(), list(
            zip(*find_true_runs(removed_mask))
        ), retained_bytes


def collect_dedup_results(result_df):
    for row in result_df.collect():
        yield row.doc_id, row.n_bytes, row.n_removed, list(
            map(tuple, row.spans)
        ), bytes(row.kept)


@pytest.mark.parametrize("length, block_bytes", [(100, 1 << 23), (7, 30_000)])
def test_edge_cases_match_brute_force(spark, length, block_bytes):
    docs_df = documents(spark, edge_case_rows())
    result_df = remove_repeated_bytes(docs_df, length=length, block_bytes=block_bytes)
    assert sorted(collect_dedup_results(result_df)) == sorted(
        brute_force_dedup(edge_case_rows(), length)
    )


def test_partitions_exceeding_shard_size_match_brute_force(spark):
    shared_passage = generate_text("hot", 40)
    rows = [
        (n, f"{generate_text(n % 70, 8)} {shared_passage} {generate_text(-n, 8)}")
        for n in range(150)
    ]
    rows += [(n, generate_text("copied", 60)) for n in range(150, 250)] + [
        (250, "z" * 20_000)
    ]
    result_df = remove_repeated_bytes(
        documents(spark, rows), shard_bytes=12_000, block_bytes=1 << 19
    )
    assert sorted(collect_dedup_results(result_df)) == sorted(
        brute_force_dedup(rows, 100)
    )


def test_matches_do_not_cross_document_boundaries(spark):
    rows = [(1, "xxabc"), (2, "defyy"), (3, "abcdef"), (4, "qabcdefq")]
    result_df = remove_repeated_bytes(documents(spark, rows), length=6)
    assert {row.doc_id: row.text for row in result_df.collect()} == {
        **dict(rows),
        4: "qq",
    }


def test_rewritten_documents_have_valid_utf8_and_updated_lengths(spark):
    # "é" and "è" share their first byte, so the duplicate span ends inside a character.
    rows = [
        (1, "abcdefé", 7),
        (2, "xabcdefèy", 9),
        (3, "abcdef", 6),
        (4, None, None),
        (5, "", 0),
    ]
    result_df = deduplicate_byte_spans(
        create_dataframe(spark, rows, "doc_id long, text string, n_chars long"),
        length=6,
    )
    assert sorted(map(tuple, result_df.collect())) == [
        rows[0],
        (2, "xy", 2),
        rows[3],
        rows[4],
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []


def test_repeated_byte_spans_match_brute_force(spark, small_company):
    rows = read_table_rows(small_company, "documents", "doc_id", "text")
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), sha256(retained_bytes).hexdigest())
        for doc_id, n_bytes, n_removed, spans, retained_bytes in brute_force_dedup(
            rows, 100
        )
    ]
    assert (
        sorted(map(tuple, repeated_byte_spans(spark, small_company).collect()))
        == expected
    )

"""Test word-window deduplication against brute-force and SQL implementations."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from hourbook.llm import tally
from hourbook.llm.corpus import Blocks, select_documents
from hourbook.llm.hashing import mix64
from hourbook.llm.queries import REPEATED_WORD_WINDOWS_SQL, repeated_word_windows
from hourbook.llm.substring_dedup import remove_repeated_windows
from tests.llm.corpora import documents, normalize_rows, edge_case_rows, generate_text


def brute_force_dedup(rows, width, min_count=2):
    tokenized_docs = [
        (doc_id, text.encode().split()) for doc_id, text in normalize_rows(rows)
    ]
    doc_ids_by_window = {}
    for doc_id, words in tokenized_docs:
        for i in range(len(words) - width + 1):
            doc_ids_by_window.setdefault(tuple(words[i : i + width]), []).append(doc_id)
    for doc_id, words in tokenized_docs:
        removed_positions = set()
        for i in range(len(words) - width + 1):
            doc_ids = doc_ids_by_window[tuple(words[i : i + width])]
            if doc_ids[0] < doc_id and len(doc_ids) >= min_count:
                removed_positions.update(range(i, i + width))
        retained_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), sorted(
            removed_positions
        ), retained_words


def collect_dedup_results(result_df):
    for row in result_df.collect():
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:]))
        removed_positions = [
            i for span in row.spans for i in range(span.start, span.end)
        ]
        yield row.doc_id, row.n_words, row.n_removed, removed_positions, row.text.encode().split()


@pytest.mark.parametrize(
    "width, least_count, block_bytes", [(13, 2, 1 << 23), (2, 3, 9000)]
)
def test_edge_cases_match_brute_force(spark, width, least_count, block_bytes):
    result_df = remove_repeated_windows(
        documents(spark, edge_case_rows()),
        width=width,
        least_count=least_count,
        block_bytes=block_bytes,
    )
    assert sorted(collect_dedup_results(result_df)) == sorted(
        brute_force_dedup(edge_case_rows(), width, least_count)
    )


def test_preserves_whitespace_and_extra_columns(spark):
    rows = [(1, "a b c"), (2, "x\ta\nb  c  y\n"), (3, "p q r p q r")]
    actual = (
        remove_repeated_windows(documents(spark, rows), width=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == ["a b c", "x\ty\n", "p q r p q r"]
    assert actual[1].attributes["a.b"] == "a.b"


def test_distinguishes_words_with_colliding_polynomial_hashes(spark):
    word = "".join("ab"[i.bit_count() % 2] for i in range(1 << 15))
    complement = word.translate(str.maketrans("ab", "ba"))
    result_df = remove_repeated_windows(
        documents(spark, [(1, word), (2, complement), (3, word)]), width=1
    )
    assert {row.doc_id: row.n_removed for row in result_df.collect()} == {
        1: 0,
        2: 0,
        3: 1,
    }


@pytest.mark.parametrize("fan_out", [tally.MAX_FAN_OUT, 3])
def test_passage_in_every_document_is_kept_once_for_any_fan_out(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(tally, "MAX_FAN_OUT", fan_out)
    rows = [
        (n, f"{generate_text(n, 5)} {generate_text('hot', 30)} {generate_text(-n, 5)}")
        for n in range(1, 600)
    ]
    result_df = remove_repeated_windows(
        documents(spark, rows), least_count=3, block_bytes=20_000
    )
    assert sorted(collect_dedup_results(result_df)) == sorted(
        brute_force_dedup(rows, 13, 3)
    )


@pytest.mark.parametrize("first_keys, second_keys", [(150, 1000), (1000, 7)])
def test_collisions_in_either_hash_are_resolved_by_the_other(
    spark, first_keys, second_keys
):
    numbers = [n % 200 for n in range(260)]

    def compute_fingerprints(block):
        block_numbers = block["text"].cast(pa.uint64()).to_numpy()
        return tally.Fingerprints(
            mix64(block_numbers % first_keys), block["doc_id"].to_numpy()
        )

    def compute_secondary_hashes(fingerprints):
        return mix64(np.array(numbers, np.uint64)[fingerprints.values] % second_keys)

    def build_result(block, fingerprints, key_stats):
        return pa.table(
            {
                "doc_id": fingerprints.values,
                "n": key_stats.counts,
                "least": key_stats.least,
            }
        )

    docs_df = select_documents(documents(spark, list(enumerate(map(str, numbers)))))
    result_df = tally.map_with_verified_key_stats(
        Blocks(docs_df, 5),
        compute_fingerprints,
        compute_secondary_hashes,
        build_result,
        "doc_id long, n long, least long",
    )
    expected = [
        (doc_id, numbers.count(n), numbers.index(n)) for doc_id, n in enumerate(numbers)
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_windows(documents(spark, [])).collect() == []


def test_repeated_word_windows_match_reference_sql(spark, small_company):
    actual = sorted(map(tuple, repeated_word_windows(spark, small_company).collect()))
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_company}/documents.parquet").create_view(
            "documents"
        )
        assert actual == sorted(connection.sql(REPEATED_WORD_WINDOWS_SQL).fetchall())
    assert any(n_removed for _, _, n_removed, _ in actual)

"""Test encoding, the token store and sequence packing against the reference tokenizer."""

import zlib
from functools import cache
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from hourbook.llm.encoding import Encoder
from hourbook.llm.packing import first_fit_decreasing, pack_sequences
from hourbook.llm.queries import packed_pieces, stored_token_ids
from hourbook.llm.texts import Texts
from hourbook.llm.token_store import StorageLayout, TokenStore
from tests.llm.corpora import (
    documents,
    normalize_rows,
    edge_case_rows,
    reference_token_ids,
    generate_text,
    read_table_rows,
    tokenizer_path,
)

EDGE_CASE_STRINGS = [
    *" \n\t\r\x0b\x1c\x85\xa0   　aé1.'日😀",
    "  ",
    "'s",
    "<|endoftext|>",
]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@cache
def encoder(name):
    return Encoder(Tokenizer.from_file(tokenizer_path(name)))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=200, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=30).map("".join),
        max_size=5,
    )
)
def test_batch_encoding_matches_tokenizer(name, texts):
    ids, offsets = encoder(name).encode(
        Texts.of(pa.array(texts, pa.string())), end_id=7
    )
    actual = [token_ids.tolist() for token_ids in np.split(ids, offsets)[1:-1]]
    assert actual == [[*reference_token_ids(text, name), 7] for text in texts]


def test_token_ids_stay_correct_across_word_cache_evictions(monkeypatch):
    monkeypatch.setattr("hourbook.llm.encoding.REMEMBERED_BYTES", 900)
    for seed in (1, 1, 2, 3, 1, 2):
        text = generate_text(seed, 80)
        ids, _ = encoder("byte_bpe_50k.json").encode(Texts.of(pa.array([text])))
        assert ids.tolist() == reference_token_ids(text)


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_store_round_trips_edge_cases(spark, many_partitions, output, encoding):
    store = TokenStore(spark, output)
    store.write(
        documents(spark, edge_case_rows()), end_id=2, layout=StorageLayout(encoding)
    )
    encoded_docs = [
        [*reference_token_ids(text), 2] for _, text in normalize_rows(edge_case_rows())
    ]
    starts = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(
            normalize_rows(edge_case_rows()), starts, encoded_docs
        )
    ]
    assert list(map(tuple, store.read().orderBy("start").collect())) == expected

    files = sorted(Path(store.tokens_path).glob("*.parquet"))
    assert [
        ids for file in files for ids in pq.read_table(file)["token_ids"].to_pylist()
    ] == encoded_docs
    column = pq.read_metadata(files[-1]).row_group(0).column(4)
    assert (
        "DELTA_BINARY_PACKED" if encoding == "delta" else "RLE_DICTIONARY"
    ) in column.encodings


def count_scanned_rows(df):
    """Execute ``df`` and return the number of rows output by the Parquet scan of its token files."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(n) for n in range(leaves.size()))
    return max(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_reads_use_predicate_pushdown(spark, settings, output):
    settings({"spark.sql.adaptive.enabled": "false"})
    rows = [(n, generate_text(n, 60)) for n in range(1200)]
    layout = StorageLayout(row_group_bytes=40_000, page_rows=8)
    store = TokenStore(spark, output).write(
        documents(spark, rows), end_id=2, layout=layout
    )
    footer = pq.read_metadata(next(Path(store.tokens_path).glob("*.parquet")))
    row_group = footer.row_group(0)
    assert footer.num_row_groups > 1 and row_group.num_rows > 32
    assert row_group.column(0).has_column_index and row_group.column(4).has_offset_index
    assert count_scanned_rows(store.read().filter("doc_id = 700")) <= 16

    token_stream = [
        token for _, text in rows for token in [*reference_token_ids(text), 2]
    ]
    n_tokens = len(token_stream)
    for start, end in [
        (0, 5),
        (30_000, 150_000),
        (n_tokens - 3, 10**9),
        (9, 9),
        (n_tokens, 10**10),
    ]:
        pieces = sorted(store.read_range(start, end).collect())
        assert [token for piece in pieces for token in piece.token_ids] == token_stream[
            start:end
        ]
    assert count_scanned_rows(store.read_range(100_000, 100_500)) <= 32


def test_empty_store_can_be_read_but_not_overwritten(spark, output):
    store = TokenStore(spark, output).write(documents(spark, []), end_id=2)
    assert store.read().collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(documents(spark, [(1, "a")]), end_id=2)


def test_stored_token_ids_match_tokenizer(spark, small_company):
    rows = normalize_rows(read_table_rows(small_company, "documents", "doc_id", "text"))
    encoded_docs = [[*reference_token_ids(text), 2] for _, text in rows]
    starts = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (row[0], start, len(ids), checksum(ids))
        for row, start, ids in zip(rows, starts, encoded_docs)
    ]
    assert (
        sorted(map(tuple, stored_token_ids(spark, small_company).collect())) == expected
    )


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_decreasing_matches_brute_force(sizes):
    loads = [0] * len(sizes)
    bins = [None] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bins[item] = next(n for n, load in enumerate(loads) if load + sizes[item] <= 20)
        loads[bins[item]] += sizes[item]
    assert first_fit_decreasing(np.array(sizes, int), 20).tolist() == bins


def test_packing_edge_cases_is_lossless_and_order_independent(spark):
    def pack(rows):
        options = {"end_id": 1, "capacity": 256, "pad_id": 9, "group_bytes": 60_000}
        return sorted(pack_sequences(documents(spark, rows), **options).collect())

    sequences, pieces = pack(edge_case_rows()), []
    assert sequences == pack(edge_case_rows()[::-1])
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.token_ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            offset += piece.length
            pieces.append(
                (
                    piece.doc_id,
                    piece.doc_tokens,
                    piece.start,
                    ids[piece.offset : offset],
                )
            )
        assert offset == sequence.n_tokens and ids[offset:] == [9] * (256 - offset)

    encoded_docs = [
        (doc_id, [*reference_token_ids(text), 1])
        for doc_id, text in normalize_rows(edge_case_rows())
    ]
    assert sorted(pieces) == sorted(
        (doc_id, len(ids), offset, ids[offset : offset + 256])
        for doc_id, ids in encoded_docs
        for offset in range(0, len(ids), 256)
    )


def test_empty_input_returns_no_sequences(spark):
    assert pack_sequences(documents(spark, []), end_id=1).collect() == []


def test_packed_pieces_cover_all_tokens_with_little_padding(spark, medium_company):
    texts = dict(read_table_rows(medium_company, "documents", "doc_id", "text"))
    pieces = sorted(packed_pieces(spark, medium_company).collect())
    assert {piece.doc_id for piece in pieces} == set(texts)
    for doc_id, doc_pieces in groupby(pieces, lambda piece: piece.doc_id):
        ids = [*reference_token_ids(texts[doc_id]), 1]
        start = 0
        for piece in doc_pieces:
            assert (piece.start, piece.doc_tokens) == (start, len(ids))
            assert piece.ids_crc32 == checksum(ids[start : start + piece.length])
            assert piece.offset + piece.length <= 2048
            start += piece.length
        assert start == len(ids)
    total_capacity = 2048 * len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) > 0.99 * total_capacity

"""Tests for the padding limit on lengths that first-fit packs poorly. All text is synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourbook.llm.packing import fill_gaps, first_fit_decreasing, pack_sequences
from hourbook.llm.queries import explode_pieces
from tests.llm.corpora import documents, reference_token_ids

CAPACITY = 32


@settings(deadline=None)
@given(
    st.lists(st.integers(1, CAPACITY), min_size=1), st.sampled_from([0, 0.02, 0.2, 0.9])
)
def test_fill_gaps_packs_each_token_once_within_padding_limit(sizes, max_padding):
    sizes = np.array(sizes)
    initial_bins = first_fit_decreasing(sizes, CAPACITY)
    items, starts, lengths, bins = fill_gaps(sizes, initial_bins, CAPACITY, max_padding)

    packed_tokens = [
        (item, start + offset)
        for item, start, n in zip(items, starts, lengths)
        for offset in range(n)
    ]
    assert sorted(packed_tokens) == [
        (item, offset) for item, size in enumerate(sizes) for offset in range(size)
    ]
    bin_loads = np.bincount(bins, lengths)
    assert lengths.min() > 0 and bin_loads.min() > 0 and bin_loads.max() <= CAPACITY
    padding = len(bin_loads) * CAPACITY - sizes.sum()
    assert padding < CAPACITY or padding <= round(
        max_padding * len(bin_loads) * CAPACITY, 6
    )


def test_items_are_not_split_when_first_fit_meets_padding_limit():
    sizes = np.array([31] * 40)
    initial_bins = first_fit_decreasing(sizes, CAPACITY)
    _, starts, lengths, bins = fill_gaps(sizes, initial_bins, CAPACITY, 0.05)
    assert not starts.any()
    assert (lengths.tolist(), bins.tolist()) == (sizes.tolist(), initial_bins.tolist())


def test_documents_just_over_half_capacity_meet_padding_limit(spark):
    rows = [(n, " word" * (CAPACITY // 2)) for n in range(300)] + [
        (300, None),
        (301, ""),
    ]
    sequences = pack_sequences(
        documents(spark, rows), end_id=1, capacity=CAPACITY, max_padding=0.01
    )
    pieces = explode_pieces(sequences).collect()

    tokens_by_doc, sequence_lengths = {}, {}
    for piece in sorted(pieces):
        assert piece.start == len(tokens_by_doc.setdefault(piece.doc_id, []))
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*reference_token_ids(text), 1] for doc_id, text in rows
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths.get(piece.sequence_id, 0)
        sequence_lengths[piece.sequence_id] = piece.offset + piece.length
    assert sum(sequence_lengths.values()) >= 0.99 * CAPACITY * len(sequence_lengths)


@pytest.mark.parametrize("max_padding", [-0.1, 1])
def test_rejects_out_of_range_max_padding(spark, max_padding):
    with pytest.raises(ValueError, match="max_padding"):
        pack_sequences(documents(spark, []), end_id=1, max_padding=max_padding)

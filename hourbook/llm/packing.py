"""Pack tokenized documents into training sequences using first-fit decreasing bin packing."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hourbook.llm.arrays import (
    lengths_to_offsets,
    parent_indices_at,
    offsets_to_parent_indices,
    expand_ranges,
    run_offsets,
    build_struct_list_array,
)
from hourbook.llm.corpus import BLOCK_BYTES, Blocks, select_documents, sort_block
from hourbook.llm.encoding import Vocabulary
from hourbook.llm.texts import Texts
from hourbook.parameters import require_positive

BYTES_PER_ID = 4

_SEQUENCES_SCHEMA = """
    sequence_id long, n_tokens long, token_ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""


def pack_sequences(
    docs: DataFrame,
    *,
    end_id: int,
    capacity: int = 2048,
    max_padding: float | None = None,
    pad_id: int = 0,
    tokenizer: str | None = None,
    seed: int = 0,
    group_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Pack each document's token ids, followed by ``end_id``, into sequences of ``capacity`` ids.

    A document longer than a sequence is split into full-length pieces and a remainder. Documents
    are randomly partitioned by ``seed`` into groups of about ``group_bytes`` of text, and each
    group is packed independently. The result does not depend on the cluster or on row order.

    Documents just over half a sequence long leave almost half of it empty under any placement.
    If ``max_padding`` is set, a group's emptiest sequences are split to fill the gaps in the others
    until padding is at most that fraction of the group, or less than one sequence. Otherwise, no
    further splits are made.

    Each sequence has a unique ``sequence_id``, ``n_tokens`` before padding, ``token_ids`` as
    little-endian uint32 values padded with ``pad_id``, and its ``pieces`` in order. A piece is
    ``length`` ids from position ``start`` of a ``doc_tokens``-long document, placed at ``offset``.

    A null or empty text encodes to just ``end_id``. Pieces of equal length are placed in document
    id order. Rows with duplicate ids are each packed, and rows with a null id are dropped. Other
    columns are ignored, and empty input returns no sequences.
    """
    require_positive(capacity=capacity)
    if max_padding is not None and not 0 <= max_padding < 1:
        raise ValueError(
            f"max_padding must be at least 0 and under 1, got {max_padding}"
        )
    vocabulary = Vocabulary.load(docs.sparkSession, tokenizer)

    def tokenize_and_pack(group: pa.Table) -> pa.Table:
        group = sort_block(group)
        token_ids, offsets = vocabulary.encoder().encode(
            Texts.of(group["text"]), end_id
        )
        return _pack_group(group, token_ids, offsets, capacity, max_padding, pad_id)

    groups = Blocks.of(select_documents(docs), group_bytes, seed=seed)
    return groups.grouped().applyInArrow(tokenize_and_pack, _SEQUENCES_SCHEMA)


class TournamentTree:
    """Binary tree over bins, where each node stores the maximum free capacity in its subtree."""

    def __init__(self, n_bins: int, capacity: int) -> None:
        self._leaves = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> int:
        """Place an item in the first bin with enough free capacity and return that bin's index."""
        free_capacity, node = self._room, 1
        while node < self._leaves:
            node = 2 * node if free_capacity[2 * node] >= size else 2 * node + 1
        free_capacity[node] -= size
        bin_index = node - self._leaves
        while node := node // 2:
            free_capacity[node] = max(
                free_capacity[2 * node], free_capacity[2 * node + 1]
            )
        return bin_index


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, placing items largest first into the first bin they fit."""
    tree = TournamentTree(len(sizes), capacity)
    bins = np.empty(len(sizes), np.int64)
    descending_order = np.argsort(-sizes, kind="stable")
    bins[descending_order] = [
        tree.place(size) for size in sizes[descending_order].tolist()
    ]
    return bins


def fill_gaps(
    sizes: np.ndarray, bins: np.ndarray, capacity: int, max_padding: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Redistribute the emptiest bins into the largest remaining gaps to meet ``max_padding``.

    Returns the item index, offset within the item, size and bin index of each resulting piece.
    """
    total_size = int(sizes.sum())
    bin_loads = np.bincount(bins, sizes).astype(np.int64)
    max_bins = max(
        -(-total_size // capacity), int(total_size / (1 - max_padding) / capacity)
    )
    source_bins, target_bins = np.split(
        np.argsort(bin_loads, kind="stable"), [max(len(bin_loads) - max_bins, 0)]
    )
    should_move = np.isin(bins, source_bins)
    moved_items = np.flatnonzero(should_move)
    unmoved_items = np.flatnonzero(~should_move)

    # Merge the cumulative offsets of moved items and gaps, so a piece ends at either boundary.
    item_offsets = lengths_to_offsets(sizes[moved_items])
    gap_offsets = lengths_to_offsets(capacity - bin_loads[target_bins])
    split_points = np.union1d(item_offsets, gap_offsets[gap_offsets < item_offsets[-1]])
    item_indices = parent_indices_at(item_offsets, split_points[:-1])
    gap_indices = parent_indices_at(gap_offsets, split_points[:-1])
    return (
        np.append(unmoved_items, moved_items[item_indices]),
        np.append(
            np.zeros_like(unmoved_items), split_points[:-1] - item_offsets[item_indices]
        ),
        np.append(sizes[unmoved_items], np.diff(split_points)),
        np.sort(target_bins).searchsorted(
            np.append(bins[unmoved_items], target_bins[gap_indices])
        ),
    )


def _pack_group(
    group: pa.Table,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
    max_padding: float | None,
    pad_id: int,
) -> pa.Table:
    doc_tokens = np.diff(offsets)
    piece_counts = -(-doc_tokens // capacity)
    rows = offsets_to_parent_indices(lengths_to_offsets(piece_counts))
    starts = expand_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    lengths = np.minimum(doc_tokens[rows] - starts, capacity)

    bins = first_fit_decreasing(lengths, capacity)
    if max_padding is not None:
        item_indices, offsets_in_item, lengths, bins = fill_gaps(
            lengths, bins, capacity, max_padding
        )
        rows, starts = rows[item_indices], starts[item_indices] + offsets_in_item
    placement_order = np.lexsort((-lengths, bins))
    bins, rows, starts, lengths = (
        column[placement_order] for column in (bins, rows, starts, lengths)
    )
    piece_offsets = lengths_to_offsets(lengths)
    bin_offsets = piece_offsets[run_offsets(bins)]
    offsets_in_bin = piece_offsets[:-1] - bin_offsets[bins]
    n_sequences = len(bin_offsets) - 1

    padded_ids = np.full(n_sequences * capacity, pad_id, "<u4")
    for source, target, length in zip(
        offsets[rows] + starts, bins * capacity + offsets_in_bin, lengths
    ):
        padded_ids[target : target + length] = token_ids[source : source + length]
    sequences = Texts(
        padded_ids.view(np.uint8), np.arange(n_sequences + 1) * capacity * BYTES_PER_ID
    )
    pieces = {
        "doc_id": group["doc_id"].to_numpy()[rows],
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[rows],
        "offset": offsets_in_bin,
    }
    return pa.table(
        {
            "sequence_id": (group["block"][0].as_py() << 32) + np.arange(n_sequences),
            "n_tokens": np.diff(bin_offsets),
            "token_ids": sequences.column(pa.binary()),
            "pieces": build_struct_list_array(n_sequences, bins, **pieces),
        }
    )

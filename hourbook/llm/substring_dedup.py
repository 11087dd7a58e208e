"""Substring deduplication: remove word sequences that appear in an earlier document."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hourbook.llm.arrays import (
    merge_intervals,
    parent_indices_at,
    build_struct_list_array,
    window_starts,
)
from hourbook.llm.corpus import BLOCK_BYTES, Blocks, select_documents, pack_attributes
from hourbook.llm.hashing import BASE, RollingHash, hash_slices, mix64
from hourbook.llm.tally import Fingerprints, KeyStats, map_with_verified_key_stats
from hourbook.llm.texts import Texts, is_space
from hourbook.parameters import require_positive

_RESULT_SCHEMA = """
    doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>,
    text string
"""


def remove_repeated_windows(
    docs: DataFrame,
    *,
    width: int = 13,
    least_count: int = 2,
    block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every window of ``width`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and not normalized. Each window gets a Rabin-Karp hash, and
    the hashes are counted across the whole input; a window is removed only if it occurs at least
    ``least_count`` times. Trillions of windows produce millions of 64-bit hash collisions, so each
    duplicate is verified with a second, independent hash. With ``n`` windows, the false positive
    probability per window is then at most about ``(n / 2**64) ** 2``.

    The result has ``doc_id``, ``n_words``, ``n_removed``, the maximal removed ``spans`` as
    zero-based, end-exclusive word ranges, the remaining ``text`` with its original whitespace, and
    all other input columns in the ``attributes`` struct.

    Null text is treated as empty, and text shorter than a window is unchanged. Windows repeated
    only within a document, or among rows with the same id, are retained. Rows with duplicate ids
    each produce a result, rows with a null id are dropped, and empty input produces empty output.
    """
    require_positive(width=width, least_count=least_count)
    documents = select_documents(docs, pack_attributes(docs))
    return map_with_verified_key_stats(
        Blocks.of(
            documents, block_bytes, docs.sparkSession.sparkContext.defaultParallelism
        ),
        partial(_hash_windows, width),
        partial(_compute_secondary_hashes, width),
        partial(_remove_repeats, width, least_count),
        StructType.fromDDL(_RESULT_SCHEMA).add(documents.schema["attributes"]),
    )


@dataclass(frozen=True)
class _Windows(Fingerprints):
    """Each window's hash, document id and first word index, plus the block's word hashes and offsets."""

    first_words: np.ndarray
    word_hashes: np.ndarray
    word_starts: np.ndarray
    word_offsets: np.ndarray


def _hash_windows(width: int, block: pa.Table) -> _Windows:
    texts = Texts.of(block["text"])
    starts, ends = _word_bounds(texts)
    word_offsets = np.searchsorted(starts, texts.offsets)
    first_words = window_starts(word_offsets, width)
    word_hashes = hash_slices(texts.data, starts, ends)
    window_hashes = RollingHash(word_hashes).windows(width)[first_words]
    doc_ids = block["doc_id"].to_numpy().repeat(np.diff(word_offsets))[first_words]
    return _Windows(
        window_hashes, doc_ids, first_words, word_hashes, starts, word_offsets
    )


def _compute_secondary_hashes(width: int, windows: _Windows) -> np.ndarray:
    """Apply the same rolling hash to remixed word hashes, so collisions differ from the primary's."""
    return RollingHash(mix64(windows.word_hashes + BASE)).windows(width)[
        windows.first_words
    ]


def _word_bounds(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    in_word = ~is_space(texts.data)
    is_boundary = np.diff(in_word, prepend=False, append=False)
    is_boundary[texts.offsets] = True
    return (
        np.flatnonzero(is_boundary[:-1] & in_word),
        np.flatnonzero(is_boundary[1:] & in_word) + 1,
    )


def _remove_repeats(
    width: int, least_count: int, block: pa.Table, windows: _Windows, tally: KeyStats
) -> pa.Table:
    texts = Texts.of(block["text"])
    offsets = windows.word_offsets
    dup_starts = windows.first_words[
        (tally.least < windows.values) & (tally.counts >= least_count)
    ]
    rows, starts, ends = merge_intervals(
        parent_indices_at(offsets, dup_starts), dup_starts, dup_starts + width
    )

    # Remove each span's trailing whitespace along with its words.
    byte_offsets = np.append(windows.word_starts, len(texts.data))
    byte_ends = np.minimum(byte_offsets[ends], texts.offsets[rows + 1])
    spans = {"start": starts - offsets[rows], "end": ends - offsets[rows]}
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": np.diff(offsets),
            "n_removed": np.bincount(rows, ends - starts, len(texts)).astype(np.int64),
            "spans": build_struct_list_array(len(texts), rows, **spans),
            "text": texts.without(rows, byte_offsets[starts], byte_ends).column(
                pa.string()
            ),
            "attributes": block["attributes"],
        }
    )

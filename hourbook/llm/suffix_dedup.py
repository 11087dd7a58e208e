"""Exact substring deduplication using suffix arrays over shards of the corpus.

A *window* is a substring of ``length`` bytes. A suffix array finds duplicate windows within one
shard, so the corpus is partitioned to co-locate identical windows:

1. A window's *anchor* is its minimizer: the half-length substring with the smallest hash. Identical
   windows have the same anchor and adjacent windows usually do, so anchors are few enough to count.
2. A window whose anchor occurs once is unique. All others are routed to the anchor's *home*, the
   first corpus segment containing it. Adjacent windows with the same home form one *passage*.
3. Each shard holds complete homes, and its suffix array finds the windows that also occur earlier.

A home too large for one shard is split by salting. The first occurrence of a window in each part
remains unresolved, so these few windows go through another pass, each as its own anchor. Hashes
only determine where bytes are compared, so collisions affect performance but not correctness.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourbook.functions.chance import hash_to_bucket
from hourbook.llm.arrays import (
    merge_intervals,
    lengths_to_offsets,
    parent_indices_at,
    expand_ranges,
    run_offsets,
    build_struct_list_array,
    find_true_runs,
)
from hourbook.llm.corpus import (
    BLOCK_BYTES,
    Blocks,
    select_documents,
    restore_document_columns,
    pack_attributes,
    sort_block,
    materialize_compact,
)
from hourbook.llm.hashing import hash_grams, mix64
from hourbook.llm.suffix_array import permuted_lcp, build_suffix_array
from hourbook.llm.tally import Fingerprints, KeyStats, map_with_key_stats
from hourbook.llm.texts import Texts
from hourbook.parameters import require_positive

SHARD_BYTES = 1 << 20

# Number of windows per chunk of the anchor search, small enough to keep the arrays in cache.
_WINDOWS_PER_STEP = 1 << 15

# A home's id is the document id times this odd number, plus the segment index within the document.
_SEGMENTS_PER_DOCUMENT = 1_000_003

_CORPUS_ORDER = [
    ("doc_id", "ascending"),
    ("copy_no", "ascending"),
    ("start", "ascending"),
]
_PASSAGE_SCHEMA = "doc_id long, copy_no long, start long, end long, text binary"
_RESULT_SCHEMA = """
    doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>,
    kept binary, text string
"""


def remove_repeated_bytes(
    docs: DataFrame,
    *,
    length: int = 100,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that has an earlier occurrence.

    An occurrence is earlier if it has a smaller document id, or a smaller offset in the same
    document. Substrings may overlap, never cross documents, and are matched on the original input.

    Returns one row per document with ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (maximal
    removed ranges as half-open UTF-8 byte offsets), ``kept`` (the remaining bytes), ``text`` (the
    remaining bytes without partial characters) and ``attributes`` (a struct of the other columns).

    A null text is treated as empty and stays null in ``text``. Rows sharing an id are separate
    documents ordered by text, so a duplicate row counts as a later occurrence. Rows with a null id
    are dropped, and empty input produces empty output.
    """
    require_positive(length=length)
    if shard_bytes < 8 * length:
        raise ValueError(
            f"shard_bytes must be at least 8 times length, got {shard_bytes}"
        )
    documents = select_documents(
        docs, pack_attributes(docs), F.isnull("text").alias("is_null")
    )
    blocks = Blocks.of(
        documents, block_bytes, docs.sparkSession.sparkContext.defaultParallelism
    )

    pending = blocks
    anchor_length = (length + 1) // 2
    duplicate_spans = []
    while True:
        passages = _find_shared_passages(pending, length, anchor_length, shard_bytes)
        results = _compare_in_shards(passages, length, shard_bytes)
        duplicate_spans.append(results.filter(F.isnull("text")).drop("text"))
        unresolved = results.filter(F.isnotnull("text"))
        if unresolved.isEmpty():
            break
        pending = Blocks.of(unresolved, block_bytes // 8 + 1)
        anchor_length = length

    spans = blocks.grouped(reduce(DataFrame.unionByName, duplicate_spans))
    schema = StructType.fromDDL(_RESULT_SCHEMA).add(documents.schema["attributes"])
    return blocks.grouped().cogroup(spans).applyInArrow(_remove_spans, schema)


def deduplicate_byte_spans(docs: DataFrame, *, length: int = 100) -> DataFrame:
    """Remove duplicate spans from ``docs``, dropping documents whose text is removed entirely."""
    result = remove_repeated_bytes(docs, length=length)
    return restore_document_columns(docs, result.filter("n_removed = 0 OR text != ''"))


@dataclass(frozen=True)
class _Anchors(Fingerprints):
    """Each anchor's hash, segment id, row index and range of window start positions."""

    rows: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray


def _find_shared_passages(
    blocks: Blocks, length: int, anchor_length: int, shard_bytes: int
) -> DataFrame:
    # At this size, each part of a split home holds several times more windows than a segment has
    # distinct windows, so each additional pass resolves most of its input.
    stretch_bytes = shard_bytes // (4 * length)
    return materialize_compact(
        map_with_key_stats(
            blocks,
            partial(_find_anchors, length, anchor_length, stretch_bytes),
            partial(_route_passages, length),
            f"{_PASSAGE_SCHEMA}, home long",
        )
    )


def _find_anchors(
    length: int, anchor_length: int, stretch_bytes: int, block: pa.Table
) -> _Anchors:
    texts = Texts.of(block["text"])
    chunks = [np.zeros((3, 0), np.int64)]
    for offset in range(0, len(texts.data) - length + 1, _WINDOWS_PER_STEP):
        hashes = hash_grams(
            texts.data[offset : offset + _WINDOWS_PER_STEP + length - 1], anchor_length
        )
        min_positions = _sliding_argmin(hashes, length - anchor_length + 1)
        run_starts = run_offsets(min_positions)[:-1]
        min_positions = min_positions[run_starts]
        chunks.append(
            np.stack(
                [
                    run_starts + offset,
                    min_positions + offset,
                    hashes[min_positions].view(np.int64),
                ]
            )
        )
    candidates = np.concatenate(chunks, axis=1)
    run_starts, positions, hashes = candidates.take(
        run_offsets(candidates[1])[:-1], axis=1
    )

    # The search above ignores row boundaries. Keep only windows within their anchor's row.
    rows = parent_indices_at(texts.offsets, positions)
    run_ends = np.minimum(
        np.append(run_starts, len(texts.data))[1:], texts.offsets[rows + 1] - length + 1
    )
    run_starts = np.maximum(run_starts, texts.offsets[rows])
    is_valid = run_starts < run_ends
    rows = rows[is_valid]
    run_starts = run_starts[is_valid]
    run_ends = run_ends[is_valid]

    doc_ids, copy_nos, row_starts = _get_row_origins(block)
    base_segment_ids = doc_ids * _SEGMENTS_PER_DOCUMENT + (copy_nos << 48)
    segment_indices = (
        run_starts + (row_starts - texts.offsets[:-1])[rows]
    ) // stretch_bytes
    keys = mix64(hashes[is_valid].view(np.uint64))
    return _Anchors(
        keys, base_segment_ids[rows] + segment_indices, rows, run_starts, run_ends
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of every ``width`` consecutive hashes, by their upper 32 bits."""
    minima = (hashes & 0xFFFFFFFF00000000).view(np.int64) | np.arange(len(hashes))
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima & 0xFFFFFFFF


def _get_row_origins(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's document id, index among documents with that id, and start byte offset."""
    doc_ids = table["doc_id"].to_numpy()
    if "start" in table.column_names:
        return doc_ids, table["copy_no"].to_numpy(), table["start"].to_numpy()
    return (
        doc_ids,
        np.arange(len(doc_ids)) - doc_ids.searchsorted(doc_ids),
        np.zeros_like(doc_ids),
    )


def _extract_passages(
    table: pa.Table,
    texts: Texts,
    starts: np.ndarray,
    ends: np.ndarray,
    with_text: bool = True,
) -> pa.Table:
    """Convert byte ranges of the table's ``texts`` to passages with document-relative offsets."""
    rows = parent_indices_at(texts.offsets, starts)
    doc_ids, copy_nos, row_starts = _get_row_origins(table)
    shift = (row_starts - texts.offsets[:-1])[rows]
    text = pa.nulls(len(rows), pa.binary())
    if with_text:
        content = memoryview(texts.data)
        text = pa.array(
            [bytes(content[a:b]) for a, b in zip(starts, ends)], pa.binary()
        )
    return pa.table(
        {
            "doc_id": doc_ids[rows],
            "copy_no": copy_nos[rows],
            "start": starts + shift,
            "end": ends + shift,
            "text": text,
        }
    )


def _route_passages(
    length: int, block: pa.Table, anchors: _Anchors, tally: KeyStats
) -> pa.Table:
    is_shared = tally.counts > 1
    runs = run_offsets(is_shared, tally.least, anchors.values, anchors.rows)
    is_shared_run = is_shared[runs[:-1]]
    first_indices = runs[:-1][is_shared_run]
    last_indices = runs[1:][is_shared_run] - 1
    starts = anchors.firsts[first_indices]
    ends = anchors.ends[last_indices] + length - 1
    passages = _extract_passages(block, Texts.of(block["text"]), starts, ends)
    return passages.append_column("home", pa.array(tally.least[first_indices]))


def _compare_in_shards(passages: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return duplicate spans (null ``text``) and unresolved passages (non-null ``text``)."""
    num_parts = F.ceil(F.sum(F.col("end") - F.col("start")) / shard_bytes).alias(
        "parts"
    )
    oversized_homes = materialize_compact(
        passages.groupBy("home").agg(num_parts).filter("parts > 1")
    )
    salt = hash_to_bucket(F.col("parts"), "doc_id", "copy_no", "start")

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, shard_bytes):
            yield from _compare_windows(length, shard).to_batches()

    return materialize_compact(
        passages.join(oversized_homes, "home", "left")
        .withColumns(
            {"unit": F.xxhash64("home", salt), "is_split": F.isnotnull("parts")}
        )
        .drop("home", "parts")
        .repartition("unit")
        .sortWithinPartitions("unit")
        .mapInArrow(compare_partition, _PASSAGE_SCHEMA)
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Regroup passages sorted by ``unit`` into shards without splitting any unit."""
    buffered, size, last_unit = [], 0, None
    for batch in batches:
        units = batch["unit"].to_numpy()
        byte_offsets = lengths_to_offsets(
            batch["end"].to_numpy() - batch["start"].to_numpy()
        )
        slice_start = 0
        for start, end in pairwise(run_offsets(units)):
            unit_bytes = byte_offsets[end] - byte_offsets[start]
            if size and size + unit_bytes > shard_bytes and units[start] != last_unit:
                yield pa.Table.from_batches(
                    [*buffered, batch.slice(slice_start, start - slice_start)]
                )
                buffered, size, slice_start = [], 0, start
            size, last_unit = size + unit_bytes, units[start]
        buffered.append(batch.slice(slice_start))
    if size:
        yield pa.Table.from_batches(buffered)


def _compare_windows(length: int, shard: pa.Table) -> pa.Table:
    shard = shard.sort_by(_CORPUS_ORDER)
    passages = Texts.of(shard["text"])
    # Add a separator after each passage so single-symbol runs don't merge; long runs sort slowly.
    data = np.insert(passages.data, passages.offsets[1:], 0xFF)
    texts = Texts(data, lengths_to_offsets(passages.lengths + 1))
    is_window = np.zeros(len(data), bool)
    is_window[expand_ranges(texts.offsets[:-1], passages.lengths - length + 1)] = True

    # Identical windows are adjacent in the suffix array; the minimum position is the earliest.
    suffix_array = build_suffix_array(data)
    group_starts = np.flatnonzero(
        (permuted_lcp(data, suffix_array) < length)[suffix_array]
    )
    earliest = np.minimum.reduceat(
        np.where(is_window[suffix_array], suffix_array, len(data)), group_starts
    )
    is_first = np.zeros(len(data), bool)
    is_first[earliest[earliest < len(data)]] = True

    def to_passages(window_mask: np.ndarray, with_text: bool) -> pa.Table:
        starts, ends = find_true_runs(window_mask)
        return _extract_passages(shard, texts, starts, ends + length - 1, with_text)

    is_unresolved = is_first & np.repeat(shard["is_split"].to_numpy(), texts.lengths)
    return pa.concat_tables(
        [to_passages(is_window & ~is_first, False), to_passages(is_unresolved, True)]
    )


def _remove_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
    block = sort_block(block)
    spans = spans.sort_by(_CORPUS_ORDER)
    texts = Texts.of(block["text"])
    doc_ids, copy_nos, starts = _get_row_origins(spans)
    rows = block["doc_id"].to_numpy().searchsorted(doc_ids) + copy_nos
    shift = texts.offsets[rows]
    rows, starts, ends = merge_intervals(
        rows, starts + shift, spans["end"].to_numpy() + shift
    )

    shift = texts.offsets[rows]
    valid_utf8 = texts.without(
        *merge_intervals(rows, *_expand_to_char_boundaries(texts.data, starts, ends))
    )
    nullable_indices = pa.array(np.arange(len(texts)), mask=block["is_null"].to_numpy())
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": texts.lengths,
            "n_removed": np.bincount(rows, ends - starts, len(texts)).astype(np.int64),
            "spans": build_struct_list_array(
                len(texts), rows, start=starts - shift, end=ends - shift
            ),
            "kept": texts.without(rows, starts, ends).column(pa.binary()),
            "text": valid_utf8.column(pa.string()).take(nullable_indices),
            "attributes": block["attributes"],
        }
    )


def _expand_to_char_boundaries(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand byte ranges to whole UTF-8 characters, which have at most three continuation bytes."""
    is_continuation = np.append(data & 0xC0 == 0x80, False)
    for _ in range(3):
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    return starts, ends

"""Detect benchmark contamination, either verbatim or with different names, numbers and units."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    parent_indices_at,
    expand_ranges,
)
from hourbook.llm.corpus import (
    select_documents,
    map_text_batches,
    materialize_compact,
    sanitized_text,
    exclude_documents,
)
from hourbook.llm.hashing import RollingHash
from hourbook.llm.templates import to_template_symbols, to_literal_symbols
from hourbook.llm.words import Words
from hourbook.operators.skew import lookup_join
from hourbook.parameters import require_positive

# Maximum Bloom filter size in 64-bit words (16 MiB). Once it is capped, additional windows only
# let more false positives through to the join.
MAX_FILTER_WORDS = 1 << 21

# Each shift extracts six bits of a hash, which select one bit in that hash's Bloom filter word.
_BLOOM_FILTER_SHIFTS = (58, 52, 46, 40)

# A window that occurs in more items than this is boilerplate. The value does not affect results.
BOILERPLATE_ITEM_THRESHOLD = 16

_JOIN_KEYS = ["hash", "width"]
_WINDOWS_SCHEMA = """
    id long, n_words long, n_symbols long, width long, position long, hash long,
    fillers array<long>, bounds array<long>, wording array<long>
"""


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for deciding that a document contains a benchmark item.

    Windows of ``width`` words must cover ``least_words`` of the item's words, or the whole item.
    Items under ``shortest_item`` words are too generic to count as evidence. Template windows count
    only if their slot consistency is at least ``least_consistency``. Each slot counts as one word
    regardless of its value's length, so a long title or name cannot trigger a match by itself.

    Any sequence of numbers or names fits any other, so a match also requires literal words (words
    outside slots): half a window in total for a partial match, and at least one for a full match.
    """

    width: int = 8
    least_words: int = 13
    shortest_item: int = 5
    least_consistency: float = 0.8

    def __post_init__(self) -> None:
        require_positive(
            width=self.width,
            least_words=self.least_words,
            shortest_item=self.shortest_item,
        )


DEFAULT_RULE = MatchRule()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) it contains.

    Case and punctuation are ignored. Every window is hashed both verbatim and as a template, and
    the two sides are joined on the hashes. Matches at the same shift between document and item form
    an alignment, which maps the item's slot values to the document's. Its consistency is 1 if the
    mapping is one-to-one, and decreases with every value that maps to more than one other.

    Each row has ``doc_id``, ``item_id``, ``matched_words``, ``coverage`` (the fraction of the
    item's words matched), ``verbatim_words``, and the minimum ``slot_consistency`` of the accepted
    alignments. ``reparameterized`` is true if any accepted alignment changes a slot value.

    Null, empty and wordless texts match nothing. Items are deduplicated by text, keeping the
    minimum id, which may be null. Documents that share an id are evaluated together, and those with
    a null id are dropped. Other columns are ignored. If either input is empty, so is the result.
    """
    documents = select_documents(docs)
    items = materialize_compact(
        benchmark.select("item_id", sanitized_text())
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", F.xxhash64("text"))
    )
    item_windows = _flag_boilerplate(_build_item_windows(items, rule), rule)
    matches = _matches(
        materialize_compact(_find_candidate_windows(documents, item_windows)),
        item_windows,
    )
    pairs = _compute_coverage(_build_alignments(matches), rule.least_consistency)
    return (
        pairs.filter(_is_match(rule))
        .join(items.select("item", "item_id"), "item")
        .select(
            "doc_id",
            "item_id",
            "matched_words",
            (F.col("matched_words") / F.col("n_words")).alias("coverage"),
            "verbatim_words",
            "slot_consistency",
            "reparameterized",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Drop documents whose id is null or is reported by ``find_contamination``."""
    return exclude_documents(docs, find_contamination(docs, benchmark, rule=rule))


def _is_match(rule: MatchRule) -> Column:
    is_full_match = (F.col("matched_words") == F.col("n_words")) & (
        F.col("n_wording") > 0
    )
    is_partial_match = (F.col("evidence") >= rule.least_words) & (
        2 * F.col("n_wording") >= rule.width
    )
    return is_full_match | is_partial_match


def _build_item_windows(items: DataFrame, rule: MatchRule) -> DataFrame:
    """Hash every item window. An item shorter than the window width yields one narrower window."""
    widths = range(min(rule.shortest_item, rule.width), rule.width + 1)

    def hash_all_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _hash_windows(
            batch, "item", widths, lambda hashes: np.arange(len(hashes))
        )

    return materialize_compact(
        map_text_batches(
            items.select("item", "text"), hash_all_windows, _WINDOWS_SCHEMA
        )
        .filter(F.col("n_symbols") >= rule.shortest_item)
        .filter(F.col("width") == F.least("n_symbols", F.lit(rule.width)))
        .withColumnsRenamed(
            {"id": "item", "position": "item_position", "fillers": "asked"}
        )
    )


def _flag_boilerplate(windows: DataFrame, rule: MatchRule) -> DataFrame:
    """Set ``is_stock`` on generic windows that cannot produce a match even when combined.

    Slot-only windows are always flagged. Windows shared by many items are flagged unless that
    would hide a match.
    """
    is_slot_only = F.size("wording") == 0
    is_common = F.count_distinct("item") > BOILERPLATE_ITEM_THRESHOLD
    windows = lookup_join(
        windows,
        windows.groupBy(*_JOIN_KEYS).agg(is_common.alias("is_common")),
        _JOIN_KEYS,
    )
    boilerplate_coverage = (
        windows.filter(F.col("is_common") | is_slot_only)
        .groupBy("item", "n_words")
        .agg(*_coverage_aggregates(F.array("bounds"), F.col("wording")))
        .select("item", _is_match(rule).alias("suffice"))
    )
    return materialize_compact(
        lookup_join(windows, boilerplate_coverage, "item", "left")
        .withColumn("is_stock", is_slot_only | (F.col("is_common") & ~F.col("suffice")))
        .drop("is_common", "suffice")
    )


def _matches(candidates: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join document windows to item windows for every document-item pair that could match.

    A match requires a non-boilerplate window, so boilerplate windows are joined only for pairs that
    already have one. This avoids a cross product of all documents and items that share them.
    """
    distinctive_matches = candidates.join(
        item_windows.filter("NOT is_stock"), _JOIN_KEYS
    )
    pairs = distinctive_matches.select("doc_id", "item").distinct()
    boilerplate_matches = pairs.join(item_windows.filter("is_stock"), "item").join(
        candidates, ["doc_id", *_JOIN_KEYS]
    )
    return distinctive_matches.unionByName(boilerplate_matches)


def _find_candidate_windows(documents: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Prefilter document windows with a Bloom filter built from the item window hashes."""
    counts_by_width = dict(item_windows.groupBy("width").count().collect())
    filter_size = min(
        1 << (2 * sum(counts_by_width.values())).bit_length(), MAX_FILTER_WORDS
    )
    bit_masks = (
        F.expr(f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))")
        for shift in _BLOOM_FILTER_SHIFTS
    )
    nonzero_words = (
        item_windows.groupBy(F.col("hash").bitwiseAND(filter_size - 1).alias("word"))
        .agg(F.bit_or(reduce(lambda a, b: a.bitwiseOR(b), bit_masks)).alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(filter_size, np.int64)
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    bloom_broadcast = documents.sparkSession.sparkContext.broadcast(bloom)
    widths = sorted(counts_by_width) or [1]

    def probe_bloom_filter(hashes: np.ndarray) -> np.ndarray:
        filter_words = bloom_broadcast.value[hashes & (filter_size - 1)]
        indices = np.arange(len(hashes))
        for shift in _BLOOM_FILTER_SHIFTS:
            hits = np.flatnonzero(filter_words >> (hashes >> shift & 63) & 1 == 1)
            filter_words = filter_words[hits]
            hashes = hashes[hits]
            indices = indices[hits]
        return indices

    def hash_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _hash_windows(batch, "doc_id", widths, probe_bloom_filter)

    return map_text_batches(documents, hash_candidates, _WINDOWS_SCHEMA).selectExpr(
        "id AS doc_id", "width", "position", "hash", "fillers AS found"
    )


def _hash_windows(
    batch: pa.RecordBatch,
    id_column: str,
    widths: Sequence[int],
    select_positions: Callable[[np.ndarray], np.ndarray],
) -> pa.RecordBatch:
    """Return the hashes and slot values of the windows chosen by ``select_positions``.

    Each window is emitted verbatim, with empty ``fillers``, and also as a template if it has slots.
    ``bounds`` holds the word index at which each symbol starts, plus the exclusive end index.
    ``wording`` holds the indices of the literal words, those outside slots.
    """
    words = Words(batch["text"].to_pylist())
    window_batches = []
    for symbols, is_template in (
        (to_literal_symbols(words), False),
        (to_template_symbols(words), True),
    ):
        rolling_hash = RollingHash(symbols.hashes)
        is_literal = np.ones(len(symbols.hashes), bool)
        is_literal[symbols.slots] = False
        for width in widths:
            hashes = rolling_hash.windows(width).view(np.int64)
            starts = select_positions(hashes)
            rows = parent_indices_at(symbols.offsets, starts)
            first_slots = symbols.slots.searchsorted(starts)
            slot_counts = symbols.slots.searchsorted(starts + width) - first_slots
            is_valid = starts + width <= symbols.offsets[rows + 1]
            if is_template:
                is_valid &= slot_counts > 0
            slot_values = symbols.fillers[expand_ranges(first_slots, slot_counts)]
            symbol_indices = starts[:, None] + np.arange(width + 1)
            bounds = symbols.bounds[symbol_indices] - words.offsets[rows, None]
            literal_positions = bounds[:, :-1][is_literal[symbol_indices[:, :-1]]]
            columns = {
                "id": batch[id_column].to_numpy()[rows],
                "n_words": np.diff(words.offsets)[rows],
                "n_symbols": np.diff(symbols.offsets)[rows],
                "width": np.full(len(starts), width),
                "position": starts - symbols.offsets[rows],
                "hash": hashes[starts],
                "fillers": build_list_array(
                    lengths_to_offsets(slot_counts), slot_values
                ),
                "bounds": build_list_array(
                    np.arange(len(starts) + 1) * (width + 1), bounds.ravel()
                ),
                "wording": build_list_array(
                    lengths_to_offsets(width - slot_counts), literal_positions
                ),
            }
            window_batches.append(pa.record_batch(columns).filter(pa.array(is_valid)))
    return pa.concat_batches(window_batches)


def _build_alignments(matches: DataFrame) -> DataFrame:
    """Aggregate matches by document, item and shift. Array sizes are bounded by the item length.

    Alignments with no literal words, which any table of numbers could produce, are dropped.
    """
    shift = (F.col("position") - F.col("item_position")).alias("shift")
    bindings = F.array_distinct(
        F.flatten(F.collect_set(F.arrays_zip("asked", "found")))
    )
    distinct_counts = (
        F.size(F.array_distinct(f"bindings.{side}")) for side in ("asked", "found")
    )
    consistency = F.coalesce(
        F.try_divide(F.least(*distinct_counts), F.size("bindings")), F.lit(1.0)
    )
    return (
        matches.groupBy("doc_id", "item", "n_words", shift)
        .agg(
            F.collect_set("bounds").alias("matched"),
            F.collect_set(F.when(F.size("asked") == 0, F.col("bounds"))).alias(
                "verbatim"
            ),
            F.array_distinct(F.flatten(F.collect_set("wording"))).alias("wording"),
            bindings.alias("bindings"),
        )
        .filter(F.size("wording") > 0)
        .withColumn("consistency", consistency)
    )


def _compute_coverage(alignments: DataFrame, min_consistency: float) -> DataFrame:
    is_consistent = F.col("consistency") >= min_consistency
    accepted_windows = F.when(is_consistent, F.col("matched")).otherwise(
        F.col("verbatim")
    )
    verbatim_positions = F.array_distinct(
        F.flatten(F.transform("verbatim", _all_word_positions))
    )
    literal_positions = F.when(is_consistent, F.col("wording")).otherwise(
        verbatim_positions
    )
    has_changed_slot = F.exists(
        "bindings", lambda binding: binding["asked"] != binding["found"]
    )
    return alignments.groupBy("doc_id", "item", "n_words").agg(
        *_coverage_aggregates(accepted_windows, literal_positions),
        _count_covered_words(_all_word_positions, F.col("verbatim")).alias(
            "verbatim_words"
        ),
        F.min(F.when(is_consistent, F.col("consistency"))).alias("slot_consistency"),
        F.bool_or(is_consistent & has_changed_slot).alias("reparameterized"),
    )


def _coverage_aggregates(windows: Column, literal_positions: Column) -> list[Column]:
    """Build the aggregates over a group's window arrays that ``_is_match`` depends on."""
    return [
        _count_covered_words(_all_word_positions, windows).alias("matched_words"),
        _count_covered_words(_symbol_start_positions, windows).alias("evidence"),
        F.size(_collect_array_union(literal_positions)).alias("n_wording"),
    ]


def _count_covered_words(
    get_positions: Callable[[Column], Column], windows: Column
) -> Column:
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(_collect_array_union(windows), get_positions))
        )
    ).cast("long")


def _collect_array_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(F.sort_array(arrays))))


def _all_word_positions(bounds: Column) -> Column:
    return F.sequence(F.array_min(bounds), F.array_max(bounds) - 1)


def _symbol_start_positions(bounds: Column) -> Column:
    """Return the position of the first word of each symbol in a window."""
    return F.slice(bounds, 1, F.size(bounds) - 1)

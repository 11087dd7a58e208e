"""Incremental token counting that avoids re-encoding whole documents after edits.

Each text is split at pre-token boundaries into segments of a few words. Tokens never cross these
boundaries, so a text's token count is the sum of its segment counts. The segments are the leaves of
a segment tree, stored as two arrays in heap order: the character and token sums of each node.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.llm.arrays import lengths_to_offsets, expand_ranges
from hourbook.llm.corpus import (
    BLOCK_BYTES,
    select_documents,
    map_text_batches,
    materialize_compact,
)
from hourbook.llm.encoding import Encoder, Vocabulary, pre_token_bounds
from hourbook.llm.texts import Texts
from hourbook.operators.ordering import with_running_aggregate
from hourbook.parameters import require_positive

# Number of words in a new leaf. A leaf can grow to twice this size before it is split.
LEAF_WORDS = 16

# Maximum logged edits per document that a task holds. The rest are applied in later passes.
EDITS_PER_PASS = 50_000

_TREES_SCHEMA = "doc_id long, text string, n_tokens long, char_sums array<int>, token_sums array<int>"
_EDITS_TYPE = "array<struct<start: long, length: long, replacement: string>>"

# A leaf's (character count, token count).
Leaf = tuple[int, int]


def build_count_trees(docs: DataFrame, *, tokenizer: str | None = None) -> DataFrame:
    """Build a token count tree per document, which can be stored and passed to ``apply_edits``.

    Returns ``doc_id``, ``text``, ``n_tokens``, ``char_sums`` and ``token_sums`` for each row,
    including duplicates. Null text is treated as empty and has no tokens. Rows with a null id and
    all other columns are dropped, and empty input returns no rows. Requires a byte-level tokenizer.
    """
    vocabulary = Vocabulary.load(docs.sparkSession, tokenizer)
    if not vocabulary.encoder().splits_at_word_ends:
        raise ValueError(
            "counting by segments needs a byte-level tokenizer without a normalizer"
        )
    return map_text_batches(
        select_documents(docs),
        partial(_build_trees_batch, vocabulary),
        _TREES_SCHEMA,
        BLOCK_BYTES,
    )


def apply_edits(
    trees: DataFrame,
    edits: DataFrame | Column,
    *,
    tokenizer: str | None = None,
    edits_per_pass: int = EDITS_PER_PASS,
) -> DataFrame:
    """Apply edits to the output of ``build_count_trees``, re-encoding only the affected segments.

    An edit replaces ``length`` characters at ``start`` with ``replacement``. Offsets are zero-based
    and refer to the text after all preceding edits. ``edits`` is either a DataFrame with those
    three fields plus ``doc_id`` and ``edit_no``, or a column of ``trees`` holding an ordered array
    of edit structs, which avoids the join.

    The result adds ``tokens_before`` and ``chars_encoded`` and can be edited again. Only documents
    with more than ``edits_per_pass`` rows in the edits DataFrame need multiple passes.

    Ranges are clipped to the text. A null length is treated as 0 and a null replacement as empty.
    Edits with a null start or an unknown document are ignored. In a DataFrame, edits are
    deduplicated and ties on ``edit_no`` are broken by the edit's values. Rows that share an id each
    receive all edits for that id.
    """
    require_positive(edits_per_pass=edits_per_pass)
    edit_batch = partial(
        _apply_edits_batch, Vocabulary.load(trees.sparkSession, tokenizer)
    )
    schema = f"{_TREES_SCHEMA}, tokens_before long, chars_encoded long"
    state_columns = (
        "char_sums",
        "token_sums",
        F.col("token_sums")[1].cast("long").alias("tokens_before"),
        F.lit(0).cast("long").alias("chars_encoded"),
    )

    def run_pass(df: DataFrame) -> DataFrame:
        return map_text_batches(df, edit_batch, schema, BLOCK_BYTES)

    if not isinstance(edits, DataFrame):
        return run_pass(
            select_documents(
                trees, *state_columns, edits.cast(_EDITS_TYPE).alias("edits")
            )
        )

    first_pass, *later_passes = _split_into_passes(edits, edits_per_pass)
    active = run_pass(
        select_documents(trees, *state_columns).join(first_pass, "doc_id", "left")
    )
    finished = []
    for pass_edits in later_passes:
        active = materialize_compact(active)
        finished.append(active.join(pass_edits, "doc_id", "left_anti"))
        active = run_pass(active.join(pass_edits, "doc_id"))
    return reduce(DataFrame.unionByName, finished, active)


def _split_into_passes(edit_log: DataFrame, edits_per_pass: int) -> list[DataFrame]:
    """Return one DataFrame per pass, with the ordered ``edits`` of each document in that pass."""
    edit_columns = ["start", "length", "replacement"]
    deduplicated = (
        edit_log.select("doc_id", "edit_no", *edit_columns)
        .dropna(subset="doc_id")
        .distinct()
    )
    numbered = with_running_aggregate(
        deduplicated.withColumn("one", F.lit(1)),
        "one",
        "place",
        by=["doc_id"],
        order=["edit_no", *edit_columns],
    )
    pass_no = F.expr(f"(place - 1) div {edits_per_pass}").alias("pass_no")
    sorted_edits = F.sort_array(
        F.collect_list(F.struct("place", F.struct(*edit_columns).alias("edit")))
    )
    edits_by_pass = materialize_compact(
        numbered.groupBy("doc_id", pass_no).agg(
            sorted_edits["edit"].cast(_EDITS_TYPE).alias("edits")
        )
    )
    (max_pass_no,) = edits_by_pass.agg(F.max("pass_no")).first()
    return [
        edits_by_pass.filter(F.col("pass_no") == n).drop("pass_no")
        for n in range((max_pass_no or 0) + 1)
    ]


class CountTree:
    """Segment tree of character and token counts. Node 1 is the root; unused leaves are zero."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens
        self._width = len(chars) // 2

    @classmethod
    def over(cls, leaves: Sequence[Leaf]) -> "CountTree":
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        chars = [0] * (2 * width)
        tokens = [0] * (2 * width)
        for node, leaf in enumerate(leaves, width):
            chars[node], tokens[node] = leaf
        for node in range(width - 1, 0, -1):
            chars[node] = chars[2 * node] + chars[2 * node + 1]
            tokens[node] = tokens[2 * node] + tokens[2 * node + 1]
        return cls(chars, tokens)

    def leaf_at(self, position: int) -> int:
        """Return the leaf containing the character at ``position``, clamped to the text bounds."""
        position = min(max(position, 0), self.chars[1] - 1)
        node = 1
        while node < self._width:
            node *= 2
            if position >= self.chars[node]:
                position = position - self.chars[node]
                node = node + 1
        return node

    def span_of(self, leaf: int) -> slice:
        start, node = 0, leaf
        while node > 1:
            start += self.chars[node - 1] if node % 2 else 0
            node //= 2
        return slice(start, start + self.chars[leaf])

    def set_leaf(self, node: int, chars: int, tokens: int) -> None:
        char_delta = chars - self.chars[node]
        token_delta = tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def open_region(self, start: int, end: int, new_length: int) -> int:
        """Merge the leaves affected by an edit into one, reset its token count and return it.

        A boundary depends on its two adjacent characters, so one character of context on each side
        of the edit is enough to keep the region's outer boundaries valid.
        """
        first = self.leaf_at(start - 1)
        last = self.leaf_at(end)
        chars = sum(self.chars[first : last + 1]) - (end - start) + new_length
        for node in range(first + 1, last + 1):
            self.set_leaf(node, 0, 0)
        self.set_leaf(first, chars, 0)
        return first

    def with_regions(self, regions: dict[int, list[Leaf]]) -> "CountTree":
        """Apply recounted regions in place, or rebuild the tree if any has too few free leaves."""
        if all(
            node + len(leaves) <= len(self.chars)
            and not any(self.chars[node + 1 : node + len(leaves)])
            for node, leaves in regions.items()
        ):
            for first, leaves in regions.items():
                for node, leaf in enumerate(leaves, first):
                    self.set_leaf(node, *leaf)
            return self
        used_nodes = (
            node for node in range(self._width, len(self.chars)) if self.chars[node]
        )
        return CountTree.over(
            [
                leaf
                for n in used_nodes
                for leaf in regions.get(n, [(self.chars[n], self.tokens[n])])
            ]
        )


def _build_leaves(
    encoder: Encoder, texts: Texts, words_per_leaf: int
) -> list[list[Leaf]]:
    """Split each text into leaves of ``words_per_leaf`` words and count tokens in one batch."""
    bounds = pre_token_bounds(texts)
    bound_offsets = bounds.searchsorted(texts.offsets)
    leaf_counts = -(-np.diff(bound_offsets) // words_per_leaf)
    start_indices = (
        np.repeat(bound_offsets[:-1], leaf_counts)
        + expand_ranges(np.zeros_like(leaf_counts), leaf_counts) * words_per_leaf
    )
    segments = Texts(texts.data, np.append(bounds[start_indices], len(texts.data)))
    char_counts = pc.utf8_length(segments.column(pa.string())).to_numpy()
    leaves = list(
        zip(char_counts.tolist(), np.diff(encoder.encode(segments)[1]).tolist())
    )
    return [
        leaves[start:end] for start, end in pairwise(lengths_to_offsets(leaf_counts))
    ]


def _tree_columns(trees: Sequence[CountTree]) -> dict[str, pa.Array]:
    return {
        "n_tokens": pa.array([tree.tokens[1] for tree in trees], pa.int64()),
        "char_sums": pa.array([tree.chars for tree in trees], pa.list_(pa.int32())),
        "token_sums": pa.array([tree.tokens for tree in trees], pa.list_(pa.int32())),
    }


def _to_python_lists(column: pa.ListArray) -> list[list[int]]:
    values = column.values.to_numpy()
    return [
        values[start:end].tolist() for start, end in pairwise(column.offsets.to_numpy())
    ]


def _build_trees_batch(vocabulary: Vocabulary, batch: pa.RecordBatch) -> pa.RecordBatch:
    leaves = _build_leaves(vocabulary.encoder(), Texts.of(batch["text"]), LEAF_WORDS)
    tree_columns = _tree_columns([CountTree.over(doc_leaves) for doc_leaves in leaves])
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "text": batch["text"], **tree_columns}
    )


def _apply_edits_batch(vocabulary: Vocabulary, batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch["text"].to_pylist()
    trees = list(
        map(
            CountTree,
            _to_python_lists(batch["char_sums"]),
            _to_python_lists(batch["token_sums"]),
        )
    )

    regions: list[dict[int, str]] = []
    for row, (tree, edits) in enumerate(zip(trees, batch["edits"].to_pylist())):
        texts[row], dirty_leaves = _splice(texts[row], tree, edits or [])
        regions.append({leaf: texts[row][tree.span_of(leaf)] for leaf in dirty_leaves})

    dirty_texts = Texts.of(
        pa.array(
            [text for doc_regions in regions for text in doc_regions.values()],
            pa.string(),
        )
    )
    new_leaves = iter(_build_leaves(vocabulary.encoder(), dirty_texts, 2 * LEAF_WORDS))
    trees = [
        tree.with_regions({leaf: next(new_leaves) for leaf in doc_regions})
        for tree, doc_regions in zip(trees, regions)
    ]
    chars_encoded = pa.array(
        [sum(map(len, doc_regions.values())) for doc_regions in regions], pa.int64()
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": pa.array(texts, pa.string()),
            **_tree_columns(trees),
            "tokens_before": batch["tokens_before"],
            "chars_encoded": pc.add(batch["chars_encoded"], chars_encoded),
        }
    )


def _splice(
    text: str, tree: CountTree, edits: list[dict | None]
) -> tuple[str, list[int]]:
    """Apply edits to a text and its character sums; return the new text and leaves to recount."""
    dirty_leaves = set()
    for edit in edits:
        if edit is None or edit["start"] is None:
            continue
        start = min(max(edit["start"], 0), len(text))
        end = min(max(edit["start"] + (edit["length"] or 0), start), len(text))
        replacement = edit["replacement"] or ""
        dirty_leaves.add(tree.open_region(start, end, len(replacement)))
        text = text[:start] + replacement + text[end:]
    return text, [leaf for leaf in sorted(dirty_leaves) if tree.chars[leaf]]

"""Corpus-wide counts for fingerprints too numerous to shuffle as individual rows.

This is a grouped aggregation joined back to its input, in three steps:

1. Each document block pre-aggregates its fingerprints to one entry per distinct key, partitions the
   entries into buckets by key, and packs them into one request row per bucket.
2. Each bucket aggregates its entries by key and emits one response per request.
3. Each block is cogrouped with its responses to get the global statistics of its fingerprints.

A packed entry costs about nine bytes of shuffle, because positions stay local to their block and
the response for a key that occurs in no other block compresses to almost nothing.

With very many blocks, one row per bucket would be nearly empty, so the aggregation uses multiple
levels: a bucket aggregates one key range from a few thousand senders, then acts as a sender itself
and forwards the result to narrower ranges. This keeps rows well filled at any scale and limits a
hot key to one entry per sender in each bucket.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourbook.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
)
from hourbook.llm.corpus import Blocks, sort_block, materialize_compact
from hourbook.llm.hashing import mix64
from hourbook.llm.texts import Texts

# Maximum number of buckets per sender. Two levels support MAX_FAN_OUT**2 blocks.
MAX_FAN_OUT = 8192

_REQUEST_SCHEMA = "sender int, bucket int, keys binary, sums binary"
_RESPONSE_SCHEMA = "sender int, bucket int, sums binary"


@dataclass(frozen=True)
class Fingerprints:
    """The occurrences in one block: well-mixed unsigned ``keys``, each with a signed value."""

    keys: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class KeyStats:
    """The corpus-wide count and minimum value of each occurrence's key."""

    counts: np.ndarray
    least: np.ndarray


def map_with_key_stats(
    blocks: Blocks,
    fingerprint: Callable[[pa.Table], Fingerprints],
    transform: Callable[[pa.Table, Fingerprints, KeyStats], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``transform`` to each block, its fingerprints and their corpus-wide key statistics.

    ``fingerprint`` is called twice per block, because recomputing is cheaper than storing it.
    """
    first_level = _plan_aggregation_levels(blocks.count)[0]

    def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        block = sort_block(block)
        fingerprints = fingerprint(block)
        return transform(
            block,
            fingerprints,
            _RequestEntries(first_level, fingerprints).tally(responses),
        )

    return _cogroup_with_responses(
        blocks, _request_key_stats(blocks, fingerprint), process_block, schema
    )


def map_with_verified_key_stats(
    blocks: Blocks,
    fingerprint: Callable[[pa.Table], Fingerprints],
    get_secondary_keys: Callable[[Fingerprints], np.ndarray],
    transform: Callable[[pa.Table, Fingerprints, KeyStats], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Like ``map_with_key_stats``, for inputs large enough that hash collisions are expected.

    Occurrences with a non-unique key are recounted by independent keys from ``get_secondary_keys``.
    A collision can only raise a count or lower a minimum, so the smaller count and larger minimum
    are correct unless both keys collide. Most occurrences are unique and are shuffled only once.
    """
    first_level, *remaining_levels = _plan_aggregation_levels(blocks.count)

    def prepare_recount(
        fingerprints: Fingerprints, responses: pa.Table
    ) -> tuple[KeyStats, np.ndarray, _RequestEntries]:
        stats = _RequestEntries(first_level, fingerprints).tally(responses)
        shared = np.flatnonzero(stats.counts > 1)
        secondary_fingerprints = Fingerprints(
            get_secondary_keys(fingerprints)[shared], fingerprints.values[shared]
        )
        return stats, shared, _RequestEntries(first_level, secondary_fingerprints)

    def build_recount_requests(block: pa.Table, responses: pa.Table) -> pa.Table:
        _, _, entries = prepare_recount(fingerprint(sort_block(block)), responses)
        return entries.as_rows(block["block"][0].as_py())

    def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        block = sort_block(block)
        is_recount = responses["is_recount"]
        fingerprints = fingerprint(block)
        stats, shared, entries = prepare_recount(
            fingerprints, responses.filter(pc.invert(is_recount))
        )
        recount_stats = entries.tally(responses.filter(is_recount))
        stats.counts[shared] = np.minimum(stats.counts[shared], recount_stats.counts)
        stats.least[shared] = np.maximum(stats.least[shared], recount_stats.least)
        return transform(block, fingerprints, stats)

    initial_responses = materialize_compact(_request_key_stats(blocks, fingerprint))
    recount_responses = _compute_responses(
        _cogroup_with_responses(
            blocks, initial_responses, build_recount_requests, _REQUEST_SCHEMA
        ),
        remaining_levels,
    )
    all_responses = initial_responses.withColumn(
        "is_recount", F.lit(False)
    ).unionByName(recount_responses.withColumn("is_recount", F.lit(True)))
    return _cogroup_with_responses(blocks, all_responses, process_block, schema)


def _request_key_stats(
    blocks: Blocks, fingerprint: Callable[[pa.Table], Fingerprints]
) -> DataFrame:
    """Request key statistics for every block's fingerprints and return the responses."""
    first_level, *remaining_levels = _plan_aggregation_levels(blocks.count)

    def build_requests(block: pa.Table) -> pa.Table:
        return _RequestEntries(first_level, fingerprint(sort_block(block))).as_rows(
            block["block"][0].as_py()
        )

    return _compute_responses(
        blocks.grouped().applyInArrow(build_requests, _REQUEST_SCHEMA), remaining_levels
    )


def _cogroup_with_responses(
    blocks: Blocks,
    responses: DataFrame,
    process_block: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    return (
        blocks.grouped()
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(process_block, schema)
    )


@dataclass(frozen=True)
class _AggregationLevel:
    """The key-to-bucket partitioning for one aggregation level.

    A bucket id is the sender id with one base-``fan_out`` digit replaced by a key-derived digit.
    """

    digit: int
    fan_out: int

    def digits_of(self, keys: np.ndarray) -> np.ndarray:
        keys = mix64(keys + self.digit) if self.digit else keys
        return (((keys >> 32) * self.fan_out) >> 32).view(np.int64)

    def buckets(self, sender: int, digits: np.ndarray) -> np.ndarray:
        place_value = self.fan_out**self.digit
        return (
            sender + (digits - sender // place_value % self.fan_out) * place_value
        ).astype(np.int32)


def _plan_aggregation_levels(num_blocks: int) -> list[_AggregationLevel]:
    depth = next(depth for depth in count(1) if MAX_FAN_OUT**depth >= num_blocks)
    fan_out = next(fan_out for fan_out in count(1) if fan_out**depth >= num_blocks)
    return [_AggregationLevel(digit, fan_out) for digit in range(depth)]


def _compute_responses(
    requests: DataFrame, levels: list[_AggregationLevel]
) -> DataFrame:
    """Aggregate ``requests`` through the remaining ``levels`` and return one response per row."""
    if not levels:
        return requests.groupBy("bucket").applyInArrow(
            _aggregate_bucket, _RESPONSE_SCHEMA
        )

    def forward_requests(rows: pa.Table) -> pa.Table:
        bucket = _Bucket(rows)
        return _RequestEntries(levels[0], bucket.found, bucket.counts).as_rows(
            rows["bucket"][0].as_py()
        )

    def propagate_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
        bucket = _Bucket(rows)
        return bucket.answer(
            _RequestEntries(levels[0], bucket.found, bucket.counts).tally(responses)
        )

    responses = _compute_responses(
        requests.groupBy("bucket").applyInArrow(forward_requests, _REQUEST_SCHEMA),
        levels[1:],
    )
    cogrouped = requests.groupBy("bucket").cogroup(responses.groupBy("sender"))
    return cogrouped.applyInArrow(propagate_responses, _RESPONSE_SCHEMA)


def _aggregate_bucket(rows: pa.Table) -> pa.Table:
    bucket = _Bucket(rows)
    groups = _KeyGroups(bucket.found.keys)
    counts = groups.reduce(np.add, bucket.counts)
    min_values = groups.reduce(np.minimum, bucket.found.values)
    group_ids = groups.of_rows()
    return bucket.answer(KeyStats(counts[group_ids], min_values[group_ids]))


class _KeyGroups:
    """Rows grouped by key."""

    def __init__(self, keys: np.ndarray) -> None:
        self._order = np.argsort(keys)
        self.offsets = run_offsets(keys[self._order])

    def first_rows(self) -> np.ndarray:
        return np.minimum.reduceat(self._order, self.offsets[:-1])

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(values[self._order], self.offsets[:-1])

    def of_rows(self) -> np.ndarray:
        group_ids = np.empty_like(self._order)
        group_ids[self._order] = offsets_to_parent_indices(self.offsets)
        return group_ids


class _RequestEntries:
    """A sender's distinct keys, in the order used by both requests and responses."""

    def __init__(
        self,
        level: _AggregationLevel,
        fingerprints: Fingerprints,
        counts: np.ndarray | None = None,
    ) -> None:
        self._level = level
        self._groups = _KeyGroups(fingerprints.keys)
        first_rows = self._groups.first_rows()
        self._keys = fingerprints.keys[first_rows]
        sizes = np.diff(self._groups.offsets)
        self._counts = sizes if counts is None else self._groups.reduce(np.add, counts)
        self._least = self._groups.reduce(np.minimum, fingerprints.values)
        self._digits = level.digits_of(self._keys)
        # In text order a bucket's values rarely change, so their deltas compress well.
        self._order = np.argsort(self._digits << 32 | first_rows)

    def as_rows(self, sender: int) -> pa.Table:
        digits = self._digits[self._order]
        offsets = run_offsets(digits)
        counts = self._counts[self._order]
        min_values = self._least[self._order]
        payloads = [
            _compress_columns(counts[a:b], np.diff(min_values[a:b], prepend=0))
            for a, b in pairwise(offsets)
        ]
        keys = Texts(self._keys[self._order].view(np.uint8), offsets * 8)
        return pa.table(
            {
                "sender": np.full(len(payloads), sender, np.int32),
                "bucket": self._level.buckets(sender, digits[offsets[:-1]]),
                "keys": keys.column(pa.binary()),
                "sums": pa.array(payloads, pa.binary()),
            }
        )

    def tally(self, responses: pa.Table) -> KeyStats:
        count_deltas, min_deltas = _decompress_columns(
            responses.sort_by("bucket")["sums"]
        )
        shared = np.flatnonzero(count_deltas)
        counts = self._counts.copy()
        min_values = self._least.copy()
        counts[self._order[shared]] += count_deltas[shared]
        min_values[self._order[shared]] -= min_deltas[shared]
        group_ids = self._groups.of_rows()
        return KeyStats(counts[group_ids], min_values[group_ids])


class _Bucket:
    """The decoded request entries of one bucket, ordered by sender."""

    def __init__(self, rows: pa.Table) -> None:
        self._rows = rows.sort_by("sender")
        keys = Texts.of(self._rows["keys"])
        self._offsets = keys.offsets // 8
        self.counts, deltas = _decompress_columns(self._rows["sums"])
        prefix_sums = lengths_to_offsets(deltas)
        min_values = prefix_sums[1:] - np.repeat(
            prefix_sums[self._offsets[:-1]], np.diff(self._offsets)
        )
        self.found = Fingerprints(keys.data.view(np.uint64), min_values)

    def answer(self, stats: KeyStats) -> pa.Table:
        """Build a response per sender with the deltas between global and local key statistics."""
        count_deltas = stats.counts - self.counts
        min_deltas = self.found.values - stats.least
        payloads = [
            _compress_columns(count_deltas[a:b], min_deltas[a:b])
            for a, b in pairwise(self._offsets)
        ]
        routing_columns = self._rows.select(["sender", "bucket"])
        return routing_columns.append_column("sums", pa.array(payloads, pa.binary()))


def _compress_columns(first: np.ndarray, second: np.ndarray) -> bytes:
    """Compress two columns of small integers, grouping bytes by significance (byte shuffle)."""
    return zstandard.compress(
        np.append(first, second).view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_columns(payloads: pa.ChunkedArray) -> np.ndarray:
    """Decompress each payload into its two columns and concatenate them in row order."""
    parts = [np.zeros((2, 0), np.int64)]
    for payload in payloads.to_pylist():
        byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
            8, -1
        )
        parts.append(np.stack(byte_planes, axis=1).view(np.int64).reshape(2, -1))
    return np.concatenate(parts, axis=1)

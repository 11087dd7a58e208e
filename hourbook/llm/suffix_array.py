"""Suffix array construction (SA-IS) and the permuted LCP array for a single shard.

Based on Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting", and
Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array", both 2009. A suffix is
*S-type* if it is smaller than the next suffix and *L-type* if it is larger. An S-type suffix that
follows an L-type suffix is *leftmost S-type* (LMS).
"""

import numpy as np

from hourbook.llm.arrays import sliding_uint64_view, lengths_to_offsets, expand_ranges

_MAX_WAVE_SIZE = 1 << 14
_LOADS_PER_STEP = 1 << 18


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of the byte array ``data``, in sorted order."""
    if not len(data):
        return np.zeros(0, np.int64)
    return _sort_suffixes(np.append(data.astype(np.int16) + 1, np.int16(0)))[1:]


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Run SA-IS. ``text`` must have at least two symbols and end in a unique zero sentinel."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_ascending = text[run_ends] < text[run_ends + 1]
    is_s_type = np.append(np.repeat(is_ascending, np.diff(run_ends, prepend=-1)), True)
    type_changed = np.append(False, is_s_type[1:] != is_s_type[:-1])
    lms = np.flatnonzero(type_changed & is_s_type)

    max_symbol = text.max()
    sentinel_pos = len(text) - 1
    l_pass = _InducedSortPass(text, ~is_s_type, text[lms])
    s_pass = _InducedSortPass(
        max_symbol - text,
        np.append(is_s_type[:-1], False),
        max_symbol - text[type_changed & ~is_s_type],
    )

    def induce(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        l_suffixes = l_pass.induce(seeds)
        return l_suffixes, np.append(
            sentinel_pos,
            s_pass.induce(l_suffixes.compress(type_changed[l_suffixes])[::-1])[::-1],
        )

    # Inducing from LMS suffixes sorted only by their first symbol sorts the LMS substrings.
    _, partially_sorted = induce(
        np.sort(text[lms].astype(np.int64) << 32 | lms) & 0xFFFFFFFF
    )
    sorted_lms = partially_sorted.compress(type_changed[partially_sorted])
    ranks = _rank_lms_substrings(text, lms, sorted_lms)
    if ranks.max() + 1 < len(lms):
        sorted_lms = lms[_sort_suffixes(ranks)]

    s_counts = s_pass.counts[::-1].copy()
    s_counts[0] = 1
    is_s_slot = _second_part_mask(l_pass.counts, s_counts)
    suffix_array = np.empty(len(text), np.int64)
    suffix_array[~is_s_slot], suffix_array[is_s_slot] = induce(sorted_lms)
    return suffix_array


def _second_part_mask(first_sizes: np.ndarray, second_sizes: np.ndarray) -> np.ndarray:
    """Return a mask over consecutive two-part buckets that selects the second part of each."""
    sizes = np.column_stack([first_sizes, second_sizes]).ravel()
    return np.repeat(np.tile([False, True], len(first_sizes)), sizes)


class _InducedSortPass:
    """A bucket scan in ascending ``symbols`` order that sorts the suffixes in ``target_mask``.

    For each scanned suffix, its predecessor is appended to its own bucket if it is a target. Slots
    between the scan position and the first empty slot are final, so they are processed as a batch.
    """

    def __init__(
        self, symbols: np.ndarray, target_mask: np.ndarray, seed_symbols: np.ndarray
    ) -> None:
        self._bucket_before = np.full(len(symbols), -1, symbols.dtype)
        self._bucket_before[1:] = (symbols[:-1] + 1) * target_mask[:-1] - 1
        alphabet_size = int(symbols.max()) + 1
        self.counts = np.bincount(self._bucket_before + 1, minlength=alphabet_size + 1)[
            1:
        ]
        seed_counts = np.bincount(seed_symbols, minlength=alphabet_size)
        self._bucket_starts = lengths_to_offsets(self.counts + seed_counts)
        self._holds_seed = _second_part_mask(self.counts, seed_counts)

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        queue = np.full(len(self._holds_seed), -1)
        queue[self._holds_seed] = seeds
        heads = self._bucket_starts.copy()
        indices = np.arange(_MAX_WAVE_SIZE)
        scan_pos, lookahead = 0, 64
        while scan_pos < len(queue):
            batch = queue[scan_pos : scan_pos + lookahead]
            min_index = batch.argmin()
            size = int(min_index) if batch[min_index] < 0 else len(batch)
            scan_pos = scan_pos + size
            lookahead = min(4 * size + 256, _MAX_WAVE_SIZE)

            # Packing bucket and index into one sort key is by far the fastest stable sort.
            keys = (
                self._bucket_before[batch[:size]].astype(np.int64) << 32
                | indices[:size]
            )
            keys.sort()
            keys = keys[keys.searchsorted(0) :]
            if len(keys):
                buckets, ranks = keys >> 32, indices[: len(keys)]
                slots = heads[buckets] + ranks
                slots[1:] -= np.maximum.accumulate(
                    ranks[1:] * (buckets[1:] != buckets[:-1])
                )
                queue[slots] = batch[keys & 0xFFFFFFFF] - 1
                heads[buckets] = slots + 1
        return queue[~self._holds_seed]


def _rank_lms_substrings(
    text: np.ndarray, lms: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the rank of each LMS substring (one LMS position through the next), in text order."""
    lms_indices = np.empty(len(text), np.int32)
    lms_indices[lms] = np.arange(len(lms))
    lms_indices = lms_indices[sorted_lms]
    lengths = (np.diff(lms, append=lms[-1]) + 1)[lms_indices]
    differs = lengths[1:] != lengths[:-1]

    same_length_pairs = np.flatnonzero(~differs)
    positions = expand_ranges(sorted_lms[same_length_pairs], lengths[same_length_pairs])
    pairs = np.repeat(same_length_pairs, lengths[same_length_pairs])
    differs[pairs[text[positions] != text[positions + np.diff(sorted_lms)[pairs]]]] = (
        True
    )

    ranks = np.empty(len(lms), np.int32)
    ranks[lms_indices] = lengths_to_offsets(differs)
    return ranks


def permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, in text order.

    Where the predecessor also advances by one byte, the LCP is the previous value minus one. Only
    the remaining, irreducible values are computed by comparing bytes.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (np.diff(predecessors) == 1) & (
        data[:-1] == data.take(predecessors[:-1], mode="clip")
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each pair of suffixes.

    Compares eight bytes at a time and increases the stride as fewer pairs remain.
    """
    words, size = sliding_uint64_view(data), len(data)
    max_lengths = size - np.maximum(left, right)
    match_lengths = np.zeros(len(left), np.int64)
    pending = np.arange(len(left))
    stride = 1
    while len(pending):
        offsets = match_lengths[pending, None] + np.arange(stride) * 8
        xor_words = words[np.minimum(left[pending, None] + offsets, size)]
        xor_words ^= words[np.minimum(right[pending, None] + offsets, size)]
        first_mismatch = (xor_words != 0).argmax(axis=1)
        diff_bits = xor_words[np.arange(len(pending)), first_mismatch]
        low_zero_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        match_lengths[pending] += np.where(
            diff_bits == 0, stride * 8, first_mismatch * 8 + low_zero_bytes
        )
        pending = pending[
            (diff_bits == 0) & (match_lengths[pending] < max_lengths[pending])
        ]
        stride = min(2 * stride, _LOADS_PER_STEP // (len(pending) + 1) + 1)
    return np.minimum(match_lengths, max_lengths)

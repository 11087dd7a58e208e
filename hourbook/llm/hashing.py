"""Vectorized 64-bit hashing of array slices."""

from functools import cache

import numpy as np

from hourbook.llm.arrays import sliding_uint64_view, lengths_to_offsets, expand_ranges

# The golden ratio as a 64-bit fraction. It is odd, so it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15

# Number of powers of the base cached between calls, enough for a typical batch.
_POWER_CACHE_SIZE = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class RollingHash:
    """Rabin-Karp polynomial hashes modulo 2**64, for any slice of ``values`` in constant time.

    A rolling update is sequential, so this computes the same hashes from vectorized prefix sums.
    """

    def __init__(self, values: np.ndarray) -> None:
        fits_cache = len(values) <= _POWER_CACHE_SIZE
        powers, self._inverses = (
            _get_cached_powers() if fits_cache else _compute_powers(len(values))
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, powers[: len(values)], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``width`` values."""
        window_sums = self._sums[width:] - self._sums[:-width]
        return mix64(window_sums * self._inverses[: len(window_sums)])


@cache
def _get_cached_powers() -> tuple[np.ndarray, np.ndarray]:
    return _compute_powers(_POWER_CACHE_SIZE)


def _compute_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    bases = (BASE, pow(BASE, -1, 1 << 64))
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty byte slices. Unlike a polynomial hash, this does not degrade on long input."""
    uint64_view = sliding_uint64_view(data)
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_slices = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_slices] - 1) // 8
    chunk_offsets = (
        expand_ranges(np.ones_like(extra_chunk_counts), extra_chunk_counts) * 8
    )
    remaining_bytes = (
        np.repeat(lengths[long_slices], extra_chunk_counts) - chunk_offsets
    )
    chunks = (
        uint64_view[np.repeat(starts[long_slices], extra_chunk_counts) + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    chunk_hashes = mix64(mix64(chunks) + chunk_offsets.view(np.uint64) * BASE)
    hashes[long_slices] += np.add.reduceat(
        chunk_hashes, lengths_to_offsets(extra_chunk_counts)[:-1]
    )
    return mix64(hashes + lengths.view(np.uint64))


def hash_grams(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every byte n-gram of length ``size`` by repeatedly doubling the hashed length."""
    hashed_length = min(size, 8)
    hashes = (
        sliding_uint64_view(data)[: len(data) - hashed_length + 1]
        & _LOW_BYTE_MASKS[hashed_length]
    ) * BASE
    while hashed_length < size:
        step = min(hashed_length, size - hashed_length)
        hashes ^= hashes >> 29
        hashes = (hashes[:-step] * BASE + hashes[step:]) * BASE
        hashed_length += step
    return hashes

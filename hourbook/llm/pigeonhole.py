"""Threshold allocation for Hamming search using the generalised pigeonhole principle.

Split 64 bits into ``m`` partitions and assign them thresholds, each at least -1, that sum to
``distance - m + 1``. Any two fingerprints within ``distance`` are then within the threshold in at
least one partition. Every such allocation gives exact results, so each fingerprint can use its
lowest-cost one (Qin et al., "GPH: similarity search in Hamming space", 2018).
"""

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np

FINGERPRINT_BITS = 64

# Approximate cost of one probe (a shuffled row), relative to verifying one candidate.
PROBE_COST = 20

# Maximum width of a partition section. Candidate counts are estimated from exact section histograms.
SECTION_BITS = 11


def unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant first."""
    return np.unpackbits(fingerprints.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def hamming_ball_size(num_bits: int, threshold: int) -> int:
    """Count the ``num_bits``-bit values within Hamming distance ``threshold`` of a given value."""
    return sum(comb(num_bits, num_flips) for num_flips in range(threshold + 1))


def partition_count(num_fingerprints: int, distance: int) -> int:
    """Return the lowest-cost number of partitions, assuming uniformly distributed fingerprints.

    Narrow partitions need fewer probes, while wide ones yield fewer candidates in a large corpus.
    """

    def estimate_cost(num_partitions: int) -> float:
        width = FINGERPRINT_BITS // num_partitions
        thresholds = (
            len(chunk) - 1
            for chunk in np.array_split(range(distance + 1), num_partitions)
        )
        num_probes = sum(
            hamming_ball_size(width, threshold) for threshold in thresholds
        )
        return num_probes * (PROBE_COST + num_fingerprints / 2**width)

    return min(range(1, distance + 2), key=estimate_cost)


def partition_bits(
    cooccurrence: np.ndarray, num_fingerprints: int, num_partitions: int
) -> list[np.ndarray]:
    """Split the bits into ``num_partitions`` partitions, keeping correlated bits together.

    ``cooccurrence[i, j]`` counts the fingerprints with bits ``i`` and ``j`` set. Concentrating the
    skew in a few partitions keeps the others selective, and lets a fingerprint skip partitions
    where it has a hot key.
    """
    means = np.diag(cooccurrence) / num_fingerprints
    stddev = np.sqrt(means * (1 - means))
    scale = np.outer(stddev, stddev)
    covariance = np.abs(cooccurrence / num_fingerprints - np.outer(means, means))
    # Constant bits add no information, so treat pairs of them as perfectly correlated.
    both_constant = np.outer(stddev == 0, stddev == 0).astype(float)
    correlation = np.divide(covariance, scale, out=both_constant, where=scale > 0)
    np.fill_diagonal(correlation, 0)

    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for chunk in np.array_split(range(FINGERPRINT_BITS), num_partitions):
        members: list[int] = []
        for _ in chunk:
            affinity = correlation[np.ix_(unassigned, members or unassigned)].sum(
                axis=1
            )
            members.append(unassigned.pop(int(affinity.argmax())))
        partitions.append(np.array(members))
    return partitions


def section_values(
    partitions: list[np.ndarray], fingerprints: np.ndarray
) -> np.ndarray:
    """Return each fingerprint's value in every section of every partition, one row per section."""
    bits = unpack_bits(fingerprints)
    sections = [
        section
        for partition in partitions
        for section in _split_into_sections(partition)
    ]
    return np.stack(
        [bits[:, section] @ (1 << np.arange(len(section))) for section in sections]
    )


def _split_into_sections(partition: np.ndarray) -> list[np.ndarray]:
    return np.array_split(partition, -(-len(partition) // SECTION_BITS))


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find each query's lowest-cost exact thresholds by dynamic programming over the partitions.

    ``costs[p, q, t + 1]`` is the cost of threshold ``t`` in partition ``p`` for query ``q``, with
    ``t`` ranging from -1 to the search distance. The result is indexed ``[p, q]``.
    """
    num_partitions, num_queries, num_levels = costs.shape
    # min_cost[q, u]: minimum cost of allocating u threshold increments to the partitions so far.
    min_cost, backpointers = costs[0], []
    for cost in costs[1:]:
        total_costs = np.full((num_queries, num_levels, num_levels), np.inf)
        for units in range(num_levels):
            total_costs[:, units:, units] = (
                min_cost[:, : num_levels - units] + cost[:, [units]]
            )
        backpointers.append(total_costs.argmin(axis=2))
        min_cost = total_costs.min(axis=2)

    allocation = np.full((num_partitions, num_queries), num_levels - 1)
    for partition in range(num_partitions - 1, 0, -1):
        allocation[partition] = backpointers[partition - 1][
            np.arange(num_queries), allocation[0]
        ]
        allocation[0] -= allocation[partition]
    return allocation - 1


@dataclass(frozen=True)
class Partitioning:
    """Bit partitions and the statistics used to choose thresholds. Size is independent of row count."""

    partitions: list[np.ndarray]
    distance: int
    fingerprints: int
    # [section, value, d]: fraction of fingerprints that differ from the value in exactly d bits.
    shares: np.ndarray

    @classmethod
    def of(
        cls, partitions: list[np.ndarray], distance: int, counts: np.ndarray
    ) -> "Partitioning":
        """Build from ``counts[section, value]``, the histogram of ``section_values``."""
        num_fingerprints = int(counts[0].sum())
        values = np.arange(1 << SECTION_BITS)
        fractions = np.zeros((*counts.shape, distance + 1))
        fractions[:, :, 0] = counts / num_fingerprints
        for bit in range(SECTION_BITS):
            fractions[:, :, 1:] += fractions[:, values ^ (1 << bit), :-1]
        return cls(partitions, distance, num_fingerprints, fractions)

    @property
    def masks(self) -> list[int]:
        """The bitmask of each partition, as a signed 64-bit integer."""
        return [
            int(np.bitwise_or.reduce(1 << partition)) for partition in self.partitions
        ]

    def thresholds(self, queries: np.ndarray) -> np.ndarray:
        """Return the threshold of each query in each partition, indexed ``[partition, query]``."""
        num_levels = self.distance + 1
        sections = zip(self.shares, section_values(self.partitions, queries))
        costs = np.zeros((len(self.partitions), len(queries), num_levels + 1))
        for cost, partition in zip(costs, self.partitions):
            # Assume sections are independent and convolve their distance distributions.
            distance_pmf = np.eye(1, num_levels).repeat(len(queries), axis=0)
            for _, (fractions, values) in zip(
                _split_into_sections(partition), sections
            ):
                section_pmf = fractions[values]
                convolved = [
                    (distance_pmf[:, : d + 1] * section_pmf[:, d::-1]).sum(1)
                    for d in range(num_levels)
                ]
                distance_pmf = np.column_stack(convolved)
            probe_counts = np.array(
                [
                    hamming_ball_size(len(partition), level)
                    for level in range(num_levels)
                ],
                float,
            )
            cost[:, 1:] = (
                self.fingerprints * distance_pmf.cumsum(axis=1)
                + PROBE_COST * probe_counts
            )
        return allocate_thresholds(costs)

    def flips(self, partition: int, num_flips: int) -> np.ndarray:
        """Return all XOR masks that flip exactly ``num_flips`` bits of a partition."""
        bit_positions = np.array(
            list(combinations(self.partitions[partition], num_flips)), np.int64
        )
        return np.bitwise_or.reduce(1 << bit_positions, axis=1)

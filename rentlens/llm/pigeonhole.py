"""Hamming distance search over 64-bit fingerprints with the generalised pigeonhole principle (Qin et al., 2018).

The bits are split into partitions, each with a threshold of at least -1, such that the sum of ``threshold + 1`` equals
``max_distance + 1``. Two fingerprints within ``max_distance`` are then within the threshold in at least one partition.
Any such allocation finds all neighbours, so each fingerprint can use the one with the fewest estimated candidates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np

BITS = 64

# Candidate counts are estimated from exact histograms over subpartitions of at most this many bits.
SUBPARTITION_BITS = 11

# One index probe costs about as much as verifying this many candidates.
_PROBE_COST = 4
_PARTITION_COUNTS = range(2, 9)

BitPositions = Sequence[int]


def to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of bits, least significant first."""
    return np.unpackbits(
        fingerprints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def extract_bits(fingerprints: np.ndarray, bits: BitPositions) -> np.ndarray:
    """Pack the selected bits of each fingerprint into an integer, with ``bits[0]`` as the least significant."""
    values = np.zeros(len(fingerprints), np.int64)
    for output_bit, bit in enumerate(bits):
        values |= (fingerprints >> bit & 1) << output_bit
    return values


@cache
def flips(n_bits: int, radius: int) -> np.ndarray:
    """Return all bitmasks of width ``n_bits`` with at most ``radius`` bits set."""
    bit_combinations = (
        bits for size in range(radius + 1) for bits in combinations(range(n_bits), size)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.int64
    )


def choose_partition_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost partition count, assuming random fingerprints. Larger datasets need wider partitions."""

    def estimate_cost(n_partitions: int) -> float:
        width, (base_budget, remainder) = BITS // n_partitions, divmod(
            max_distance + 1, n_partitions
        )
        n_probes = sum(
            _hamming_ball_size(width, base_budget - (partition >= remainder))
            for partition in range(n_partitions)
        )
        return n_probes * (_PROBE_COST + n_fingerprints / 2**width)

    return min(_PARTITION_COUNTS, key=estimate_cost)


def partition_bits_by_correlation(
    cooccurrence: np.ndarray, n_fingerprints: int, n_partitions: int
) -> list[list[int]]:
    """Build evenly sized partitions by greedily adding the unassigned bit most correlated with the partition so far.

    ``cooccurrence[i, j]`` is the number of fingerprints with both bits set. Grouping correlated bits confines the skew
    from a cluster of similar values to a few partitions, which the fingerprints in that cluster can then skip.
    """
    bit_means = np.diag(cooccurrence) / n_fingerprints
    stddevs = np.sqrt(np.maximum(bit_means * (1 - bit_means), 1e-12))
    abs_correlation = np.abs(
        cooccurrence / n_fingerprints - np.outer(bit_means, bit_means)
    ) / np.outer(stddevs, stddevs)
    np.fill_diagonal(abs_correlation, 0)
    unassigned, partitions = list(range(BITS)), []
    for n_remaining in range(n_partitions, 0, -1):
        partition: list[int] = []
        for _ in range(len(unassigned) // n_remaining):
            scores = abs_correlation[np.ix_(unassigned, partition or unassigned)].sum(
                axis=1
            )
            partition.append(unassigned.pop(int(scores.argmax())))
        partitions.append(partition)
    return partitions


def split_partition(partition: BitPositions) -> list[list[int]]:
    """Split a partition into the fewest evenly sized subpartitions of at most ``SUBPARTITION_BITS`` bits."""
    return [
        subpartition.tolist()
        for subpartition in np.array_split(
            partition, math.ceil(len(partition) / SUBPARTITION_BITS)
        )
    ]


@dataclass(frozen=True)
class ThresholdAllocator:
    """Cost-based allocator of per-partition Hamming distance thresholds.

    For each partition, subpartition and value, ``distances`` holds the fraction of fingerprints at each distance.
    """

    partitions: Sequence[BitPositions]
    distances: Sequence[Sequence[np.ndarray]]
    n_fingerprints: int
    max_distance: int

    @classmethod
    def of(
        cls,
        partitions: Sequence[BitPositions],
        histograms: np.ndarray,
        max_distance: int,
    ) -> ThresholdAllocator:
        """Build an allocator from the value histograms of all subpartitions, given in partition order."""
        n_fingerprints = int(histograms[0].sum())
        frequencies = iter(histograms / n_fingerprints)
        tables = [
            [
                _hamming_distance_distribution(next(frequencies), max_distance)
                for _ in split_partition(bits)
            ]
            for bits in partitions
        ]
        return cls(partitions, tables, n_fingerprints, max_distance)

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the cost of probes and candidates, indexed by partition, threshold (starting at -1) and fingerprint.

        Subpartitions are assumed to be independent, so their distance distributions are convolved.
        """
        costs = np.zeros(
            (len(self.partitions), self.max_distance + 2, len(fingerprints))
        )
        radii = range(self.max_distance + 1)
        for cost, bits, tables in zip(costs, self.partitions, self.distances):
            pmf, *other_pmfs = (
                table[:, extract_bits(fingerprints, subpartition)]
                for subpartition, table in zip(split_partition(bits), tables)
            )
            for other_pmf in other_pmfs:
                pmf = np.array(
                    [
                        (pmf[: radius + 1] * other_pmf[radius::-1]).sum(axis=0)
                        for radius in radii
                    ]
                )
            n_probes = np.array(
                [[_hamming_ball_size(len(bits), radius)] for radius in radii], float
            )
            cost[1:] = self.n_fingerprints * pmf.cumsum(axis=0) + _PROBE_COST * n_probes
        return costs

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the minimum-cost valid thresholds per partition and fingerprint, using dynamic programming."""
        first_cost, *other_costs = self.costs(fingerprints)
        min_costs, backpointers = first_cost, []
        for cost in other_costs:
            options = [
                cost[: budget + 1] + min_costs[budget::-1]
                for budget in range(len(cost))
            ]
            min_costs = np.array([option.min(axis=0) for option in options])
            backpointers.append(np.array([option.argmin(axis=0) for option in options]))
        remaining_budget = np.full(len(fingerprints), self.max_distance + 1)
        allocations = []
        for backpointer in reversed(backpointers):
            allocations.append(
                backpointer[remaining_budget, np.arange(len(fingerprints))]
            )
            remaining_budget = remaining_budget - allocations[-1]
        return np.array([remaining_budget, *reversed(allocations)]) - 1


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(math.comb(n_bits, distance) for distance in range(radius + 1))


def _hamming_distance_distribution(
    frequencies: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a table whose entry ``[d, v]`` is the total frequency of values at Hamming distance ``d`` from ``v``."""
    table = np.zeros((max_distance + 1, len(frequencies)))
    values = np.arange(len(frequencies))
    table[0] = frequencies
    for bit in range(SUBPARTITION_BITS):
        table[1:] += table[:-1, values ^ 1 << bit]
    return table

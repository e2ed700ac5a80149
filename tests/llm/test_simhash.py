"""Tests for SimHash fingerprints, threshold allocation and the Hamming join against brute-force references."""

import itertools
import random

import numpy as np
import pytest

from rentlens.llm import pigeonhole
from rentlens.llm.components import connected_components
from rentlens.llm.simhash import find_hamming_edges, simhash_groups
from rentlens.sources.tables import literal_table
from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    documents,
    replace_random_words,
    random_text,
)


def to_signed(values):
    return np.array(list(values), np.uint64).view(np.int64)


def make_skewed_fingerprints(seed, step):
    """Generate random walks that flip about ``step`` bits per step, plus a dense cluster with identical even bits."""
    rng, values = random.Random(seed), {0, 2**64 - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), step + rng.randint(0, 1))
            )
            values.add(value)
    centre = rng.getrandbits(64)
    values |= {
        centre ^ sum(1 << bit for bit in rng.sample(range(1, 64, 2), rng.randint(0, 7)))
        for _ in range(500)
    }
    return sorted(values)


def build_allocator(fingerprints, n_partitions, max_distance):
    bits = pigeonhole.to_bit_matrix(fingerprints).astype(np.int64)
    partitions = pigeonhole.partition_bits_by_correlation(
        bits.T @ bits, len(bits), n_partitions
    )
    values = [
        pigeonhole.extract_bits(fingerprints, subpartition)
        for partition in partitions
        for subpartition in pigeonhole.split_partition(partition)
    ]
    histograms = np.array(
        [
            np.bincount(subpartition_values, minlength=2**pigeonhole.SUBPARTITION_BITS)
            for subpartition_values in values
        ]
    )
    return pigeonhole.ThresholdAllocator.of(partitions, histograms, max_distance)


@pytest.mark.parametrize("size", [1, 4])
def test_groups_match_brute_force(spark, size):
    original = random_text("original", 3000)
    texts = [
        original,
        original.upper(),
        original.replace(" ", " \t\n\x0b"),
        random_text("long", 40_000),
        None,
        "",
        " \r\n",
    ]
    texts += [
        *(replace_random_words(original, n, 1 + 3 * n) for n in range(12)),
        *(random_text(n, n) for n in range(1, 9)),
        "a\xa0b \x1c",
    ]
    fingerprints = {
        doc_id: brute_force.simhash(text, size) for doc_id, text in enumerate(texts)
    }
    components = brute_force.find_hamming_components(fingerprints, 4)
    result = collect_by_id(
        simhash_groups(documents(spark, texts), shingle_words=size, max_distance=4)
    )
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in result.items()
    } == fingerprints
    assert {doc_id: row.component_id for doc_id, row in result.items()} == components
    assert all(
        row.component_size == list(components.values()).count(row.component_id)
        for row in result.values()
    )
    assert components[7] == 0 and components[6] == 4


@pytest.mark.parametrize(
    "max_distance, tile_size", [(4, 8192), (4, 32), (1, 64), (9, 256), (0, 64)]
)
def test_hamming_edges_preserve_connectivity_with_skew_and_small_tiles(
    spark, max_distance, tile_size
):
    fingerprints = make_skewed_fingerprints(max_distance, max_distance)
    node_ids = to_signed(fingerprints).tolist()
    nodes_df = literal_table(spark, zip(node_ids), "fingerprint bigint").repartition(3)
    roots = dict(
        connected_components(
            find_hamming_edges(nodes_df, max_distance, tile_size)
        ).collect()
    )
    expected = brute_force.find_hamming_components(
        dict(zip(node_ids, fingerprints)), max_distance
    )
    assert {node_id: roots.get(node_id, node_id) for node_id in node_ids} == expected


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    groups = rng.permutation(64).reshape(4, 16)
    bits = np.zeros((2000, 64), np.int64)
    for group in groups:
        bits[:, group] = rng.integers(2, size=(2000, 1)) ^ (
            rng.random((2000, 16)) < 0.2
        )
    partitions = pigeonhole.partition_bits_by_correlation(bits.T @ bits, 2000, 4)
    assert set(map(frozenset, partitions)) == set(map(frozenset, groups.tolist()))


def test_thresholds_minimize_cost_and_skip_skewed_partition():
    rng = random.Random(0)
    fingerprints = to_signed(
        [rng.getrandbits(64) for _ in range(3000)]
        + [rng.getrandbits(48) for _ in range(3000)]
    )
    allocator = build_allocator(fingerprints, 4, 4)
    costs = allocator.costs(fingerprints)
    thresholds = allocator.thresholds(fingerprints)
    valid_allocations = [
        allocation
        for allocation in itertools.product(range(6), repeat=4)
        if sum(allocation) == 5
    ]
    min_costs = np.min(
        [costs[range(4), allocation].sum(axis=0) for allocation in valid_allocations],
        axis=0,
    )
    assert ((thresholds + 1).sum(axis=0) == 5).all()
    assert np.take_along_axis(costs, thresholds[:, None] + 1, 1).sum(
        axis=(0, 1)
    ) == pytest.approx(min_costs)

    skewed_thresholds = thresholds[
        [set(bits) for bits in allocator.partitions].index(set(range(48, 64)))
    ]
    assert (skewed_thresholds[3000:] == -1).all() and (
        skewed_thresholds[:3000] >= 0
    ).mean() > 0.99


def test_partition_count_decreases_as_fingerprint_count_grows():
    assert [
        pigeonhole.choose_partition_count(n, 4) for n in (10**3, 10**7, 10**11)
    ] == [5, 3, 2]

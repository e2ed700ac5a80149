"""Tests for source mixing with hash-threshold sampling."""

import random
from collections import Counter

import pytest

from rentlens.llm.mixing import SourceMix
from rentlens.sources.tables import literal_table
from tests.llm import brute_force
from tests.llm.support import collect_by_id, documents

MAX_WORDS = 20


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    counts = {
        "hot": 6000,
        "Z": 50,
        "a": 1500,
        "é": 900,
        "😀": 700,
        "￿": 800,
        None: 1000,
    }
    rows = [
        ("w " * rng.randint(0, MAX_WORDS), source)
        for source, n in counts.items()
        for _ in range(n)
    ]
    return documents(
        spark,
        [(n, *row) for n, row in enumerate([*rows, (None, "mute"), ("", "mute")])],
    )


def test_targets_are_capped_and_met_within_half_a_document(docs):
    mix = SourceMix(docs, (3, 1, 2), budget=1.5, max_epochs=2)
    rows = collect_by_id(mix.allocation())
    source_sizes = Counter()
    sampled_sizes = Counter()
    for row in rows.values():
        source_sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    targets = brute_force.compute_mix_targets(source_sizes, (3, 1, 2), 1.5, 2)
    assert {row["source"]: row["target"] for row in rows.values()} == pytest.approx(
        targets
    )
    assert dict(sampled_sizes) == pytest.approx(targets, abs=MAX_WORDS / 2)
    assert {row["copies"] for row in rows.values()} == {0, 1, 2}
    copies = {
        (doc_id, epoch)
        for doc_id, row in rows.items()
        for epoch in range(row["copies"])
    }
    assert sorted(
        map(tuple, mix.documents().select("doc_id", "epoch").collect())
    ) == sorted(copies)


def test_larger_budget_selects_superset_regardless_of_partitioning(spark, docs):
    weights = literal_table(
        spark, [("hot", 3.0), (None, 1.0)], "source string, weight double"
    )

    def collect_sample(df, budget):
        return {
            tuple(row)
            for row in SourceMix(df, weights, budget)
            .documents()
            .select("doc_id", "source")
            .collect()
        }

    small_sample = collect_sample(docs, 0.1)
    large_sample = collect_sample(docs.repartition(5), 0.2)
    assert small_sample < large_sample
    assert {source for _, source in large_sample} == {"hot", None}


def test_budget_above_all_caps_repeats_every_document_for_max_epochs(spark):
    docs = documents(spark, [(1, "a b", "x"), (2, "c", "y")])
    assert [
        row["copies"]
        for row in SourceMix(docs, (1,), budget=9, max_epochs=3).allocation().collect()
    ] == [3, 3]

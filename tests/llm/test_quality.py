"""Tests for text quality statistics and the label model."""

import random
from collections import Counter

import pytest

from rentlens.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    fit_label_model,
    filter_by_quality,
    score_quality,
)
from tests.llm import brute_force
from tests.llm.support import collect_by_id, documents, random_text

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_statistics_and_base_rules_at_boundary_values(spark):
    phrase = "a b c d e"
    texts = [
        random_text(0, 9),
        random_text(0, 10),
        f"{phrase} {random_text(1, 40)} {phrase}",
        f"{phrase} {random_text(1, 39)} {phrase}",
    ]
    texts += [
        None,
        "",
        " \n \n",
        "x\nx\nx \nx\r\n\n",
        "😀 é <#> a|b\x0b$",
        "z " * 5,
        "z " * 6,
        "p q " * 50_000,
    ]
    result = collect_by_id(score_quality(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert tuple(
            result[doc_id][name] for name in STATISTICS
        ) == brute_force.compute_text_statistics(text)
    assert [
        doc_id for doc_id in sorted(result) if not result[doc_id]["base_failed"]
    ] == [1, 2]
    assert not any(row["kept"] for row in result.values() if row["base_failed"])


def test_expectation_maximisation_recovers_rule_accuracies():
    rng = random.Random(0)
    accuracies = [0.95, 0.9, 0.85, 0.8, 0.6]

    def sample_votes(true_label):
        return tuple(
            (
                ABSTAIN
                if rng.random() < 0.2
                else true_label if rng.random() < a else -true_label
            )
            for a in accuracies
        )

    model = fit_label_model(
        Counter(
            sample_votes(GOOD if rng.random() < 0.7 else BAD) for _ in range(30_000)
        ),
        5,
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [model.accuracy(rule) for rule in range(5)] == pytest.approx(
        accuracies, abs=0.02
    )
    assert model.probability((GOOD, ABSTAIN, ABSTAIN, ABSTAIN, BAD)) > 0.9
    assert model.probability((BAD, ABSTAIN, ABSTAIN, ABSTAIN, GOOD)) < 0.2


def test_filter_drops_low_quality_texts_and_tolerates_single_negative_vote(spark):
    high_quality = [
        ".\n".join(random_text((n * 5 + line), 20) for line in range(5)) + "."
        for n in range(40)
    ]
    unpunctuated = high_quality[0].replace(".", "")
    low_quality = [random_text(n, 80).replace(" ", "$$$ ") for n in range(5)] + [
        random_text(9, 80).upper().replace(" ", "!! ")
    ]
    filtered_df = filter_by_quality(
        documents(spark, [*high_quality, unpunctuated, *low_quality])
    )
    assert sorted(collect_by_id(filtered_df)) == list(range(41))

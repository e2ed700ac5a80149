"""Filter documents by quality with weak supervision, using only DataFrame operations.

Each rule is a labelling function that votes good, votes bad or abstains. No ground truth is needed:
expectation-maximisation estimates each rule's accuracy from vote agreement across the corpus, and documents are
filtered on their posterior probability of being good. Unlike in an all-must-pass filter, a rule that often casts the
only negative vote can be outvoted.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm.corpus import (
    KEY,
    WORD,
    join_document_results,
    key_columns,
    materialise,
    text_or_empty,
)
from rentlens.llm.expressions import index_range, let, total

GOOD, ABSTAIN, BAD = 1, 0, -1
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# The model is fitted on counts per vote pattern, and there are at most 3 ** MAX_RULES patterns.
MAX_RULES = 12
_PRIOR_ACCURACY = 0.9
_PRIOR_VOTES = 2.0


@dataclass(frozen=True)
class QualityRule:
    """A labelling function that votes good if a text metric is within ``good`` and bad if it is outside ``tolerable``.

    It abstains otherwise, including when the metric is null. A rule with no ``good`` range only votes bad or abstains.
    """

    name: str
    measure: Callable[[], Column]
    tolerable: tuple[float, float]
    good: tuple[float, float] | None = None

    def vote(self) -> Column:
        """Return ``GOOD``, ``BAD`` or ``ABSTAIN`` for each row of :func:`text_statistics`."""
        value = self.measure()
        is_good = value.between(*self.good) if self.good else F.lit(False)
        return (
            F.when(~value.between(*self.tolerable), BAD)
            .when(is_good, GOOD)
            .otherwise(ABSTAIN)
        )


def _ratio_metric(
    numerator: str, denominator: str, min_denominator: int = 1
) -> Callable[[], Column]:
    return lambda: F.when(
        F.col(denominator) >= min_denominator, F.col(numerator) / F.col(denominator)
    )


RULES = (
    QualityRule(
        "length", lambda: F.col("n_words"), (MIN_WORDS, math.inf), (50, math.inf)
    ),
    QualityRule(
        "word_length", _ratio_metric("word_chars", "n_words"), (2.5, 8.5), (3, 7)
    ),
    QualityRule("symbols", _ratio_metric("n_symbols", "n_words"), (0, 0.1), (0, 0.02)),
    QualityRule(
        "letters", _ratio_metric("n_letters", "word_chars"), (0.85, 1), (0.92, 1)
    ),
    QualityRule("capitals", _ratio_metric("n_capitals", "n_letters"), (0, 0.4)),
    QualityRule(
        "plain_words", _ratio_metric("n_plain_words", "n_words"), (0.75, 1), (0.9, 1)
    ),
    QualityRule(
        "variety",
        lambda: F.try_divide("n_distinct_words", F.pow("n_words", 0.8)),
        (0.8, math.inf),
        (1.2, math.inf),
    ),
    QualityRule(
        "repeated_phrases",
        _ratio_metric("n_repeat_words", "n_words"),
        (0, 0.2),
        (0, 0.05),
    ),
    QualityRule("repeated_lines", _ratio_metric("n_dup_lines", "n_lines"), (0, 0.3)),
    QualityRule(
        "line_endings",
        _ratio_metric("n_closed_lines", "n_lines", 3),
        (0.3, 1),
        (0.8, 1),
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Naive Bayes label model: the prior P(good), and P(vote | good) and P(vote | bad) for each rule and vote."""

    good_share: float
    chances: Sequence[Mapping[int, tuple[float, float]]]

    def accuracy(self, rule_index: int) -> float:
        """Return a rule's estimated accuracy, excluding abstentions."""
        joint = {
            v: (self.good_share * g, (1 - self.good_share) * b)
            for v, (g, b) in self.chances[rule_index].items()
        }
        return (joint[GOOD][0] + joint[BAD][1]) / (sum(joint[GOOD]) + sum(joint[BAD]))

    def evidence(self, rule_index: int, vote: int) -> float:
        """Return a vote's contribution to the log-odds of good: 0 for abstentions or if its sign would oppose the vote."""
        likelihood_good, likelihood_bad = self.chances[rule_index][vote]
        return vote * max(0.0, vote * math.log(likelihood_good / likelihood_bad))

    def probability(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a document with these votes is good."""
        log_odds = self._prior_log_odds() + sum(
            self.evidence(rule_index, vote) for rule_index, vote in enumerate(votes)
        )
        return 1 / (1 + math.exp(-log_odds))

    def probability_column(self, votes: Column) -> Column:
        """Compute :meth:`probability` for an array column of votes."""
        log_odds = F.lit(self._prior_log_odds())
        for rule_index in range(len(self.chances)):
            log_odds += F.lit(
                [self.evidence(rule_index, vote) for vote in (BAD, ABSTAIN, GOOD)]
            )[votes[rule_index] - BAD]
        return 1 / (1 + F.exp(-log_odds))

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))


def score_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's doc_id, key, :func:`text_statistics`, ``votes``, ``p_good``, ``base_failed`` and ``kept``.

    ``base_failed`` flags texts with fewer than 10 words or over 20% of their words in repeated n-grams, which are
    rejected regardless of votes. This includes null and empty texts, whose statistics are all 0. Other texts are kept
    if ``p_good`` is at least ``min_probability``. Duplicate rows each count in the fit and get the same result; ids may
    be null. Other columns are ignored, and empty input yields an empty result. Texts are read once and never shuffled.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules are needed")
    doc_stats = docs.select(
        "doc_id", *key_columns(), F.inline(F.array(text_statistics(text_or_empty())))
    )
    doc_votes = materialise(doc_stats).withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )
    pattern_counts = {
        tuple(votes): count
        for votes, count in doc_votes.groupBy("votes").count().collect()
    }
    n_words = F.col("n_words")
    quality_columns = {
        "p_good": fit_label_model(pattern_counts, len(rules)).probability_column(
            F.col("votes")
        ),
        "base_failed": (n_words < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words),
    }
    return doc_votes.withColumns(quality_columns).withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_good") >= min_probability)
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`score_quality` keeps, preserving all columns."""
    rejected_keys = (
        score_quality(docs, rules, min_probability)
        .filter(~F.col("kept"))
        .select(*KEY)
        .distinct()
    )
    joined, rejection_col = join_document_results(docs, rejected_keys)
    return joined.filter(F.col(rejection_col).isNull()).drop(rejection_col)


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int],
    n_rules: int,
    max_iterations: int = 200,
    tolerance: float = 1e-7,
) -> LabelModel:
    """Fit the label model to document counts per vote pattern using expectation-maximisation.

    Posteriors are initialised from the all-must-pass filter. Pseudocounts stabilise the fit on tiny or imbalanced corpora.
    """
    counts = dict(sorted(pattern_counts.items()))
    posteriors = {votes: float(BAD not in votes) for votes in counts}
    for _ in range(max_iterations):
        model = _maximisation_step(counts, posteriors, n_rules)
        prev_posteriors, posteriors = posteriors, {
            votes: model.probability(votes) for votes in counts
        }
        if all(
            abs(posteriors[votes] - prev_posteriors[votes]) < tolerance
            for votes in counts
        ):
            break
    return model


def _maximisation_step(
    counts: Mapping[tuple, int], posteriors: Mapping[tuple, float], n_rules: int
) -> LabelModel:
    prior_correct = _PRIOR_VOTES * _PRIOR_ACCURACY
    prior_incorrect = _PRIOR_VOTES * (1 - _PRIOR_ACCURACY)
    expected_counts = [
        {
            GOOD: [prior_correct, prior_incorrect],
            BAD: [prior_incorrect, prior_correct],
            ABSTAIN: [1.0, 1.0],
        }
        for _ in range(n_rules)
    ]
    for votes, count in counts.items():
        for rule_counts, vote in zip(expected_counts, votes):
            rule_counts[vote][0] += count * posteriors[votes]
            rule_counts[vote][1] += count * (1 - posteriors[votes])
    n_good, n_bad = (
        sum(class_counts) for class_counts in zip(*expected_counts[0].values())
    )
    likelihoods = [
        {vote: (g / n_good, b / n_bad) for vote, (g, b) in rule_counts.items()}
        for rule_counts in expected_counts
    ]
    return LabelModel(n_good / (n_good + n_bad), likelihoods)


def text_statistics(text: Column) -> Column:
    """Return a struct of the counts used by the rules. Words are split on ASCII whitespace; blank lines are ignored.

    ``n_dup_lines`` counts duplicates of earlier lines, and ``n_repeat_words`` counts words covered by a repeated
    5-gram. A plain word is alphabetic, has no capitals after its first letter, and may include common punctuation.
    """

    def count_chars(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"{pattern}+", ""))

    def build_statistics(words: Column, lines: Column) -> Column:
        plain_word = r"(?<![^\x20\x09-\x0D])[\p{Ps}\p{Pi}\"']?\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+[\p{Pe}\p{Pf}\"]?[.,;:!?]?"
        statistics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_chars(SYMBOL),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_plain_words": F.regexp_count(
                text, F.lit(rf"{plain_word}(?![^\x20\x09-\x0D])")
            ),
            "n_letters": F.length(text) - count_chars(r"[^\p{L}\p{M}]"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_lines": F.size(lines),
            "n_closed_lines": F.size(
                F.filter(
                    lines, lambda line: F.right(line, F.lit(3)).rlike(r"[.!?:;。]\W*$")
                )
            ),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in statistics.items())
        )

    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    return let(
        all_words,
        lambda words: let(nonblank_lines, lambda lines: build_statistics(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A cheap check for duplicate hashes rules out most texts. For the rest, the n-grams are sorted and compared exactly.
    """
    starts = index_range(F.size(words) - REPEAT_WINDOW + 1)

    def count_covered_words(positions: Column) -> Column:
        return total(
            F.transform(
                positions,
                lambda start, i: F.least(
                    F.get(positions, i + 1) - start, F.lit(REPEAT_WINDOW)
                ),
            )
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, i - 1)["words"],
                F.get(sorted_ngrams, i + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_from_hashes(hashes: Column) -> Column:
        def build_ngram(ngram_hash: Column, start: Column) -> Column:
            ngram_text = F.array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")
            return F.struct(
                ngram_hash.alias("hash"),
                ngram_text.alias("words"),
                start.alias("start"),
            )

        n_covered = let(
            let(F.sort_array(F.transform(hashes, build_ngram)), find_duplicate_starts),
            count_covered_words,
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), n_covered
        ).otherwise(0)

    return let(
        F.transform(
            starts,
            lambda start: F.xxhash64(*(words[start + i] for i in range(REPEAT_WINDOW))),
        ),
        count_from_hashes,
    )

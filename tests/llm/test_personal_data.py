"""Tests for PII detection and redaction. All addresses, numbers and tokens are synthetic or published examples."""

import random

from rentlens.llm.personal_data import BASE_RECOGNIZERS, find_personal_data, redact
from tests.llm import brute_force
from tests.llm.support import collect_by_id, documents

CARD_NUMBER = "4111 1111 1111 1111"


def collect_spans(spark, texts, **options):
    result = collect_by_id(find_personal_data(documents(spark, texts), **options))
    return [result[doc_id]["spans"] for doc_id in range(len(texts))]


def test_base_spans_match_reference_patterns(spark):
    fragments = [
        *"0159.@-+ _(a😀",
        "a@b.c",
        "1.2.3",
        "255.",
        "256",
        "0000000000007",
        CARD_NUMBER,
        "+41 44 000 00 00",
        "example ",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        f"{CARD_NUMBER} 1",
        "1.2.3.4.5.6.7.8",
        "99999999999.1.1.1",
    ]
    base_kinds = {recognizer.kind for recognizer in BASE_RECOGNIZERS}
    actual = [
        [span[:3] for span in spans if span["kind"] in base_kinds]
        for spans in collect_spans(spark, texts)
    ]
    assert actual == [brute_force.detect_base_personal_data(text) for text in texts]


def test_additional_recognizers_apply_validators_and_context(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 today": ["iban"],
        "pay to GB83 WEST 1234 5698 7654 32 today": [],
        "SSN: 123-45-6789": ["ssn"],
        "part 123-45-6789": [],
        "SSN: 000-45-6789": [],
        "call (202) 555-0100": ["local_phone"],
        "call +1 (202) 555-0100": ["phone"],
        "recall 202 555 0100": [],
        f'token = "{"0a" * 20}"': ["secret"],
        f"commit {'0a' * 20}": [],
    }
    assert [
        [span["kind"] for span in spans] for spans in collect_spans(spark, list(cases))
    ] == list(cases.values())


def test_iban_span_ends_at_country_specific_length(spark):
    ibans = [
        "BE68 5390 0754 7034",
        "AT611904300234573201",
        "ES91 2100 0418 45 0200051332",
        "NO93 8601 1117 947",
    ]
    ibans += [
        "CH93 0076 2011 6238 5295 7",
        "FR14 20041 01005 0500013M026 06",
        "TL38 0080 0123 4567 8910 157",
    ]
    cases = [
        (iban, suffix)
        for iban in ibans
        for suffix in ("", " BIC ABCDBEBB", " 2500 EUR", f" {iban}")
    ]
    texts = [f"é {iban}{suffix}" for iban, suffix in cases]
    for (iban, _), text, spans in zip(cases, texts, collect_spans(spark, texts)):
        actual = [
            text[span["start"] : span["end"]]
            for span in spans
            if span["kind"] == "iban"
        ]
        assert actual == [iban] * text.count(iban)


def test_context_adjusts_score(spark):
    texts = [
        f"{CARD_NUMBER} is my credit card",
        CARD_NUMBER,
        f"Invoice {CARD_NUMBER}",
        f"card {'.' * 50} {CARD_NUMBER}",
    ]
    assert [spans[0]["score"] for spans in collect_spans(spark, texts)] == [
        1.0,
        0.8,
        0.6,
        0.8,
    ]


def test_handles_long_runs_and_many_matches(spark):
    texts = [
        "1 " * 300_000,
        "a" * 500_000 + " @",
        "a@b" + ".c" * 200_000,
        "+1" + " " * 300_000,
        "é a@b.c " * 20_000,
    ]
    actual = collect_spans(spark, texts)
    assert [len(spans) for spans in actual] == [0, 0, 1, 0, 20_000]
    assert [span["start"] for span in actual[4]] == list(range(2, 160_000, 8))


def test_redaction_merges_overlapping_spans(spark):
    texts = [f"😀 a@b.ch, {CARD_NUMBER}.", "x@10.0.0.1 end", "nothing", "", None]
    result = collect_by_id(redact(find_personal_data(documents(spark, texts))))
    assert [result[n]["text"] for n in range(5)] == [
        "😀 [EMAIL], [CARD].",
        "[EMAIL] end",
        "nothing",
        "",
        None,
    ]

"""Tests for license detection using diagonal voting."""

import pytest

from rentlens.llm.license_templates import LICENSE_NOTICES, LicenseTemplate
from rentlens.llm.licenses import scan_licenses
from tests.llm.support import collect_by_id, documents, random_text

MIT_NOTICE = next(notice.text for notice in LICENSE_NOTICES if notice.label == "mit")


def test_phrases_match_every_occurrence_of_consecutive_words(spark):
    texts = [
        "CC-BY cc by; All\nRights_reserved.",
        "all the rights reserved, cc bye, écc by",
        "by cc",
        "",
        None,
    ]
    texts.append(f"{random_text(0, 100_000)} General Public License")
    result = collect_by_id(scan_licenses(documents(spark, texts)))
    matches = [
        [(span["first_word"], span["label"]) for span in result[n]["spans"]]
        for n in range(len(texts))
    ]
    assert matches == [
        [(0, "cc-by"), (2, "cc-by"), (4, "reserved")],
        [],
        [],
        [],
        [],
        [(100_000, "gpl")],
    ]
    assert [(result[n]["n_words"], result[n]["score"]) for n in (0, 3, 4)] == [
        (7, 1.0),
        (0, 0.0),
        (0, 0.0),
    ]


def test_merges_adjacent_diagonals_and_verifies_spans(spark):
    words = MIT_NOTICE.split()
    reworded = " ".join([*words[:8], "truly", "and", *words[8:18], *words[19:]])
    fragmented = f" {random_text(0, 10)} ".join(
        " ".join(words[start : start + 7]) for start in range(0, len(words), 7)
    )
    texts = [
        f"Intro. {MIT_NOTICE} {MIT_NOTICE}",
        reworded,
        fragmented,
        " ".join(words[:15]),
    ]
    result = collect_by_id(scan_licenses(documents(spark, texts)))
    n = len(words)
    assert [(span["first_word"], span["last_word"]) for span in result[0]["spans"]] == [
        (1, n),
        (n + 1, 2 * n),
    ]
    assert [result[doc_id]["labels"] for doc_id in range(4)] == [
        ["mit"],
        ["mit"],
        [],
        [],
    ]
    assert result[1]["score"] == pytest.approx((n - 1) / n)
    assert (
        collect_by_id(scan_licenses(documents(spark, [reworded]), max_shift=0))[0][
            "labels"
        ]
        == []
    )


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [LicenseTemplate("none", "...")])

"""Tests for line template mining with a log-template tree."""

import random

import pytest

from rentlens.llm.line_templates import (
    TemplateMiningConfig,
    drop_template_lines,
    find_recurring_lines,
)
from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    documents,
    replace_random_words,
    random_text,
    random_han_text,
)

TREE = TemplateMiningConfig(min_docs=3)
NAMES = ["ann", "bob", "cyd", "dee"]


def make_forum_posts():
    post_template = (
        "Posted by {name} in the main forum\n{body}\n\nPage {n} of 1{n}\n  Share\tthis"
    )
    return [
        post_template.format(name=name, body=random_text(n, 12), n=n)
        for n, name in enumerate(NAMES)
    ]


def test_variable_fields_become_wildcards(spark):
    templates_df = (
        find_recurring_lines(documents(spark, make_forum_posts()), TREE)
        .select("line_no", "template", "n_docs")
        .distinct()
    )
    expected = [
        (0, "Posted by <*> in the main forum", 4),
        (3, "Page <*> of <*>", 4),
        (4, "Share this", 4),
    ]
    assert sorted(map(tuple, templates_df.collect())) == expected


def test_drops_only_recurring_lines(spark):
    unchanged_texts = [
        "Posted by nobody whom we would know",
        *[f"It is {random_text(n, 5)}" for n in range(5)],
        *["A text with many exact copies"] * 5,
        "again\nagain\nagain\nagain",
        "Seen just twice\nhere",
        "Seen just twice\nthere",
        "",
        None,
    ]
    result = collect_by_id(
        drop_template_lines(
            documents(spark, make_forum_posts() + unchanged_texts), TREE
        )
    )
    assert [result[n]["text"] for n in sorted(result)] == [
        f"{random_text(n, 12)}\n" for n in range(4)
    ] + unchanged_texts
    assert (result[0]["n_lines"], result[0]["n_dropped_lines"]) == (5, 3)
    assert [result[n]["n_lines"] for n in sorted(result)[-2:]] == [0, 0]


def test_keep_first_preserves_lines_in_first_document(spark):
    rows = list(zip([None, 8, 2, 5], make_forum_posts()))
    result = drop_template_lines(
        documents(spark, rows + rows), TREE, keep_first=True
    ).collect()
    assert len(result) == 8
    assert {(row["doc_id"], row["n_dropped_lines"]) for row in result} == {
        (None, 3),
        (8, 3),
        (2, 0),
        (5, 3),
    }


def test_drops_very_long_template_lines(spark):
    texts = [f"{random_text('head', 20_000)} {name} end\n{name}" for name in NAMES]
    assert (
        sorted(
            row["text"]
            for row in drop_template_lines(documents(spark, texts), TREE).collect()
        )
        == NAMES
    )


def make_synthetic_name(number):
    return "".join(chr(ord("a") + int(digit)) for digit in f"{number:05}")


def count_docs_per_template(spark, lines):
    """Build one document per synthetic line and return the match count for each recurring template."""
    texts = [f"{line}\n{make_synthetic_name(n)}" for n, line in enumerate(lines)]
    return dict(
        find_recurring_lines(documents(spark, texts))
        .groupBy("template")
        .count()
        .collect()
    )


def test_finds_minority_template_among_frequent_lines_and_prose(spark):
    lines = [
        f"{verb} by {make_synthetic_name(n)} in the main forum"
        for verb in ("Posted", "Sent")
        for n in range(10)
    ]
    lines += ["Posted by our staff and their friends"] * 100 + [
        f"Sent by {random_text(n, 5)}" for n in range(100)
    ]
    lines += [
        f"Posted by {make_synthetic_name(n)} just too few times" for n in range(9)
    ]
    lines += [
        "\n".join(
            f"Sent by {make_synthetic_name(n)} within one text only" for n in range(12)
        )
    ]
    assert count_docs_per_template(spark, lines) == {
        "Posted by <*> in the main forum": 10,
        "Sent by <*> in the main forum": 10,
        "Posted by our staff and their friends": 100,
    }


@pytest.mark.parametrize("n_templates", [5, 40])
def test_leaf_supports_any_number_of_templates(spark, n_templates):
    suffixes = [random_text(n, 4) for n in range(n_templates)]
    lines = [
        f"Posted by {make_synthetic_name(n)} {suffix}"
        for suffix in suffixes
        for n in range(10)
    ]
    assert count_docs_per_template(spark, lines) == {
        f"Posted by <*> {suffix}": 10 for suffix in suffixes
    }


def test_line_with_frequent_field_value_still_matches_its_template(spark):
    lines = [f"Filed under {make_synthetic_name(n)} today" for n in range(10)] + [
        "Filed under news today"
    ]
    lines += [
        "\n".join(f"Filed under news {make_synthetic_name(n)}" for n in range(20))
    ] + ["Filed under old posts"] * 100
    assert count_docs_per_template(spark, lines) == {
        "Filed under <*> today": 11,
        "Filed under old posts": 100,
    }


def test_lines_without_constant_words_are_dropped_only_on_exact_match(spark):
    unique_texts = [
        f"{n} {n * n} 7\n{n} | {n + 1}\nhttps://example.org/{n}\n{random_han_text(n, 40)}2024\n"
        for n in range(12)
    ]
    texts = [
        f"{text}\nPage {n} of 12\n1 2 3\n* * *" for n, text in enumerate(unique_texts)
    ]
    result = collect_by_id(drop_template_lines(documents(spark, texts)))
    assert [result[n]["text"] for n in range(12)] == unique_texts


@pytest.mark.parametrize("depth, min_docs, similarity", [(2, 4, 0.5), (1, 3, 0.3)])
def test_templates_match_brute_force_with_tied_support_counts(
    spark, depth, min_docs, similarity
):
    rng = random.Random(depth)

    def make_random_line():
        tail = rng.choices(
            ["a", "b", "c", "d", "é", "-", "7", "x9"], k=rng.randint(0, 5)
        )
        return " ".join(rng.choices(["a", "1", "22", ""], k=2) + tail)

    texts = [
        "\n".join(make_random_line() for _ in range(rng.randint(1, 6)))
        for _ in range(150)
    ]
    texts += texts[:20]
    actual = find_recurring_lines(
        documents(spark, texts), TemplateMiningConfig(depth, min_docs, similarity)
    ).collect()
    expected = brute_force.line_templates(
        dict(enumerate(texts)), depth, min_docs, similarity
    )
    assert sorted(
        ((row.doc_order, row.line_no), row.template) for row in actual
    ) == sorted(expected.items())


def test_copy_share_preserves_near_duplicate_bodies_but_drops_footer(spark):
    base_body = " \n".join(random_text(n, 40) for n in range(6))
    bodies = [replace_random_words(base_body, n, 1) for n in range(14)] + [
        random_text(f"other {n}", 40) for n in range(9)
    ]
    docs = documents(spark, [f"{text}\nShare this" for text in bodies])
    result = collect_by_id(
        drop_template_lines(docs, TemplateMiningConfig(copy_share=0.5))
    )
    assert [result[n]["text"] for n in range(23)] == bodies


def test_rejects_min_docs_below_two():
    with pytest.raises(ValueError):
        TemplateMiningConfig(min_docs=1)

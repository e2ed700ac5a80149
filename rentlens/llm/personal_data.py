"""Detect and redact personal data (PII) using only column expressions, with no shuffle.

A regex finds candidate spans, a validator such as Luhn or mod-97 checks them, and context keywords raise or lower
their score. The patterns use possessive quantifiers and only match from the start of a run of their character class.
They find the same matches as the naive patterns, but in linear time and without recursion on very long runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm.corpus import text_or_empty, expand_struct
from rentlens.llm.expressions import let, prefix_scan, total

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"

CONTEXT_CHARS = 40
POSITIVE_CUE_BOOST = 0.35
NEGATIVE_CUE_PENALTY = 0.2
# Context keywords suggesting that a number or address is not personal data.
NEGATIVE_CUES = "example|sample|dummy|test|version|isbn|invoice|order|serial|tracking"

# Country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
    32: "LC",
}


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Return whether a digit string ends in a valid Luhn check digit."""

    def luhn_term(character: Column, index: Column) -> Column:
        digit = F.ascii(character) - ord("0")
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return total(F.transform(F.split(F.reverse(digits), ""), luhn_term)) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Return whether an uppercase alphanumeric string passes the IBAN mod-97 checksum (ISO 7064)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        as_letter = 100 * remainder + code - ord("A") + 10
        return (
            F.when(code >= ord("A"), as_letter).otherwise(
                10 * remainder + code - ord("0")
            )
            % 97
        )

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _always_valid(match: Column) -> Column:
    return F.lit(True)


def _is_ip(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(match: Column) -> Column:
    has_valid_length = F.length(match).between(13, 37)
    return has_valid_length & let(
        _extract_digits(match),
        lambda digits: F.length(digits).between(13, 19) & passes_luhn(digits),
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _iban_pattern() -> str:
    """Build an IBAN regex with per-country lengths, so a trailing code or amount is excluded from the checksum.

    IBANs from unlisted countries must be written in groups of four or without spaces.
    """
    country_patterns = [
        rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
        for length, codes in IBAN_COUNTRIES.items()
    ]
    alternatives = "|".join(
        [
            *country_patterns,
            r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?",
        ]
    )
    return rf"(?=[A-Z]{{2}}[0-9])\b(?:{alternatives})\b"


def _is_iban(match: Column) -> Column:
    return let(
        F.replace(match, F.lit(" ")),
        lambda iban: F.length(iban).between(15, 34) & passes_mod_97(iban),
    )


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike(r"^(000|666|9)|-00-|-0000$")


def _is_secret(match: Column) -> Column:
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    ``score`` is the base score of a validated match, and ``cues`` is a regex of lowercase context keywords that boost
    it. ``needs`` is a cheap prefilter regex: texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    cues: str
    needs: str = "[0-9]"


# These four score above the default threshold regardless of context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always_valid,
        0.85,
        "e-?mail|contact|mailto|write",
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip,
        0.75,
        "ip|host|address|server|client",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_card,
        0.8,
        "card|credit|debit|visa|mastercard|amex",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _is_phone,
        0.75,
        "phone|tel|mobile|call|fax",
    ),
)

# Of the additional recognizers, only IBAN meets the default threshold without a cue, because its checksum is strong.
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer("iban", _iban_pattern(), _is_iban, 0.65, "iban|account|bank|transfer"),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_social_security_number,
        0.3,
        "ssn|social security",
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+(.-])(?<![0-9]\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{2}\x20?[0-9]{2}(?![0-9])",
        _is_phone,
        0.3,
        "phone|tel|mobile|call|fax",
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+",
        _is_secret,
        0.3,
        "token|secret|password|api[ _-]?key",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``spans`` column with the kind, start, end and score of validated matches scoring at least ``min_score``.

    Offsets are zero-based code point positions with an exclusive end. Spans are ordered by recognizer, then by start.
    Matches of one kind are leftmost and non-overlapping, and substrings of a match that fails validation are not
    retried; spans of different kinds may overlap. Null and empty texts have no spans, and long texts are not truncated.
    Rows are processed independently, so duplicates get identical spans. An existing ``spans`` column is replaced and
    other columns pass through. Empty input yields an empty result.
    """
    text = text_or_empty()
    spans = F.concat(
        *(_find_validated_spans(text, recognizer) for recognizer in recognizers)
    )
    return expand_struct(
        docs,
        F.struct(
            F.filter(spans, lambda span: span["score"] >= min_score).alias("spans")
        ),
    )


def redact(annotated_docs: DataFrame) -> DataFrame:
    """Replace each of the ``spans`` in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Texts with no spans, nulls included, are unchanged.
    """
    sorted_spans = F.expr(
        "array_sort(transform(spans, span -> struct(span.start, span.end, span.kind)))"
    )

    def build_redacted_text(
        characters: Column, spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def redact_segment(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    def redact_spans(spans: Column) -> Column:
        running_max_ends = prefix_scan(
            spans["end"], lambda left, right: F.greatest(left, right)
        )
        return let(
            running_max_ends,
            lambda max_ends: let(
                F.split("text", ""),
                lambda chars: build_redacted_text(chars, spans, max_ends),
            ),
        )

    return annotated_docs.withColumn(
        "text",
        F.when(F.size("spans") > 0, let(sorted_spans, redact_spans)).otherwise(
            F.col("text")
        ),
    )


def _find_validated_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return a scored span for each match that passes the recognizer's validator.

    Spark does not report match offsets, so they are computed as prefix sums of the match and gap lengths.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_spans(ends: Column) -> Column:
            def build_span(match: Column, i: Column) -> Column:
                score = _score_with_context(recognizer, gaps[i], gaps[i + 1])
                span = F.struct(
                    F.lit(recognizer.kind),
                    ends[i + 1] - F.length(match),
                    ends[i + 1],
                    score,
                )
                return F.when(recognizer.confirm(match), span)

            return F.filter(
                F.transform(matches, build_span), lambda span: span.isNotNull()
            )

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return let(
            prefix_scan(segment_lengths, lambda left, right: left + right), build_spans
        ).cast(SPANS_SCHEMA)

    def locate_if_nonempty(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            let(
                F.split(text, recognizer.pattern),
                lambda gaps: locate_matches(matches, gaps),
            ),
        )

    candidates = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return F.coalesce(
        F.when(text.rlike(recognizer.needs), let(candidates, locate_if_nonempty)),
        F.array().cast(SPANS_SCHEMA),
    )


def _score_with_context(
    recognizer: Recognizer, text_before: Column, text_after: Column
) -> Column:
    context_chars = F.lit(CONTEXT_CHARS)
    context = F.lower(
        F.concat_ws(
            " ", F.right(text_before, context_chars), F.left(text_after, context_chars)
        )
    )

    def has_cue(cues: str) -> Column:
        return context.rlike(rf"(?<!\p{{L}})(?:{cues})(?!\p{{L}})").cast("int")

    adjusted_score = (
        recognizer.score
        + POSITIVE_CUE_BOOST * has_cue(recognizer.cues)
        - NEGATIVE_CUE_PENALTY * has_cue(NEGATIVE_CUES)
    )
    return F.round(F.least(adjusted_score, F.lit(1.0)), 2)

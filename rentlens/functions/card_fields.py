"""Rules for extracting rent, area, rooms and location from the visible text of a listing card.

There are two rule sets. The current one handles several spellings and has fallbacks. The basic one is its predecessor,
kept for the first-page snapshot and as a baseline for the newer rules. The archive was built with these exact rules,
so known parsing errors are preserved: fixing one would make old and new snapshots incomparable.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentlens.functions.text import null_if_empty, strip

# Java regex fragments. Java's \b does not treat '²' as a word character, so word boundaries are defined explicitly.
# U+10000 is already a letter; listing it makes Java's lookbehind step over whole code points.
_SPACE = r"\p{IsWhite_Space}"
_WORD_CHAR = "[\\p{L}\\p{N}_\U00010000]"
_WORD_END = f"(?!{_WORD_CHAR})"
_WORD_BOUNDARY = (
    f"(?:(?<={_WORD_CHAR})(?!{_WORD_CHAR})|(?<!{_WORD_CHAR})(?={_WORD_CHAR}))"
)
_FRACTION = "(?:[.,][0-9]+)?"

# Match the first digit before the lookbehind so the regex engine can skip non-digits quickly.
_DIGIT_STARTING_WORD = f"[0-9](?<!{_WORD_CHAR}[0-9])"
_NUMBER = f"([0-9](?<![0-9][0-9])[0-9]*{_FRACTION})"

# Patterns for the current rules.
_AMOUNT = f"{_SPACE}*([0-9'., ]+)"
_AREA = f"(?i){_NUMBER}{_SPACE}*(?:m²|m{_SPACE}*2|sq{_SPACE}*m){_WORD_END}"
_ROOMS = f"(?i)({_DIGIT_STARTING_WORD}[0-9]*{_FRACTION}){_SPACE}*rooms?{_WORD_END}"
_ROOMS_AFTER_AREA = f"(?i)m(?:²|{_SPACE}*2){_SPACE}*([0-9]+{_FRACTION}){_WORD_END}"
_POSTCODE = f"{_DIGIT_STARTING_WORD}[0-9]{{3}}{_SPACE}+"
_PLACE = f"({_POSTCODE}[A-Za-zÀ-ÿ'’ -]+){_WORD_BOUNDARY}"
_PLACE_AFTER_ROOMS = f"(?i)rooms?{_SPACE}([^,]+)"

# Patterns for the basic rules.
_BASIC_AREA = f"{_NUMBER}{_SPACE}*m²"
_BASIC_ROOMS = f"(?i){_NUMBER}{_SPACE}*room"
_BASIC_PLACE = f"({_POSTCODE}[A-Za-zÄÖÜäöü -]+){_WORD_BOUNDARY}"


def _extract_text(text: Column | str, pattern: str) -> Column:
    return null_if_empty(F.regexp_extract(text, pattern, 1))


def _extract_number(text: Column | str, pattern: str) -> Column:
    return F.replace(_extract_text(text, pattern), F.lit(","), F.lit(".")).cast(
        "double"
    )


def _normalise_whitespace(text: Column) -> Column:
    return F.regexp_replace(strip(text), f"{_SPACE}{{2,}}", " ")


def price(text: Column | str, currency: str = "CHF") -> Column:
    """Parse the digits after the currency marker as a bigint, or return null if they are missing or overflow.

    Apostrophes, dots, commas and spaces are all treated as thousands separators, so "CHF 1'250.50" parses as 125050.
    """
    amount = F.regexp_extract(text, re.escape(currency) + _AMOUNT, 1)
    return null_if_empty(F.translate(amount, "'., ", "")).try_cast("bigint")


def area(text: Column | str) -> Column:
    """Extract the first number followed by m², m2, m 2, sqm or sq m. A comma is treated as a decimal separator."""
    return _extract_number(text, _AREA)


def rooms(text: Column | str) -> Column:
    """Extract the number before "room" or "rooms", falling back to the unlabelled number after the area."""
    return F.coalesce(
        _extract_number(text, _ROOMS), _extract_number(text, _ROOMS_AFTER_AREA)
    )


def location(text: Column | str, fallback_length: int = 40) -> Column:
    """Extract the postcode and place name, falling back to the text between the room count and the next comma.

    The fallback can include part of the description, so it is truncated to ``fallback_length`` characters.
    """
    fallback = F.substring(
        _normalise_whitespace(_extract_text(text, _PLACE_AFTER_ROOMS)),
        1,
        fallback_length,
    )
    return F.coalesce(
        _normalise_whitespace(_extract_text(text, _PLACE)), strip(fallback)
    )


def extract_current_fields(text: Column | str) -> dict[str, Column]:
    """Extract the four listing columns using the current rules."""
    return {
        "price_chf": price(text).cast("double"),
        "living_area_m2": area(text),
        "rooms": rooms(text),
        "location_text": location(text),
    }


def extract_basic_fields(text: Column | str) -> dict[str, Column]:
    """Extract the four listing columns using the basic rules: only "m²", German place names and no fallbacks."""
    return {
        "price_chf": price(text).cast("double"),
        "living_area_m2": _extract_number(text, _BASIC_AREA),
        "rooms": _extract_number(text, _BASIC_ROOMS),
        "location_text": strip(_extract_text(text, _BASIC_PLACE)),
    }

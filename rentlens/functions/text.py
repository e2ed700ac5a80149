"""Column expressions for cleaning names, locations and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentlens.functions.numbers import as_column

# Skips leading Unicode whitespace, then captures everything through the last non-whitespace character.
_STRIPPED = r"\p{IsWhite_Space}*+((?s:.*)\P{IsWhite_Space})?"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only ASCII spaces."""
    return F.regexp_extract(text, _STRIPPED, 1)


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def clean_label(label: Column | str, punctuation: str = ":") -> Column:
    """Remove the ``punctuation`` substring and surrounding whitespace from a spreadsheet label."""
    return strip(F.replace(as_column(label).cast("string"), F.lit(punctuation)))


def city_of(location: Column | str) -> Column:
    """Extract the city from a location string, dropping any leading four-digit postcode."""
    return F.regexp_extract(location, "(?:[0-9]{4})?" + _STRIPPED, 1)


def to_absolute_url(href: Column | str, origin: Column | str) -> Column:
    """Prepend ``origin`` if ``href`` starts with a slash. Return null if ``href`` is null or empty."""
    href = as_column(href)
    return F.when(href.startswith("/"), F.concat(origin, href)).when(href != "", href)

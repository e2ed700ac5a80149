"""Numeric helpers that return null for undefined results instead of NaN, infinity or an error."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_BIGINT_UPPER_BOUND = 2.0**63


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null if the denominator is zero or the division overflows."""
    return finite_or_null(F.try_divide(numerator, denominator))


def round_half_even(value: Column | str, digits: int = 0) -> Column:
    """Round half to even at ``digits`` decimal places, scaling in double precision.

    This matches NumPy; ``bround`` uses the decimal representation and differs on values such as 1.015.
    Adding zero normalises -0.0 to 0.0.
    """
    scale = 10.0**digits
    return F.rint(as_column(value) * scale) / scale + 0.0


def to_integer_amount(value: Column | str, min_value: int = 0) -> Column:
    """Round to whole currency units, at least ``min_value``. Return null if non-finite or too large for a bigint."""
    clamped = F.greatest(F.rint(value), F.lit(float(min_value)))
    return F.when(finite_or_null(value) < _BIGINT_UPPER_BOUND, clamped.cast("bigint"))


def format_amount(
    value: Column | str, prefix: str = "", suffix: str = "", digits: int = 0
) -> Column:
    """Format a number with comma thousands separators and fixed decimal places, regardless of locale."""
    return F.concat(F.lit(prefix), F.format_number(value, digits), F.lit(suffix))


@dataclass(frozen=True)
class Tiers:
    """Labelled bins for positive values. Upper edges are inclusive, and the last bin is unbounded."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.edges) + 1 or list(self.edges) != sorted(
            set(self.edges)
        ):
            raise ValueError("tiers need ascending edges and one more label than edges")

    def label(self, value: Column | str) -> Column:
        """Return the value's tier label, or null for zero, negative and missing values."""
        value = as_column(value)
        tier = F.when(value <= 0, F.lit(None).cast("string"))
        for edge, label in zip((*self.edges, math.inf), self.labels):
            tier = tier.when(value <= edge, label)
        return tier

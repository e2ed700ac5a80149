"""Table-wide handling of missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rentlens.functions.numbers import finite_or_null
from rentlens.functions.text import null_if_empty


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.withColumns(
        {
            name: finite_or_null(name)
            for name, dtype in df.dtypes
            if dtype in ("double", "float")
        }
    )


def nullify_empty_strings(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    return df.withColumns(
        {name: null_if_empty(name) for name, dtype in df.dtypes if dtype == "string"}
    )

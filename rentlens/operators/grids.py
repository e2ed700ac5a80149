"""Generate the rows a report needs regardless of the data: evenly spaced grid points and predefined categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.numbers import as_column


def explode_grid(
    df: DataFrame, low: Column | str, high: Column | str, n_points: int
) -> DataFrame:
    """Explode each row into ``n_points`` rows with a 0-based ``point`` and ``x`` evenly spaced from ``low`` to ``high``."""
    fraction = F.col("point") / (n_points - 1)
    exploded = df.withColumn(
        "point", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1)))
    )
    return exploded.withColumn(
        "x", as_column(low) * (1 - fraction) + as_column(high) * fraction
    )


def complete_groups(summary: DataFrame, key: str, labels: Sequence[str]) -> DataFrame:
    """Return one row per label with a 1-based ``ordinal``. Labels missing from ``summary`` get nulls."""
    labels_df = summary.sparkSession.tvf.posexplode(F.lit(list(labels))).toDF(
        "ordinal", key
    )
    return labels_df.withColumn("ordinal", F.col("ordinal") + 1).join(
        summary, key, "left"
    )

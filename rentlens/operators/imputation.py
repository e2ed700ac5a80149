"""Imputation of missing numeric values with exact medians."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.numbers import finite_or_null
from rentlens.operators.histogram import Histogram, pivot_measures
from rentlens.operators.joins import join_groups


def fill_with_medians(
    rows: DataFrame, by: str, columns: Sequence[str], medians: DataFrame | None = None
) -> DataFrame:
    """Impute each column's missing values with the median of the row's group.

    If the group has no values or the group key is null, fall back to the overall median, computed after group-level
    imputation. ``<column>_origin`` records the source: 'given', the name of ``by``, 'overall', or null if the column
    has no values at all. Pass ``medians`` to reuse a precomputed :func:`fill_medians` result for these rows.
    """
    imputed_cols = {}
    for name in columns:
        value = finite_or_null(name)
        group_median = F.col(f"{name}_in_group")
        overall_median = F.col(f"{name}_overall")
        imputed_cols[name] = F.coalesce(value, group_median, overall_median)
        origin = F.when(value.isNotNull(), "given").when(group_median.isNotNull(), by)
        imputed_cols[f"{name}_origin"] = origin.when(
            overall_median.isNotNull(), "overall"
        )

    medians = fill_medians(rows, by, columns) if medians is None else medians
    return (
        join_groups(rows, medians, [by])
        .withColumns(imputed_cols)
        .drop(*(name for name in medians.columns if name != by))
    )


def fill_from_medians(
    rows: DataFrame, by: str, columns: Sequence[str], medians: DataFrame
) -> DataFrame:
    """Impute new rows using the :func:`fill_medians` result of another dataset. Unseen groups get the overall median."""
    overall_medians = medians.agg(
        *(F.max(f"{name}_overall") for name in columns)
    ).first()
    imputed_cols = {
        name: F.coalesce(finite_or_null(name), f"{name}_in_group", F.lit(fallback))
        for name, fallback in zip(columns, overall_medians)
    }
    return (
        join_groups(rows, medians, [by]).withColumns(imputed_cols).select(*rows.columns)
    )


def fill_medians(rows: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Compute each column's group and overall medians in a single pass, returning one row per group."""
    return medians_of_counts(Histogram.of_measures(rows, [by], columns), columns)


def medians_of_counts(observed: Histogram, columns: Sequence[str]) -> DataFrame:
    """Compute :func:`fill_medians` from the value counts per group and ``measure``.

    The counts after group-level imputation are derived by assigning each group's null count to its median.
    """
    by, _ = observed.keys
    group_medians = observed.quantiles(median=0.5).withColumn(
        "in_group", F.when(F.col(by).isNotNull(), F.col("median"))
    )

    non_null_counts = observed.counts.dropna(subset="value").select(
        "measure", "value", "weight"
    )
    imputed_counts = non_null_counts.union(
        group_medians.select("measure", "in_group", "n_missing")
    )
    overall_medians = replace(
        observed, counts=imputed_counts, keys=["measure"]
    ).quantiles(overall=0.5)

    medians = group_medians.select(by, "measure", "in_group").join(
        F.broadcast(overall_medians.select("measure", "overall")), "measure"
    )
    pivot_cols = {
        f"{name}_{level}": (name, level)
        for name in columns
        for level in ("in_group", "overall")
    }
    return observed.join_side(pivot_measures(medians, [by], **pivot_cols))

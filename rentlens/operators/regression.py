"""Correlations and multiple regression from a single distributed aggregation.

Counts, means and covariances are sufficient statistics for least squares. Spark computes them once per missing-value
pattern. Any subset of columns can then be analysed over its own complete cases without rescanning the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# k columns have at most 2^k missing-value patterns, which bounds the summary collected to the driver.
MAX_COLUMNS = 12

# Singular values of the correlation matrix and fractions of unexplained variance below this are rounding noise.
_NUMERICAL_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """An ordinary least-squares fit with intercept.

    ``r2`` is in-sample and unadjusted, and None if the target is constant. The intercept and coefficients are None if
    constant or collinear features make the system rank-deficient.
    """

    n: int
    r2: float | None
    intercept: float | None
    coefficients: list[float | None]


@dataclass(frozen=True)
class _SampleStats:
    """Complete-case statistics for a set of columns. Constant columns have zero standard deviation and correlations."""

    n: int
    mean: np.ndarray
    deviation: np.ndarray
    correlation: np.ndarray


class Moments:
    """The first and second moments of a set of numeric columns."""

    def __init__(self, rows: DataFrame, columns: Sequence[str]) -> None:
        if len(columns) > MAX_COLUMNS:
            raise ValueError(f"at most {MAX_COLUMNS} columns can be analysed together")
        self.columns = list(columns)
        null_flags = [F.isnull(name).alias(f"lacks_{name}") for name in columns]
        covariances = [
            F.covar_pop(columns[i], columns[j])
            for i, j in zip(*np.triu_indices(len(columns)))
        ]
        pattern_stats = rows.groupBy(*null_flags).agg(
            F.count("*").alias("n"),
            F.array(*map(F.avg, columns)).alias("mean"),
            F.array(*map(F.min, columns)).alias("low"),
            F.array(*map(F.max, columns)).alias("high"),
            F.array(*covariances).alias("covariances"),
        )
        self._patterns = pattern_stats.collect()

    def correlation(self, x: str, y: str) -> tuple[int, float | None]:
        """Return the number of complete pairs and their Pearson correlation, which is None if a column is constant."""
        stats = self._complete_rows([x, y])
        return stats.n, (
            float(stats.correlation[0, 1]) if stats.deviation.all() else None
        )

    def fit(
        self, target: str, features: Sequence[str], required_cols: Sequence[str] = ()
    ) -> LinearFit:
        """Regress the target on the features, using the rows where these and ``required_cols`` are all non-null.

        The system is solved on the correlation matrix, so features with very different scales do not reduce precision.
        """
        k = len(features)
        stats = self._complete_rows([*features, target, *required_cols])
        target_corr = stats.correlation[:k, k]
        standardised_coefs, _, rank, _ = np.linalg.lstsq(
            stats.correlation[:k, :k], target_corr, rcond=_NUMERICAL_TOLERANCE
        )
        r2 = (
            float(np.clip(standardised_coefs @ target_corr, 0, 1))
            if stats.deviation[k]
            else None
        )
        if rank < k or not stats.n:
            return LinearFit(stats.n, r2, None, [None] * k)
        coefficients = standardised_coefs * stats.deviation[k] / stats.deviation[:k]
        return LinearFit(
            stats.n,
            r2,
            float(stats.mean[k] - coefficients @ stats.mean[:k]),
            coefficients.tolist(),
        )

    def partial_r2(self, target: str, features: Sequence[str]) -> list[tuple]:
        """Return each feature's name, the row count, R-squared with and without the feature, and its partial R-squared.

        All fits use the same rows: those where the target and every feature are non-null.
        """
        full_fit, results = self.fit(target, features), []
        for feature in features:
            reduced_r2 = self.fit(
                target, [other for other in features if other != feature], [feature]
            ).r2
            is_defined = (
                reduced_r2 is not None and reduced_r2 < 1 - _NUMERICAL_TOLERANCE
            )
            partial = (
                max(full_fit.r2 - reduced_r2, 0.0) / (1 - reduced_r2)
                if is_defined
                else None
            )
            results.append((feature, full_fit.n, full_fit.r2, reduced_r2, partial))
        return results

    def _complete_rows(self, columns: Sequence[str]) -> _SampleStats:
        """Pool the statistics of the missing-value patterns in which all of ``columns`` are non-null."""
        k = len(columns)
        indices = [self.columns.index(name) for name in columns]
        patterns = [
            pattern
            for pattern in self._patterns
            if not any(pattern[f"lacks_{name}"] for name in columns)
        ]
        if not patterns:
            return _SampleStats(0, np.zeros(k), np.zeros(k), np.zeros((k, k)))

        def stack_field(field: str) -> np.ndarray:
            return np.array([pattern[field] for pattern in patterns], dtype=float)[
                :, indices
            ]

        n = sum(pattern.n for pattern in patterns)
        mean = np.average(
            stack_field("mean"), axis=0, weights=[pattern.n for pattern in patterns]
        )
        covariance = sum(
            pattern.n
            / n
            * (
                self._square(pattern.covariances)[np.ix_(indices, indices)]
                + np.outer(offset, offset)
            )
            for pattern, offset in zip(patterns, stack_field("mean") - mean)
        )
        variance = np.where(
            stack_field("low").min(axis=0) < stack_field("high").max(axis=0),
            covariance.diagonal(),
            0.0,
        )
        scale = np.sqrt(np.outer(variance, variance))
        correlation = np.divide(
            covariance, scale, out=np.zeros((k, k)), where=scale > 0
        )
        return _SampleStats(n, mean, np.sqrt(variance), correlation.clip(-1, 1))

    def _square(self, upper_triangle: Sequence[float | None]) -> np.ndarray:
        matrix = np.empty((len(self.columns), len(self.columns)))
        upper_indices = np.triu_indices_from(matrix)
        matrix[upper_indices] = matrix.T[upper_indices] = np.array(
            upper_triangle, dtype=float
        )
        return matrix

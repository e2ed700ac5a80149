"""Compare moment-based regressions and bootstrap confidence bands with NumPy results on row-level data."""

import numpy as np
import pytest

from rentlens.operators import trends
from rentlens.operators.regression import Moments
from rentlens.operators.resampling import resampled_sums
from rentlens.plans import factors
from rentlens.plans.preparation_sql import ENRICH_LISTINGS
from rentlens.sources.tables import literal_table
from tests.support import assert_rows, run_sql

TARGET = "log_price_per_m2"
FEATURES = ["canton_gdp", "living_area_m2", "rooms"]


def _fit_least_squares(rows, features):
    """Fit OLS on complete rows and return the row count, coefficients (intercept first) and R-squared."""
    rows = rows.dropna(subset=[TARGET, *features])
    if rows.empty:
        return 0, [None] * (len(features) + 1), None
    design_matrix = np.column_stack(
        [np.ones(len(rows)), rows[features].to_numpy(float)]
    )
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, rows[TARGET], rcond=None)
    return (
        len(rows),
        coefficients.tolist(),
        float(1 - rss / rows[TARGET].var(ddof=0) / len(rows)),
    )


def test_regression_tables_match_numpy(spark, data_dir):
    rows = run_sql(data_dir, ENRICH_LISTINGS).df()
    n, coefficients, full_r2 = _fit_least_squares(rows, FEATURES)
    assert_rows(
        factors.unit_price_regression(spark, data_dir), [(n, *coefficients, full_r2)]
    )

    complete_rows = rows.dropna(subset=FEATURES)
    reduced_r2 = {
        name: _fit_least_squares(complete_rows, [f for f in FEATURES if f != name])[2]
        for name in FEATURES
    }
    expected_partial = [
        (name, n, full_r2, r2, r2 and (full_r2 - r2) / (1 - r2))
        for name, r2 in reduced_r2.items()
    ]
    assert_rows(factors.partial_r2_by_factor(spark, data_dir), expected_partial)

    models = {
        "gdp": FEATURES[:1],
        "housing": FEATURES[1:],
        "location": ["is_center"],
        "combined": FEATURES,
    }
    expected_comparison = [
        (name, *_fit_least_squares(rows, features)[::2])
        for name, features in models.items()
    ]
    assert_rows(factors.compare_factor_models(spark, data_dir), expected_comparison)


def test_degenerate_fits(spark):
    rows = [
        (x, 0.1 - 3 * x, 0.1, x % 3, x + x % 3, None) for x in np.arange(10.0).tolist()
    ]
    columns = ["x", "copy", "constant", "noise", "y", "empty"]
    moments = Moments(
        literal_table(spark, rows, ", ".join(f"{name} double" for name in columns)),
        columns,
    )

    for collinear_feature in ("copy", "constant"):
        fit = moments.fit("y", ["x", collinear_feature])
        assert (fit.intercept, fit.coefficients) == (None, [None, None])
        assert fit.r2 == pytest.approx(moments.correlation("x", "y")[1] ** 2)
    assert moments.fit("y", ["constant"]).r2 == 0
    constant_fit = moments.fit("constant", ["x"])
    assert (constant_fit.r2, constant_fit.coefficients, constant_fit.intercept) == (
        None,
        [0.0],
        pytest.approx(0.1),
    )
    assert moments.correlation("x", "constant") == (10, None)
    assert moments.correlation("x", "empty") == (0, None)
    assert [row[-1] for row in moments.partial_r2("copy", ["x", "noise"])] == [
        pytest.approx(1),
        None,
    ]


def _assert_band_matches_bootstrap(band, x, y, tolerance):
    grid, fitted, low, high = np.array(sorted(row[-4:] for row in band)).T
    np.testing.assert_allclose(grid, np.linspace(x.min(), x.max(), 100))
    np.testing.assert_allclose(fitted, np.polyval(np.polyfit(x, y, 1), grid), atol=1e-8)

    rng = np.random.default_rng(0)
    samples = (rng.integers(len(x), size=len(x)) for _ in range(3000))
    expected = np.percentile(
        [np.polyval(np.polyfit(x[idx], y[idx], 1), grid) for idx in samples],
        [2.5, 97.5],
        axis=0,
    )
    assert (
        np.abs([low, high] - expected) <= tolerance * (expected[1] - expected[0])
    ).all()


def test_gdp_band_matches_row_level_bootstrap(spark, data_dir):
    rows = run_sql(data_dir, ENRICH_LISTINGS).df().dropna(subset=["canton_gdp", TARGET])
    band = factors.gdp_trend_band(spark, data_dir).collect()
    assert sorted(row.point for row in band) == ([] if rows.empty else list(range(100)))
    if band:
        _assert_band_matches_bootstrap(
            band, rows.canton_gdp.to_numpy() / 1000, rows[TARGET].to_numpy(), 0.1
        )


def test_area_bands_match_per_tier_bootstrap(spark, data_dir):
    tiers = (
        run_sql(data_dir, ENRICH_LISTINGS)
        .df()
        .dropna(subset="price_per_m2")
        .groupby("gdp_tier")
    )
    bands = factors.area_trend_bands_by_tier(spark, data_dir).collect()
    assert len(bands) == 100 * tiers.ngroups
    for tier, rows in tiers:
        band = [row for row in bands if row.gdp_tier == tier]
        _assert_band_matches_bootstrap(
            band, rows.living_area_m2.to_numpy(), rows.price_per_m2.to_numpy(), 0.2
        )


def test_bands_depend_on_seed_but_not_on_partitioning_or_row_order(spark, monkeypatch):
    monkeypatch.setattr(trends, "POINTS_PER_BLOCK", 50)
    rows = [("line", float(i % 37), float(i % 11 + i % 37)) for i in range(900)]
    rows += [("flat", 0.1, 1.0), ("flat", 0.1, 2.0)]

    def compute_bands(rows, n_partitions, seed):
        points = literal_table(
            spark, rows, "name string, a double, b double"
        ).repartition(n_partitions)
        return trends.trend_bands(points, ["name"], "a", "b", points=5, seed=seed)

    baseline = sorted(compute_bands(rows, 1, seed=1).collect())
    assert {row.name for row in baseline} == {"line"}
    assert_rows(compute_bands(rows[::-1], 7, seed=1), baseline)
    assert (
        min(compute_bands(rows, 1, seed=2).collect()).band_low != baseline[0].band_low
    )


@pytest.mark.parametrize("count", [1, 2, 64, 65, 10**9])
def test_resampling_weights_have_poisson_mean_and_variance(count):
    weights = resampled_sums(np.ones((1, 1)), np.array([count]), 200_000, seed=-1)
    assert (weights.mean(), weights.var()) == pytest.approx((count, count), rel=0.02)

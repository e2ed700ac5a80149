"""Tests that quantiles are exact on every code path, including those used only for large inputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlens import runtime
from rentlens.operators import histogram
from rentlens.operators.distributions import box_stats
from rentlens.operators.histogram import Histogram
from rentlens.operators.imputation import fill_with_medians
from rentlens.plans import market, market_sql
from rentlens.sources.tables import literal_table
from tests.support import assert_rows, physical_plan, run_sql

PROBABILITIES = {"least": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "most": 1.0}


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr(histogram, "MAX_VALUES", 150)
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", -1)


def _make_edge_case_groups():
    rng = np.random.default_rng(3)
    return {
        "long tail": rng.lognormal(3, 2, 5000),
        "both signs": np.append(
            rng.normal(0, 1e-3, 1001), [0.0, -0.0, 5e-324, -1e300, 1e300]
        ),
        "nearly equal": 7 + np.arange(3000) * 1e-13,
        "one hot value": np.append(np.full(2000, 80.0), rng.uniform(20, 200, 4000)),
        "gap at the median": np.append(
            rng.uniform(1, 2, 500), rng.uniform(1e6, 2e6, 500)
        ),
        "single": np.array([4.5]),
        None: np.array([1.0, 2.0, 3.0, 4.0]),
    }


@pytest.mark.parametrize("large", [False, True])
def test_quantiles_match_numpy(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    groups = _make_edge_case_groups()
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values.tolist(), None, np.nan]
    ]
    df = literal_table(spark, [*rows, ("no values", None)], "name string, x double")

    quantiles_df = Histogram.of(df, ["name"], "x").quantiles(**PROBABILITIES)
    actual = {row.name: row for row in quantiles_df.collect()}
    assert actual.pop("no values")[1:] == (0, 1, *[None] * len(PROBABILITIES))
    assert actual.keys() == groups.keys()
    for name, row in actual.items():
        assert (row.n, row.n_missing) == (len(groups[name]), 2)
        np.testing.assert_allclose(
            row[3:], np.quantile(groups[name], list(PROBABILITIES.values())), rtol=2e-15
        )


def test_high_cardinality_group_is_reduced_before_percentile_aggregation(
    spark, monkeypatch
):
    sizes = []

    def measure_spy(counts_df):
        sizes.append(runtime.measure(counts_df))
        return sizes[-1]

    monkeypatch.setattr(histogram, "measure", measure_spy)
    df = spark.range(3_000_000).select(
        F.lit("all").alias("name"), (F.col("id") / 8).alias("x")
    )
    assert (
        Histogram.of(df, ["name"], "x").quantiles(median=0.5).first().median
        == 2_999_999 / 16
    )
    assert sizes[-1].n_rows < 5_000


@pytest.mark.parametrize(
    "name", ["canton_tier_summary", "capital_box_stats", "flag_price_outliers"]
)
def test_reports_match_reference_sql_on_large_input_code_paths(
    spark, awkward_dir, as_if_large, name
):
    expected = run_sql(awkward_dir, getattr(market_sql, name.upper())).fetchall()
    assert_rows(getattr(market, name)(spark, awkward_dir), expected)


def test_box_plot_whiskers_end_at_last_value_within_iqr_fences(spark):
    df = literal_table(
        spark, [("a", x) for x in (1, 2, 3, 4, 100)], "name string, x int"
    )
    assert_rows(
        box_stats(Histogram.of(df, ["name"], "x")),
        [("a", 0, 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)],
    )


def _make_frame_with_nulls(spark):
    rows = [
        ("A", 10.0),
        ("A", None),
        ("A", None),
        ("A", None),
        ("B", 50.0),
        ("B", 70.0),
        ("C", None),
    ]
    return literal_table(
        spark, [*rows, (None, 90.0), (None, None)], "canton string, x double"
    )


def test_overall_median_includes_values_imputed_per_group(spark):
    imputed_df = (
        fill_with_medians(_make_frame_with_nulls(spark), "canton", ["x"])
        .filter("x_origin != 'given'")
        .distinct()
    )
    assert_rows(
        imputed_df,
        [("A", 10.0, "canton"), ("C", 10.0, "overall"), (None, 10.0, "overall")],
    )


def test_medians_are_not_broadcast_above_size_threshold(spark, as_if_large):
    assert "Broadcast" not in physical_plan(
        fill_with_medians(_make_frame_with_nulls(spark), "canton", ["x"])
    )

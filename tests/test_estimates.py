"""Tests that approximate and randomized queries stay within their error bounds."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from rentlens.operators.selection import (
    with_global_row_number,
    random_fraction,
    sample_per_group,
)
from rentlens.plans import evaluation, market, model_data, profiles
from rentlens.plans.evaluation_sql import PREDICTION_RESIDUALS
from rentlens.plans.model_data_sql import BUILD_MODEL_INPUT
from rentlens.plans.preparation_sql import ENRICH_LISTINGS
from tests import awkward
from tests.support import assert_rows, run_sql, write_tables


def test_approximate_quartiles_are_within_rank_error_bound(spark, data_dir):
    by_canton = (
        run_sql(data_dir, ENRICH_LISTINGS)
        .df()
        .dropna(subset="price_per_m2")
        .groupby("canton")
        .price_per_m2
    )
    estimates = market.approx_canton_price_quartiles(spark, data_dir).collect()
    assert {row.canton: row.n for row in estimates} == by_canton.size().to_dict()
    for row in estimates:
        prices = by_canton.get_group(row.canton)
        tolerance = 0.001 * row.n + 1
        for p, estimate in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
            assert (
                (prices < estimate).sum() - tolerance
                <= p * row.n
                <= (prices <= estimate).sum() + tolerance
            )


def test_approximate_distinct_counts_are_within_tolerance(spark, data_dir):
    by_canton = run_sql(data_dir, ENRICH_LISTINGS).df().groupby("canton")
    estimates = profiles.approx_distinct_listings(spark, data_dir).collect()
    assert {row.canton: row.n_rows for row in estimates} == by_canton.size().to_dict()
    for row in estimates:
        exact_counts = by_canton.get_group(row.canton)[
            ["listing_url", "city"]
        ].nunique()
        np.testing.assert_allclose(
            [row.approx_urls, row.approx_cities], exact_counts, rtol=0.03
        )


def test_sample_predictions_returns_up_to_five_source_rows_per_model(spark, data_dir):
    eligible = {
        row[0]: row
        for row in run_sql(data_dir, PREDICTION_RESIDUALS).fetchall()
        if row[-1] is not None
    }
    sample_df = evaluation.sample_predictions(spark, data_dir)
    expected = [
        eligible[score_id] for score_id in {row.score_id for row in sample_df.collect()}
    ]
    assert_rows(sample_df, expected)
    counts_by_model = Counter(row[1] for row in eligible.values())
    assert Counter(row[1] for row in expected) == {
        model: min(n, 5) for model, n in counts_by_model.items()
    }


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def draw_sample(num_partitions, seed):
        df = (
            spark.range(1000)
            .withColumn("parity", F.col("id") % 2)
            .repartition(num_partitions)
        )
        return set(sample_per_group(df, ["parity"], "id", 5, seed).collect())

    assert draw_sample(1, seed=1) == draw_sample(9, seed=1) != draw_sample(1, seed=2)


def test_sampling_is_uniform_across_seeds(spark):
    fractions = np.array(
        spark.range(4)
        .select(*(random_fraction("id", seed) for seed in range(400)))
        .collect()
    )
    assert all(
        70 <= n_selected <= 130
        for n_selected in np.bincount(fractions.argmin(axis=0), minlength=4)
    )


def test_train_test_split_groups_by_listing_and_holds_out_20_percent(spark, data_dir):
    dates_sql = f"SELECT row_id, date_scraped FROM ({BUILD_MODEL_INPUT}) JOIN listings USING (row_id)"
    dates_pdf = run_sql(data_dir, dates_sql).df()
    pdf = model_data.split_train_test(spark, data_dir).toPandas()
    assert sorted(pdf.row_id) == sorted(dates_pdf.row_id)
    assert set(pdf.split) <= {"train", "test"}

    pdf = pdf.assign(listing=pdf.listing_url.fillna(pdf.row_id.astype(str))).merge(
        dates_pdf, on="row_id"
    )
    assert (pdf.groupby("listing").split.nunique() == 1).all()
    for _, group in [
        ("all", pdf),
        *pdf.groupby("canton"),
        *pdf.groupby("date_scraped"),
    ]:
        split_labels = group.drop_duplicates("listing").split
        assert (
            abs((split_labels == "test").sum() - 0.2 * len(split_labels))
            <= 2 * len(split_labels) ** 0.5 + 1
        )


def test_train_test_split_does_not_depend_on_row_order(spark, awkward_dir, tmp_path):
    reversed_dir = write_tables(tmp_path, listings=awkward.tables()["listings"][::-1])
    expected = model_data.split_train_test(spark, awkward_dir).collect()
    assert_rows(model_data.split_train_test(spark, reversed_dir), expected)


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(400_000).select(
        "id", F.sha1(F.col("id").cast("string")).alias("ballast")
    )
    numbered_df = with_global_row_number(df, [F.desc("id")], "position")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert numbered_df.where("position + id = 399999").count() == 400_000

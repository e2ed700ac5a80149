"""Check out-of-fold target encodings of canton and city against means computed directly from the other folds."""

from collections import defaultdict

import pytest
from pyspark.ml import PipelineModel

from rentlens.plans import model_data
from rentlens.plans.model_data_sql import BUILD_MODEL_INPUT
from rentlens.sources.outputs import published
from rentlens.sources.tables import literal_table
from tests import awkward
from tests.support import run_sql, write_tables


def test_statistics_are_computed_out_of_fold(spark, data_dir):
    rows = model_data.out_of_fold_rent_statistics(spark, data_dir).collect()
    inputs = run_sql(
        data_dir, f"SELECT * EXCLUDE (living_area_m2, rooms) FROM ({BUILD_MODEL_INPUT})"
    ).fetchall()
    assert sorted(row[:5] for row in rows) == sorted(inputs)
    assert all((row.fold is None) == (row.split == "test") for row in rows)
    url_fold_pairs = {
        (row.listing_url, row.fold) for row in rows if row.listing_url is not None
    }
    assert len(url_fold_pairs) == len(dict(url_fold_pairs))

    for fold in {row.fold for row in rows}:
        out_of_fold_prices = defaultdict(list)
        for row in (row for row in rows if row.fold not in (None, fold)):
            for group in ("all", ("canton", row.canton), ("city", row.city_grouped)):
                out_of_fold_prices[group].append(row.price_chf)
        prior = sum(out_of_fold_prices["all"]) / len(out_of_fold_prices["all"])
        means = {
            group: (sum(prices) + prior) / (len(prices) + 1)
            for group, prices in out_of_fold_prices.items()
        }
        for canton, city, *actual in {
            (row.canton, row.city_grouped, *row[7:]) for row in rows if row.fold == fold
        }:
            expected = [
                prior,
                means.get(("canton", canton), prior),
                means.get(("city", city), prior),
            ]
            assert actual == pytest.approx(expected, rel=1e-12)


def test_listing_rents_do_not_leak_into_own_statistics(spark, awkward_dir, tmp_path):
    before = model_data.run_rent_statistics(
        spark, awkward_dir, f"{tmp_path}/out"
    ).collect()
    url = next(
        row.listing_url
        for row in sorted(before)
        if row.split == "train" and row.listing_url
    )
    listing_row_ids = {row.row_id for row in before if row.listing_url == url}
    listings = [
        (*row[:3], 0.1, *row[4:]) if row[0] in listing_row_ids else row
        for row in awkward.tables()["listings"]
    ]
    after = model_data.out_of_fold_rent_statistics(
        spark, write_tables(tmp_path, listings=listings)
    ).collect()
    unchanged = {
        row[0]
        for row in {(row.row_id, *row[5:]) for row in before}
        & {(row[0], *row[5:]) for row in after}
    }
    assert listing_row_ids <= unchanged and len(unchanged) < len(before)

    pipeline = PipelineModel.load(
        published(spark, f"{tmp_path}/out").path_of("encodings")
    )
    unseen = pipeline.transform(
        literal_table(spark, [("??", None)], "canton string, city_grouped string")
    ).first()
    assert {unseen.canton_encoded, unseen.city_grouped_encoded} == {
        row.prior for row in before if row.split == "test"
    }


def test_statistics_are_null_when_other_folds_are_empty(spark, tmp_path):
    folder = write_tables(tmp_path, listings=awkward.tables()["listings"][-1:])
    assert [
        row[7:]
        for row in model_data.out_of_fold_rent_statistics(spark, folder).collect()
    ] == [(None,) * 3]

"""End-to-end tests for the multi-stage pipelines."""

from datetime import datetime

from rentlens.plans import factors, factors_sql, gdp, market_sql, preparation_sql, study
from rentlens.sources.outputs import OutputFolder, published
from tests import awkward
from tests.brute_force import Crawl
from tests.support import (
    assert_rows,
    run_sql,
    stop_before_commit,
    read_rows,
    build_workbook,
    write_rows,
    write_tables,
)

REPORT_SQL = {
    "enriched": preparation_sql.ENRICH_LISTINGS,
    "missing_values": preparation_sql.MISSING_BEFORE_AFTER,
    "summary_statistics": market_sql.DESCRIBE_LISTING_MEASURES,
    "measure_boxes": market_sql.MEASURE_BOX_STATS,
    "canton_boxes": market_sql.CANTON_BOX_STATS,
    "tier_boxes": market_sql.TIER_BOX_STATS,
    "capital_boxes": market_sql.CAPITAL_BOX_STATS,
    "area_densities": market_sql.AREA_DENSITY_BY_GDP_TIER,
    "scatter_cells": market_sql.AREA_PRICE_SCATTER,
    "gdp_scatter_cells": market_sql.GDP_PRICE_SCATTER,
    "canton_medians": market_sql.CANTON_MEDIAN_PRICES,
    "canton_summary": market_sql.CANTON_TIER_SUMMARY,
    "tier_profile": market_sql.GDP_TIER_HOUSING_PROFILE,
    "correlation_matrix": factors_sql.PRICE_CORRELATION_MATRIX,
    "gdp_trend": factors_sql.GDP_PRICE_TREND,
    "area_trends": factors_sql.AREA_PRICE_TRENDS_BY_TIER,
    "canton_trends": factors_sql.CANTON_MEDIAN_TREND_LINES,
}


def test_run_study_writes_all_tables_and_returns_key_metrics(spark, data_dir, tmp_path):
    metrics_df = study.run_study(spark, data_dir, str(tmp_path))
    report = published(spark, str(tmp_path))
    for table, sql in REPORT_SQL.items():
        assert_rows(report.load(table), run_sql(data_dir, sql).fetchall())
    assert_rows(
        report.load("gdp_band"), factors.gdp_trend_band(spark, data_dir).collect()
    )
    assert report.has("area_bands") and report.has("combined_regression")

    enriched_pdf = run_sql(data_dir, preparation_sql.ENRICH_LISTINGS).df()
    medians = enriched_pdf.groupby("gdp_tier").log_price_per_m2.median().to_dict()
    trend = report.load("gdp_trend").first()
    expected = [
        ("size", "listings", float(len(enriched_pdf))),
        *(
            ("gdp_trend", metric, trend[metric])
            for metric in ("slope", "intercept", "correlation")
        ),
        *(
            ("median_log_price_per_m2", tier, medians.get(tier))
            for tier in ("low", "medium", "high")
        ),
        *(
            ("partial_r2", row[0], row[-1])
            for row in factors.partial_r2_by_factor(spark, data_dir).collect()
        ),
        *(
            ("model_r2", row[0], row[-1])
            for row in factors.compare_factor_models(spark, data_dir).collect()
        ),
    ]
    assert_rows(metrics_df, expected)


def _expected_summary(spark, data_dir, staging_dir):
    published_on = {
        row.workbook_id: row.published_on
        for row in read_rows(data_dir, "gdp_workbooks")
    }
    gdp_rows = sorted(
        gdp.clean_gdp_workbooks(spark, data_dir).collect(),
        key=lambda row: -row.sheet_row,
    )
    _, latest_id = max(
        ((published_on[row.workbook_id], row.workbook_id) for row in gdp_rows),
        default=(None, None),
    )
    gdp_figures = {
        row.canton_name: row.gdp_2022
        for row in gdp_rows
        if row.workbook_id == latest_id and row.canton_name
    }
    listings = [
        (n, *row[1:], datetime(2026, 1, 1))
        for n, row in enumerate(Crawl(data_dir).snapshots())
    ]
    cantons = [vars(row).values() for row in read_rows(data_dir, "cantons")]
    tables_dir = write_tables(
        staging_dir, listings=listings, gdp_figures=gdp_figures.items(), cantons=cantons
    )
    return run_sql(tables_dir, market_sql.CANTON_TIER_SUMMARY).fetchall()


def test_builds_canton_summary_from_pages_and_workbooks(spark, data_dir, tmp_path):
    assert_rows(
        study.pages_to_canton_summary(spark, data_dir),
        _expected_summary(spark, data_dir, tmp_path),
    )


def test_restart_skips_stages_with_unchanged_inputs(spark, tmp_path):
    tables = awkward.tables()
    output_dir = str(tmp_path / "out")
    data_dir = write_tables(tmp_path / "in", **tables)

    def count_committed_versions():
        stages = ("gdp", "collection", "summary")
        return [
            len(OutputFolder(spark, f"{output_dir}/{name}").committed())
            for name in stages
        ]

    with stop_before_commit("collection"):
        study.run_pages_to_summary(spark, data_dir, output_dir)
    assert count_committed_versions() == [1, 0, 0]
    summary_df = study.run_pages_to_summary(spark, data_dir, output_dir)
    assert count_committed_versions() == [1, 1, 1]
    assert_rows(summary_df, _expected_summary(spark, data_dir, tmp_path / "by-hand"))

    write_tables(data_dir, gdp_workbooks=tables["gdp_workbooks"][:1])
    summary_df = study.run_pages_to_summary(spark, data_dir, output_dir)
    assert count_committed_versions() == [2, 1, 2]
    assert_rows(summary_df.select("canton", "gdp_tier"), [("AA", "high")])


def test_same_size_overwrite_of_nested_file_reruns_stage(spark, tmp_path):
    tables = {
        name: rows for name, rows in awkward.tables().items() if name != "gdp_workbooks"
    }
    data_dir = write_tables(tmp_path / "in", **tables)
    nested_path = tmp_path / "in/gdp_workbooks.parquet/part=1/a.parquet"
    file_sizes = set()
    for gdp_value in (70000.0, 90000.0):
        workbook = build_workbook([("Canton", 2022), ("Aland", gdp_value)])
        write_rows(
            nested_path,
            "gdp_workbooks",
            [(1, "a.xlsx", datetime(2026, 1, 1).date(), workbook)],
            compression="none",
        )
        file_sizes.add(nested_path.stat().st_size)
        summary_df = study.run_pages_to_summary(spark, data_dir, str(tmp_path / "out"))
        assert_rows(summary_df.select("canton_gdp"), [(gdp_value,)])
    assert len(file_sizes) == 1

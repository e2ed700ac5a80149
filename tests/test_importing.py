"""Tests for importing CSV files into a data directory. The listings and GDP figures are synthetic."""

import pytest

from rentlens.plans import collection, gdp, importing, market, study
from rentlens.sources.csv_files import write_csv
from rentlens.sources.tables import read_gdp_figures, read_table
from tests.awkward import HEADER
from tests.support import assert_rows, build_workbook


def _run_import(spark, root, listing_lines):
    (root / "listings.csv").write_bytes("\r\n".join(listing_lines).encode())
    (root / "gdp.csv").write_bytes(
        "Canton,2022\nGraubünden,70000.5\nZug,2e5\nZug,1\nSwitzerland,9e4\n".encode()
    )
    return importing.run_import(
        spark, str(root / "listings.csv"), str(root / "gdp.csv"), str(root / "out")
    ).path


def test_csv_import_defaults_to_swiss_cantons(spark, tmp_path):
    lines = [
        HEADER,
        "GR,2026-03-01,1500.0,50.0,2.5,7000 Chur,/a,site",
        "ZG,2026-03-01,3000.0,,3.5,Zug,/b,site",
    ]
    data_dir = _run_import(spark, tmp_path, lines)
    expected = [
        ("GR", "low", 70000.5, 1, 50.0, 2.5, 30.0),
        ("ZG", "high", 2e5, 1, 50.0, 3.5, 60.0),
    ]
    assert_rows(market.canton_tier_summary(spark, data_dir), expected)
    assert_rows(
        read_table(spark, data_dir, "listings").select("source").distinct(), [("site",)]
    )


def test_raises_on_missing_column_or_malformed_date(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks the columns: rooms"):
        _run_import(spark, tmp_path, [HEADER.replace("rooms", "zimmer")])
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        _run_import(
            spark, tmp_path, [HEADER, "GR,01.03.2026,1500.0,50.0,2.5,Chur,/a,site"]
        )


def test_imports_collection_and_gdp_job_outputs(spark, awkward_dir, tmp_path):
    listings_path = collection.run_collection(
        spark, awkward_dir, str(tmp_path / "collected")
    ).path_of("listings")
    gdp_path = gdp.run_gdp_cleaning(spark, awkward_dir, str(tmp_path / "gdp")).path_of(
        "gdp"
    )
    write_csv(read_table(spark, awkward_dir, "cantons"), str(tmp_path / "cantons"))
    output = importing.run_import(
        spark,
        listings_path,
        gdp_path,
        str(tmp_path / "data"),
        str(tmp_path / "cantons"),
    )
    expected = study.pages_to_canton_summary(spark, awkward_dir).collect()
    assert expected
    assert_rows(market.canton_tier_summary(spark, output.path), expected)


def test_import_preserves_gdp_year(spark, tmp_path):
    (tmp_path / "edition.xlsx").write_bytes(
        build_workbook([("Canton", 2019), ("Zug", 5.0)])
    )
    (tmp_path / "listings.csv").write_text(HEADER)
    cleaned_path = gdp.run_gdp_cleaning(
        spark, str(tmp_path), str(tmp_path / "cleaned"), year=2019
    ).path_of("gdp")
    for gdp_path in (
        cleaned_path,
        *gdp.list_year_files(
            gdp.run_gdp_publishing(spark, str(tmp_path), str(tmp_path / "years"))
        ),
    ):
        output = importing.run_import(
            spark, str(tmp_path / "listings.csv"), gdp_path, str(tmp_path / "data")
        )
        assert_rows(read_gdp_figures(spark, output.path, 2019), [("Zug", 5.0)])

"""Tests for cleaning GDP workbooks."""

import io
import zipfile
from datetime import date
from pathlib import Path

import pytest

from rentlens.plans import gdp, preparation
from rentlens.sources import sheets
from tests import awkward
from tests.support import assert_rows, read_rows, build_workbook, write_tables

CLEANED_EDITION = [
    (2, "Aland", 80000.0),
    (3, "Beland", 1.01),
    (4, "Aland", 5.0),
    (6, "Celand", None),
    (7, "Celand", 7.0),
    (8, None, 3.0),
    (10, "", None),
    (11, "17", 2.5),
    (12, "Deland", 120000.0),
    (13, 'a,"b"\nc', 0.0),
]
EXPECTED_ERRORS = {
    4: "no column 2022",
    5: "no column Canton",
    6: "no column Canton",
    8: "unreadable",
    9: "unreadable",
}


def test_cleans_rows_and_reports_invalid_workbooks(spark, awkward_dir, tmp_path):
    output = gdp.run_gdp_cleaning(spark, awkward_dir, str(tmp_path))
    expected = [
        (1, 2, "Aland", 200000.0),
        *((workbook_id, *row) for workbook_id in (2, 3) for row in CLEANED_EDITION),
    ]
    assert_rows(gdp.read_cleaned_gdp(output).drop("published_on"), expected)
    assert_rows(output.load("problems").drop("file_name"), EXPECTED_ERRORS.items())
    assert output.read_json("audit.json") == {
        "unusable_workbooks": len(EXPECTED_ERRORS)
    }


def test_cleans_xlsx_directory_with_custom_year(spark, tmp_path):
    (tmp_path / "good.xlsx").write_bytes(
        build_workbook([("Canton", 2021.0, 2022), ("Aland :", 0.125, 2.0)])
    )
    (tmp_path / "bad.xlsx").write_bytes(b"not a workbook")
    (tmp_path / "notes.txt").write_text("ignored")
    output = gdp.run_gdp_cleaning(
        spark, str(tmp_path), str(tmp_path / "out"), year=2021
    )
    assert_rows(
        gdp.read_cleaned_gdp(output, 2021).select("canton_name", "gdp_2021"),
        [("Aland", 0.12)],
    )
    assert_rows(
        output.load("problems").drop("workbook_id"), [("bad.xlsx", "unreadable")]
    )


def test_sample_workbooks_meet_canton_coverage_thresholds(spark, sample_dir):
    canton_names = [canton.canton_name for canton in read_rows(sample_dir, "cantons")]
    gdp_pdf = gdp.clean_gdp_workbooks(spark, sample_dir).toPandas()
    match_counts = (
        gdp_pdf[gdp_pdf.canton_name.isin(canton_names)]
        .groupby("workbook_id")
        .gdp_2022.count()
    )
    assert not gdp_pdf.duplicated(["workbook_id", "sheet_row"]).any()
    assert len(match_counts) >= 0.8 * len(read_rows(sample_dir, "gdp_workbooks"))
    assert match_counts.min() >= 0.75 * len(canton_names)


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert gdp.clean_gdp_workbooks(spark, empty_dir).isEmpty()


def test_audit_has_one_row_per_workbook(spark, awkward_dir):
    valid = [
        (1, None, 1, 0, 1),
        (2, None, 10, 4, 4),
        (3, None, 10, 4, 4),
        (7, None, 0, 0, 0),
    ]
    invalid = [(*error, 0, 0, 0) for error in EXPECTED_ERRORS.items()]
    assert_rows(
        gdp.audit_gdp_workbooks(spark, awkward_dir).drop("file_name", "published_on"),
        valid + invalid,
    )


def test_directory_without_workbooks_raises_instead_of_overwriting_output(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError, match="no xlsx files"):
        gdp.run_gdp_cleaning(spark, str(tmp_path), str(tmp_path / "out"))


def _with_flipped_bits(content):
    """Yield one corrupted copy per bit of the ZIP central directory, with that bit flipped."""
    for pos in range(content.index(b"PK\x01\x02"), len(content)):
        yield from (
            content[:pos] + bytes([content[pos] ^ 1 << bit]) + content[pos + 1 :]
            for bit in range(8)
        )


def _with_row_number(content, row_number):
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as source, zipfile.ZipFile(
        buffer, "w"
    ) as target:
        for name in source.namelist():
            target.writestr(
                name,
                source.read(name).replace(
                    b'<row r="2"', f'<row r="{row_number}"'.encode()
                ),
            )
    return buffer.getvalue()


def test_corrupt_workbooks_do_not_fail_job(spark, tmp_path):
    valid = build_workbook([("Canton", 2022), ("Aland", 2.0)])
    corrupted = [*_with_flipped_bits(valid), _with_row_number(valid, 2**31)]
    unreadable = [
        data
        for data in corrupted
        if sheets.read_columns(data, "Canton", "2022")[0][0] == "unreadable"
    ]
    assert corrupted[-1] in unreadable and len(unreadable) > 100

    workbooks = [
        (n, "a.xlsx", date(2026, 1, 1), data)
        for n, data in enumerate([valid, *unreadable])
    ]
    output = gdp.run_gdp_cleaning(
        spark, write_tables(tmp_path, gdp_workbooks=workbooks), str(tmp_path / "out")
    )
    assert_rows(
        gdp.read_cleaned_gdp(output).drop("published_on"), [(0, 2, "Aland", 2.0)]
    )
    assert_rows(
        output.load("problems").groupBy("problem").count(),
        [("unreadable", len(unreadable))],
    )


@pytest.fixture
def editions_dir(tmp_path):
    sheets_by_day = [
        (1, [("Canton", 2021, 2022), ("Aland", 1.0, 2.0), ("Beland", 3.0, 4.0)]),
        (2, [("Canton", 2022), ("Aland", 5.0)]),
        (
            2,
            [
                ("2022", "Canton", 2022, 20222),
                (6.125, "Aland :", 0.5),
                None,
                ("-", " "),
                (7.0, "Aland"),
                (8.0, "All"),
            ],
        ),
        (3, [("Canton", 2021, 2023)]),
    ]
    editions = [
        (n, "a.xlsx", date(2026, 1, day), build_workbook(rows))
        for n, (day, rows) in enumerate(sheets_by_day)
    ]
    editions.append((9, "b.xlsx", date(2026, 2, 1), b"not a workbook"))
    tables = awkward.tables()
    return write_tables(
        tmp_path / "in",
        gdp_workbooks=editions,
        cantons=tables["cantons"],
        listings=tables["listings"],
    )


def test_publishes_latest_edition_per_year(spark, editions_dir, empty_dir):
    rows_2021 = [(2021, 1, 0, "Aland", "AA", 1.0), (2021, 2, 0, "Beland", "BB", 3.0)]
    rows_2022 = [
        ("Aland", "AA", 6.12),
        (None, None, None),
        ("Aland", "AA", 7.0),
        ("All", None, 8.0),
    ]
    expected = rows_2021 + [
        (2022, position, 2, *row) for position, row in enumerate(rows_2022, 1)
    ]
    assert_rows(gdp.publish_gdp_files(spark, editions_dir), expected)
    assert gdp.publish_gdp_files(spark, empty_dir).isEmpty()


def test_preparation_accepts_any_imported_year(spark, editions_dir, tmp_path):
    (year_path,) = gdp.list_year_files(
        gdp.run_gdp_publishing(
            spark, editions_dir, str(tmp_path / "gdp"), only_year=2021
        )
    )
    assert [path.read_text() for path in Path(year_path).glob("*.csv")] == [
        "Canton,2021\nAland,1.0\nBeland,3.0\n"
    ]
    gdp.run_gdp_publishing(spark, editions_dir, str(tmp_path / "gdp"))
    gdp.run_gdp_import(spark, str(tmp_path / "gdp"), editions_dir)

    def get_canton_gdp(**kwargs):
        enriched_df = preparation.run_preparation(
            spark, editions_dir, str(tmp_path / "out"), **kwargs
        )
        return enriched_df.where("canton = 'AA'").first().canton_gdp

    assert (get_canton_gdp(), get_canton_gdp(year=2021)) == (6.12, 1.0)
    with pytest.raises(ValueError, match="lacks the columns: gdp_2023"):
        get_canton_gdp(year=2023)

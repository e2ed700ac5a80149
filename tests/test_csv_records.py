"""Tests for CSV records that span lines and input splits against a sequential parser. All files are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from rentlens.operators.prefix_scan import PrefixScan
from rentlens.plans.archiving import ListingArchive, run_delivery
from rentlens.runtime import stage
from rentlens.sources import csv_records
from rentlens.sources.csv_records import read_csv_columns, read_records
from tests.awkward import HEADER
from tests.support import assert_rows, with_read_counter, spark_settings

SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "4099",
    "spark.sql.files.openCostInBytes": "0",
}
FIELD_PATTERN = r'(?:"(?:[^"]|"")*+"|[^",\n]*)'


def parse_records_sequentially(body, n_fields):
    """Yield ``(line_no, text)`` for each record, consuming a single line wherever no well-formed record starts."""
    line_no = 2
    for text in re.findall(
        rf"({','.join([FIELD_PATTERN] * n_fields)}|.*)\n", f"{body}\n"
    ):
        if text:
            yield line_no, text
        line_no += 1 + text.count("\n")


def test_prefix_scan_carries_sums_and_maxima_across_blocks(spark):
    df = spark.range(60).selectExpr("id % 2 AS file", "id DIV 14 AS split", "id")
    scan = PrefixScan("file", "split", "id")
    id_col = F.col("id")
    result = scan.maxima(
        scan.sums(df, total=id_col), highest=F.when(id_col % 25 == 3, id_col)
    )
    prefix_ids = {n: range(n % 2, n + 1, 2) for n in range(60)}
    expected = [
        (n, sum(ids), max((i for i in ids if i % 25 == 3), default=None))
        for n, ids in prefix_ids.items()
    ]
    assert_rows(result.select("id", "total", "highest"), expected)


def test_record_boundaries_match_sequential_parser_on_random_quoting(spark, tmp_path):
    rng, expected = random.Random(0), []
    fragments = [
        '"',
        '"',
        ",",
        ",",
        "\n",
        "\n",
        '""',
        "a",
        ',"',
        '",',
        ',",\n',
        'x,"long\n\ntext",y\n',
        "x,y,z\n",
    ]
    for name, header in [
        ("three.csv", "a,b,c"),
        ("one.csv", "a"),
        ("two.csv", '"a",b'),
    ]:
        body = "".join(rng.choices(fragments, k=3000)) + '\n,",' * 1501
        (tmp_path / name).write_text(f"{header}\n{body}")
        records = parse_records_sequentially(body, header.count(",") + 1)
        expected += [(f"file:{tmp_path}/{name}", *record) for record in records]
    with spark_settings(spark, SMALL_SPLITS):
        assert_rows(
            read_records(spark, str(tmp_path), "a string").select(
                "file_name", "line_no", "line"
            ),
            expected,
        )


@pytest.mark.parametrize(("text", "n_passes"), [("one line", 3), ("two\nlines", 4)])
def test_headers_and_quotes_are_detected_in_one_pass(
    spark, tmp_path, monkeypatch, text, n_passes
):
    read_counter = spark.sparkContext.accumulator(0)
    content = "a,b\n" + 'x,"y"\n' * 50 + f'x,"{text}"\n'

    def stage_and_count_lines(df):
        return (
            with_read_counter(stage(df), read_counter)
            if "serial" in df.columns
            else stage(df)
        )

    monkeypatch.setattr(csv_records, "stage", stage_and_count_lines)
    (tmp_path / "s.csv").write_text(content)
    assert len(read_records(spark, str(tmp_path), "a string").collect()) == 51
    assert read_counter.value == n_passes * content.count("\n")


def test_handles_empty_files_malformed_headers_and_duplicate_lines(spark, tmp_path):
    files = {
        "empty": "",
        "header": "a,b\n",
        "no_header": "\nx,y\n",
        "odd_header": '"a,b\nx,"y"\n',
        "repeats": 'a,b\r\n,"y"\r\n\r\n,"y"\r\n',
        "long": 'a,b\nx,"y\n\n""z"""\nx,"cut\n',
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    records_df = read_records(spark, str(tmp_path), "a string")
    expected = [
        ("long", 2, 2, 'x,"y\n\n""z"""', ["a", "b"]),
        ("long", 2, 5, 'x,"cut', ["a", "b"]),
        ("no_header", 3, 2, "x,y", [""]),
        ("odd_header", 4, 2, 'x,"y"', None),
        ("repeats", 5, 2, ',"y"', ["a", "b"]),
        ("repeats", 5, 4, ',"y"', ["a", "b"]),
    ]
    name = F.substring_index("file_name", "/", -1)
    assert_rows(
        records_df.select(name, "file_no", "line_no", "line", "names"), expected
    )


def test_archives_5000_line_record_and_keeps_valid_records_after_unclosed_quotes(
    spark, tmp_path
):
    locations = [
        "\n".join(['a,"b"'] * 5000),
        ",1,2,3,4,5,6\nwould complete the line above",
        "Plain",
        "\n",
        "Last",
    ]
    malformed_lines = [
        'AA,2026-02-03,1,,,"cut',
        'XX,"cut',
        'AA,2026-02-03,1,,,"cut',
        '"',
        'AA,2026-02-03,1,,,,,"cut',
    ]
    valid_records = [
        'AA,2026-02-03,1,,,"{}",,site'.format(location.replace('"', '""'))
        for location in locations
    ]
    (tmp_path / "s.csv").write_text(
        "\n".join(
            [
                HEADER,
                *(
                    line
                    for pair in zip(malformed_lines, valid_records)
                    for line in pair
                ),
            ]
        )
    )
    with spark_settings(spark, SMALL_SPLITS):
        run_delivery(spark, str(tmp_path), f"{tmp_path}/archive")
    run_delivery(spark, str(tmp_path), f"{tmp_path}/archive")
    archive = ListingArchive(spark, f"{tmp_path}/archive")
    assert_rows(
        archive.listings.read().select("line_no", "location_text"),
        zip([3, 5004, 5007, 5009, 5012], locations),
    )
    assert_rows(
        archive.quarantine.read().select("line", "reject_reason"),
        [(line, "shape") for line in malformed_lines],
    )


@pytest.mark.parametrize("line_end", ["\r\n", "\r"])
def test_external_file_is_read_in_parallel_and_preserves_row_order(
    spark, tmp_path, line_end
):
    rows = [(n, f'town "{n}"' + f"{line_end}more" * (n % 50 == 0)) for n in range(600)]
    lines = ['x,"{}",{}'.format(text.replace('"', '""'), n) for n, text in rows]
    (tmp_path / "big file.csv").write_bytes(
        line_end.join(["other,text,n", *lines]).encode("utf-8-sig")
    )
    with spark_settings(spark, SMALL_SPLITS):
        result = read_csv_columns(
            spark, str(tmp_path / "big file.csv"), "n int, text string"
        )
        result = sorted(result.withColumn("task", F.spark_partition_id()).collect())
    assert [(row.n, row.text) for row in result] == rows
    assert len({row.task for row in result}) > 3

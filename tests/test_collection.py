"""Tests for building listings from pages and cards against a sequential reference crawl."""

import random
import string

import pytest

from rentlens.plans import cards, collection
from rentlens.sources.outputs import published
from tests import awkward, brute_force
from tests.brute_force import Crawl
from tests.support import assert_rows, read_rows, write_tables


def _write_cards(tmp_path, searches, text="CHF 900.-"):
    """Write a data directory from ``searches``, which maps ``(run_id, canton)`` to pages of one-letter links."""
    rows = [
        (run_id, canton, page, position, text, link)
        for (run_id, canton), pages in searches.items()
        for page, links in enumerate(pages, 1)
        for position, link in enumerate(links, 1)
    ]
    listing_cards = [(card_id, *row) for card_id, row in enumerate(rows)]
    return write_tables(
        tmp_path,
        cantons=awkward.CANTONS,
        crawl_runs=awkward.CRAWL_RUNS,
        listing_cards=listing_cards,
    )


def test_extracted_cards(spark, data_dir):
    expected = Crawl(data_dir).records_on_pages(brute_force.cards_in)
    assert_rows(collection.extract_listing_cards(spark, data_dir), expected)


def test_extracted_price_markers(spark, data_dir):
    expected = Crawl(data_dir).records_on_pages(brute_force.markers_in)
    assert_rows(collection.extract_price_markers(spark, data_dir), expected)


def test_listing_snapshot(spark, data_dir):
    assert_rows(
        collection.build_listing_snapshot(spark, data_dir), Crawl(data_dir).snapshots()
    )


def test_run_audit(spark, data_dir):
    crawl, expected = Crawl(data_dir), []
    listings = crawl.snapshots()
    for run_id in crawl.runs.keys() & {
        page.run_id for page in read_rows(data_dir, "search_pages")
    }:
        run, rows = crawl.runs[run_id], [row for row in listings if row[0] == run_id]
        null_counts = [
            sum(row[field_index] is None for row in rows) for field_index in (4, 5, 6)
        ]
        expected.append(
            (
                run_id,
                run.run_date,
                run.source,
                len(rows),
                len({row[1] for row in rows}),
                *null_counts,
            )
        )
    assert_rows(collection.audit_crawl_runs(spark, data_dir), expected)


def test_first_page_snapshot(spark, data_dir):
    crawl, expected = Crawl(data_dir), {}
    for record in crawl.records_on_pages(brute_force.markers_in):
        run_id, canton, page, position, text, link = record
        if (
            page == 1
            and canton in crawl.cantons
            and brute_force.price(text) is not None
        ):
            listing = crawl.listing(record, brute_force.basic_fields)
            expected.setdefault((run_id, canton, link), (run_id, position, *listing))
    assert_rows(
        collection.build_first_page_snapshot(spark, data_dir), expected.values()
    )


def test_stop_pages_page_yield_and_rebuilt_listings_match_brute_force(spark, data_dir):
    crawl = Crawl(data_dir)
    card_ids = crawl.stored_cards()
    crawl_result = crawl.walk(card_ids)
    priced_records = [
        record
        for record in crawl_result.first
        if brute_force.price(record[4]) is not None
    ]

    assert_rows(cards.crawl_stop_pages(spark, data_dir), crawl_result.stops)
    assert_rows(cards.page_yield(spark, data_dir), crawl_result.yields)
    rebuilt_df = cards.rebuild_listings_from_cards(spark, data_dir)
    assert_rows(
        rebuilt_df,
        [
            (record[0], card_ids[record], *crawl.listing(record))
            for record in priced_records
        ],
    )


def test_links_after_stop_page_are_ignored_across_chained_searches(spark, tmp_path):
    searches = {
        "BB": ["ab", "ba", "c"],
        "AA": ["c", "d"],
        "CC": ["d", "e"],
        "DD": ["e", "f"],
        "EE": ["f", "g"],
    }
    data_dir = _write_cards(
        tmp_path, {(1, canton): pages for canton, pages in searches.items()}
    )
    pages_kept = {
        row.canton: row.pages_kept
        for row in cards.crawl_stop_pages(spark, data_dir).collect()
    }
    assert pages_kept == {"BB": 1, "AA": 2, "CC": 0, "DD": 2, "EE": 0, "FF": 0, "GG": 0}


def test_stop_pages_are_exact_when_conditions_exceed_per_page_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rentlens.operators.crawl.CONDITIONS_PER_PAGE", 1)
    rng = random.Random(2)
    searches = {
        (run[0], canton[0]): [
            rng.sample(string.ascii_letters, rng.choice([0, 4, 4, 4]))
            for _ in range(20)
        ]
        for run in awkward.CRAWL_RUNS
        for canton in awkward.CANTONS
    }
    crawl = Crawl(_write_cards(tmp_path, searches))
    assert_rows(
        cards.crawl_stop_pages(spark, crawl.data_dir),
        crawl.walk(crawl.stored_cards()).stops,
    )


def test_rebuilding_a_run_overwrites_only_its_rows(spark, tmp_path):
    def rebuild_listings(data_dir, **options):
        return cards.run_rebuild(
            spark, data_dir, str(tmp_path / "table"), **options
        ).select("run_id", "listing_url")

    rebuild_listings(
        _write_cards(
            tmp_path / "all", {(1, "AA"): ["ab"], (2, "AA"): ["c"], (3, "AA"): ["d"]}
        )
    )
    changed_dir = _write_cards(
        tmp_path / "changed", {(1, "AA"): ["x"], (2, "AA"): ["y"]}
    )
    assert_rows(
        rebuild_listings(changed_dir, run_ids=[1]), [(1, "x"), (2, "c"), (3, "d")]
    )
    unpriced_dir = _write_cards(
        tmp_path / "unpriced", {(2, "AA"): ["c"]}, text="Price on request"
    )
    assert_rows(rebuild_listings(unpriced_dir), [(1, "x"), (3, "d")])
    assert_rows(rebuild_listings(unpriced_dir, run_ids=[3]), [(1, "x")])


def test_collection_rerun_overwrites_output_and_writes_audit(
    spark, awkward_dir, tmp_path
):
    collection.run_collection(spark, awkward_dir, str(tmp_path))
    collection.run_collection(spark, awkward_dir, str(tmp_path), max_pages=2)
    output = published(spark, str(tmp_path))
    crawl = Crawl(awkward_dir)
    expected = crawl.snapshots(max_pages=2)
    empty_runs = set(crawl.runs) - {row[0] for row in expected}

    assert_rows(collection.read_collected_listings(output), expected)
    assert_rows(
        output.load("empty_runs").select("run_id"), [(run_id,) for run_id in empty_runs]
    )
    audit = output.read_json("audit.json")
    assert audit["rows"] == len(expected)
    assert audit["missing"]["rooms"] == sum(row[5] is None for row in expected)
    assert audit["distinct_canton"] == len({row[1] for row in expected})
    assert audit["empty_runs"] == len(empty_runs) > 0


def test_missing_column_raises_error_with_column_name(spark, awkward_dir, tmp_path):
    pages_df = spark.read.parquet(f"{awkward_dir}/search_pages.parquet")
    pages_df.drop("html").write.parquet(str(tmp_path / "search_pages.parquet"))
    with pytest.raises(ValueError, match="search_pages .* lacks the columns: html"):
        collection.run_collection(spark, str(tmp_path), str(tmp_path / "out"))

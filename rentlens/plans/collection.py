"""Build listing snapshots from stored search pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions.card_fields import extract_basic_fields, extract_current_fields
from rentlens.operators import crawl
from rentlens.operators.joins import join_groups
from rentlens.operators.profiling import missing_counts, compute_value_counts
from rentlens.operators.selection import first_per_key
from rentlens.operators.snapshots import audit_snapshots
from rentlens.runtime import (
    checkpoint_frame,
    broadcast_if_small,
    run_concurrently,
    create_scratch_folder,
    stage,
)
from rentlens.sources.csv_files import read_csv
from rentlens.sources.outputs import Version, publish
from rentlens.sources.pages import extract_page_cards, extract_page_price_markers
from rentlens.sources.tables import (
    SNAPSHOT_COLUMNS,
    SNAPSHOT_SCHEMA,
    validate_table_schemas,
    read_table,
)

INPUTS = ("search_pages", "crawl_runs", "cantons")
RUN_SNAPSHOT_SCHEMA = f"run_id bigint, {SNAPSHOT_SCHEMA}"
FIRST_PAGE_SCHEMA = f"run_id bigint, marker_pos int, {SNAPSHOT_SCHEMA}"


def parse_cards(
    cards: DataFrame,
    runs: DataFrame,
    cantons: DataFrame,
    max_pages: int = crawl.MAX_PAGES,
) -> DataFrame:
    """Return the in-scope cards that have a link, replacing their text with the parsed listing fields.

    The fields are much smaller than the text, so they are extracted before any shuffle.
    """
    in_scope = crawl.filter_crawl_scope(
        cards.filter(F.col("href") != ""), cantons, max_pages
    )
    return crawl.with_absolute_links(
        in_scope.withColumns(extract_current_fields("card_text")).drop("card_text"),
        runs,
    )


def build_snapshots(
    parsed_cards: DataFrame, runs: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build each run's listings from the first card per link on the kept pages, dropping cards without a price.

    The price filter runs after deduplication, so a link whose first card has no price is excluded from the run.
    """
    first_cards = crawl.deduplicate_cards_by_link(
        crawl.filter_to_kept_pages(parsed_cards, crawl.count_kept_pages(parsed_cards))
    )
    return _as_listings(first_cards.dropna(subset="price_chf"), runs, *extra_cols)


def listings_from_pages(
    pages: DataFrame,
    runs: DataFrame,
    cantons: DataFrame,
    max_pages: int = crawl.MAX_PAGES,
) -> DataFrame:
    """Extract cards from stored pages and apply :func:`build_snapshots`. Each page is parsed once."""
    cards = extract_page_cards(pages.filter(F.col("page").between(1, max_pages)))
    return build_snapshots(stage(parse_cards(cards, runs, cantons, max_pages)), runs)


def _as_listings(records: DataFrame, runs: DataFrame, *extra_cols: str) -> DataFrame:
    enriched = join_groups(
        records, runs.select("run_id", "run_date", "source"), ["run_id"], "inner"
    )
    renamed = enriched.withColumnsRenamed(
        {"link": "listing_url", "run_date": "date_scraped"}
    )
    return renamed.select("run_id", *extra_cols, *SNAPSHOT_COLUMNS)


def run_collection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    max_pages: int = crawl.MAX_PAGES,
    *,
    label: str | None = None,
) -> Version:
    """Build a snapshot of deduplicated, priced listings from each crawl run's stored pages.

    Publishes ``listings`` as CSV, an ``audit.json`` computed from the written CSV, and ``empty_runs``, the runs that
    produced no listings. An empty run often means that a site changed its markup.
    """
    validate_table_schemas(spark, data_dir, *INPUTS)
    pages, runs, cantons = (read_table(spark, data_dir, name) for name in INPUTS)
    with publish(spark, output_dir, label) as output:
        listings = output.save_csv(
            "listings", listings_from_pages(pages, runs, cantons, max_pages)
        )
        value_counts = checkpoint_frame(
            compute_value_counts(listings, ["run_id", "canton"])
        )
        checks = {
            "written": lambda: missing_counts(
                listings, distinct=["canton"], tallies=value_counts
            ),
            "empty_runs": lambda: output.save(
                "empty_runs", _find_unmatched_runs(value_counts, runs)
            ).count(),
        }
        results = run_concurrently(spark, checks)
        output.report(
            "audit", {**results["written"], "empty_runs": results["empty_runs"]}
        )
    return output


def _find_unmatched_runs(tallies: DataFrame, runs: DataFrame) -> DataFrame:
    return runs.join(tallies.select("run_id"), "run_id", "left_anti").select(
        "run_id", "run_date", "source"
    )


def read_collected_listings(output: Version) -> DataFrame:
    """Read the listings published by :func:`run_collection`."""
    return read_csv(output.spark, output.require("listings"), RUN_SNAPSHOT_SCHEMA)


def run_first_page_collection(
    spark: SparkSession, data_dir: str, output_dir: str
) -> Version:
    """Build a quick snapshot from the price markers on each canton's first result page, using basic extraction rules.

    This does not depend on card markup, so it is useful for exploring a new site. Markers without a price are dropped
    before links are deduplicated within each canton. Publishes ``listings`` as CSV and the row count in ``audit.json``.
    """
    validate_table_schemas(spark, data_dir, *INPUTS)
    pages, runs, cantons = (read_table(spark, data_dir, name) for name in INPUTS)
    markers = extract_page_price_markers(pages.filter(F.col("page") == 1)).withColumns(
        extract_basic_fields("marker_text")
    )
    priced = (
        markers.drop("page", "marker_text")
        .dropna(subset="price_chf")
        .join(cantons, "canton", "left_semi")
    )
    deduplicated = first_per_key(
        crawl.with_absolute_links(priced, runs),
        [*crawl.SEARCH_KEY, "link"],
        ["marker_pos"],
    )

    with publish(spark, output_dir) as output:
        listings = output.save_csv(
            "listings", _as_listings(deduplicated, runs, "marker_pos")
        )
        output.report("audit", {"rows": listings.count()})
    return output


def build_listing_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl run's deduplicated, priced listings, as written by :func:`run_collection`."""
    return read_collected_listings(
        run_collection(spark, data_dir, create_scratch_folder(spark, "collection"))
    )


def build_first_page_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl run's first-page listings, as written by :func:`run_first_page_collection`."""
    output = run_first_page_collection(
        spark, data_dir, create_scratch_folder(spark, "first-page")
    )
    return read_csv(spark, output.path_of("listings"), FIRST_PAGE_SCHEMA)


def audit_crawl_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings, distinct cantons and missing field values for each run with stored pages.

    Runs without listings report zeros. An empty run or a spike in missing values is an early sign of a site change.
    """
    pages, runs, cantons = (read_table(spark, data_dir, name) for name in INPUTS)
    started_runs = runs.select("run_id", "run_date", "source").join(
        pages.select("run_id").distinct(), "run_id", "left_semi"
    )
    audits = audit_snapshots(
        listings_from_pages(pages, runs, cantons), ["run_id"]
    ).drop("n_urls", "missing_url")
    return started_runs.join(audits, "run_id", "left").fillna(0)


def _read_distinct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate stored pages. Duplicates are found from keys alone to avoid shuffling markup or cards."""
    position_cols = {
        "file": F.col("_metadata.file_path"),
        "row": F.col("_metadata.row_index"),
    }
    pages = read_table(spark, data_dir, "search_pages").withColumns(position_cols)
    first_rows = first_per_key(
        pages.select(*crawl.PAGE_KEY, *position_cols),
        crawl.PAGE_KEY,
        list(position_cols),
        copies=F.count("*"),
    )
    duplicates = broadcast_if_small(
        first_rows.filter(F.col("copies") > 1).toDF(
            *crawl.PAGE_KEY, "first_file", "first_row", "copies"
        )
    )
    return join_groups(pages, duplicates, crawl.PAGE_KEY).filter(
        "copies IS NULL OR (file = first_file AND row = first_row)"
    )


def extract_listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing card from the stored pages, with its visible text and absolute link. Ads are excluded."""
    cards = extract_page_cards(_read_distinct_pages(spark, data_dir))
    return crawl.with_absolute_links(cards, read_table(spark, data_dir, "crawl_runs"))


def extract_price_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each price element from the stored pages, with its enclosing block's text and enclosing anchor's link."""
    markers = extract_page_price_markers(_read_distinct_pages(spark, data_dir))
    return crawl.with_absolute_links(markers, read_table(spark, data_dir, "crawl_runs"))


def crawl_manifest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch status of every search page a run could have requested. Gaps are candidates for a retry."""
    pages, runs, cantons = (read_table(spark, data_dir, name) for name in INPUTS)
    return crawl.build_page_manifest(runs, cantons, pages)

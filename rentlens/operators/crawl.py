"""Crawl pagination and deduplication rules, applied to cards stored in any order.

A run crawls cantons in ``(region_order, canton)`` order, each starting at page 1. Pagination stops at the first page
with no new link, because sites respond to an out-of-range page number with an empty page or repeated results.
That page and all later pages of the canton are dropped, and their links do not count as seen.

Cards have the columns ``run_id``, ``canton``, ``page``, ``card_pos`` and ``link``, which is null on unlinked cards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.text import to_absolute_url
from rentlens.operators.joins import join_groups
from rentlens.operators.selection import first_per_key, head_per_group
from rentlens.runtime import checkpoint_frame, broadcast_if_small, stage

MAX_PAGES = 20

# A page has at most one condition per card, so real pages stay far below this limit and resolve in a single pass.
CONDITIONS_PER_PAGE = 100

SEARCH_KEY = ["run_id", "canton"]
PAGE_KEY = ["run_id", "canton", "page"]

_PAGE_ORDER = ["region_order", "canton", "page"]


def with_absolute_links(
    records: DataFrame, runs: DataFrame, *run_cols: str
) -> DataFrame:
    """Inner-join records to their runs, adding ``run_cols`` and replacing ``href`` with the absolute URL ``link``."""
    joined = join_groups(
        records, runs.select("run_id", "origin", *run_cols), ["run_id"], "inner"
    )
    return joined.withColumn("link", to_absolute_url("href", "origin")).drop(
        "href", "origin"
    )


def filter_crawl_scope(
    cards: DataFrame, cantons: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Filter to cards of known cantons within the page limit, and add the canton's ``region_order``."""
    within_limit = cards.filter(F.col("page").between(1, max_pages))
    return join_groups(
        within_limit, cantons.select("canton", "region_order"), ["canton"], "inner"
    )


def cross_join_cantons(runs: DataFrame, cantons: DataFrame) -> DataFrame:
    """Cross join ``runs`` with ``cantons``. The canton list is short and fixed, which bounds the fan-out."""
    all_cantons = cantons.agg(F.collect_list(F.struct(*cantons.columns))).scalar()
    return runs.withColumn("all_cantons", all_cantons).select(
        *runs.columns, F.inline("all_cantons")
    )


def build_page_manifest(
    runs: DataFrame, cantons: DataFrame, pages: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """List every page that a run with stored pages could have fetched, with its ``url``, ``status`` and ``is_gap``.

    The status is 'stored', 'failed' or 'missing'. A gap is a page that is not stored although a later one is.
    """
    page = F.col("page")
    page_in_range = F.when(page.between(1, max_pages), page)
    fetched = pages.groupBy(*SEARCH_KEY).agg(
        F.collect_set(page_in_range).alias("tried"),
        F.collect_set(F.when(F.isnotnull("html"), page_in_range)).alias("stored"),
    )
    started_runs = runs.select("run_id", "url_template").join(
        pages.select("run_id").distinct(), "run_id", "left_semi"
    )
    searches = cross_join_cantons(started_runs, cantons.select("canton", "slug")).join(
        fetched, SEARCH_KEY, "left"
    )

    search_url = F.replace("url_template", F.lit("{slug}"), "slug")
    status = F.when(F.array_contains("stored", page), "stored").when(
        F.array_contains("tried", page), "failed"
    )
    is_gap = ~F.array_contains("stored", page) & (page < F.array_max("stored"))
    return searches.withColumn(
        "page", F.explode(F.sequence(F.lit(1), F.lit(max_pages)))
    ).select(
        *PAGE_KEY,
        F.replace(search_url, F.lit("{page}"), page.cast("string")).alias("url"),
        status.otherwise("missing").alias("status"),
        F.coalesce(is_gap, F.lit(False)).alias("is_gap"),
    )


def count_consecutive_pages(cards: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Count the consecutive pages with cards per run and canton, starting at page 1, as ``pages_kept``."""
    missing_pages = F.array_except(
        F.sequence(F.lit(1), F.lit(max_pages + 1)), F.collect_set("page")
    )
    searches = cards.filter(F.col("page").between(1, max_pages)).groupBy(*SEARCH_KEY)
    return searches.agg((F.array_min(missing_pages) - 1).alias("pages_kept"))


def count_kept_pages(cards: DataFrame) -> DataFrame:
    """Compute ``pages_kept`` per run and canton, omitting those with none. Expects cards filtered to the crawl scope.

    Where a canton stops depends on where earlier cantons stopped, so each run needs a sequential pass. That pass reads
    only a bounded number of conditions from :func:`_build_page_conditions`, not the cards or links themselves.

    If a dropped page hit the condition limit, the run is resolved again, prioritising the conditions that the previous
    result does not rule out. Each pass finalises at least one more canton, so the result is exact once it converges.
    """
    conditions = _build_page_conditions(cards)
    results = checkpoint_frame(_resolve_kept_pages(conditions, ruled_out=F.lit(False)))
    pending_conditions = None
    while not results.filter("in_doubt").isEmpty():
        if pending_conditions is None:
            pending_conditions = stage(
                join_groups(
                    conditions,
                    results.filter("in_doubt").select("run_id"),
                    ["run_id"],
                    "left_semi",
                )
            )
        previous = results.filter("in_doubt").select(
            "run_id", F.col("kept").alias("assumed")
        )
        recomputed = _resolve_kept_pages(
            join_groups(pending_conditions, previous, ["run_id"], "inner"),
            F.arrays_overlap("unless_kept", "assumed"),
        )
        updated = recomputed.join(previous, "run_id").selectExpr(
            "run_id", "kept", "in_doubt AND kept != assumed"
        )
        results = checkpoint_frame(results.filter("NOT in_doubt").union(updated))
    return (
        results.select("run_id", F.inline("kept"))
        .groupBy(*SEARCH_KEY)
        .agg(F.max("page").alias("pages_kept"))
    )


def _build_page_conditions(cards: DataFrame) -> DataFrame:
    """Build one row per condition: the page at ``place`` has a new link unless a page in ``unless_kept`` is kept.

    A link can only be new on its first page in a canton, and only if no earlier canton kept it. Each link therefore
    reduces to at most one page per canton, however many cards contain it. Identical conditions are deduplicated.
    """
    by_link = cards.dropna(subset="link").groupBy("run_id", "link")
    link_pages = by_link.agg(
        F.sort_array(F.collect_set(F.struct(*_PAGE_ORDER))).alias("places")
    )
    first_pages = F.expr(
        "filter(places, (place, i) -> place.canton IS DISTINCT FROM get(places, i - 1).canton)"
    )
    return (
        link_pages.select("run_id", first_pages.alias("entries"))
        .selectExpr(
            "run_id", "entries", "posexplode_outer(entries) AS (n_earlier, place)"
        )
        .selectExpr("run_id", "place", "slice(entries, 1, n_earlier) AS unless_kept")
        .distinct()
    )


def _resolve_kept_pages(conditions: DataFrame, ruled_out: Column) -> DataFrame:
    """Return the ``kept`` pages per run, with ``in_doubt`` set if a dropped page hit the condition limit."""

    def apply_condition(kept_pages: Column, condition: Column) -> Column:
        candidate = condition["place"]
        last_kept = F.try_element_at(kept_pages, F.lit(-1))
        next_page = F.when(
            last_kept["canton"] == candidate["canton"], last_kept["page"] + 1
        ).otherwise(1)
        should_keep = (candidate["page"] == next_page) & ~F.arrays_overlap(
            condition["unless_kept"], kept_pages
        )
        return F.when(should_keep, F.concat(kept_pages, F.array(candidate))).otherwise(
            kept_pages
        )

    priority_order = ["ruled_out", F.size("unless_kept"), "unless_kept"]
    top_conditions = head_per_group(
        conditions.withColumn("ruled_out", ruled_out),
        ["run_id", "place"],
        priority_order,
        CONDITIONS_PER_PAGE,
    )
    runs = top_conditions.groupBy("run_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "unless_kept"))).alias(
            "conditions"
        ),
        F.collect_list(
            F.when(F.col("position") == CONDITIONS_PER_PAGE, F.col("place"))
        ).alias("crowded"),
    )
    initial_pages = F.array().cast(
        "array<struct<region_order: int, canton: string, page: int>>"
    )
    resolved = runs.withColumn(
        "kept", F.aggregate("conditions", initial_pages, apply_condition)
    )
    return resolved.selectExpr(
        "run_id", "kept", "size(array_except(crowded, kept)) > 0 AS in_doubt"
    )


def filter_to_kept_pages(cards: DataFrame, page_counts: DataFrame) -> DataFrame:
    """Filter to cards on pages 1 to ``pages_kept`` of their run and canton."""
    joined = join_groups(cards, broadcast_if_small(page_counts), SEARCH_KEY, "inner")
    return joined.filter("page BETWEEN 1 AND pages_kept").drop("pages_kept")


def get_stop_reasons(
    cards: DataFrame, cantons: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return ``pages_kept`` and the next page's ``stop_reason`` for every canton of each run that has cards.

    The reason is 'no_cards', 'no_links', 'repeated' or, if every allowed page was kept, 'page_limit'.
    """
    in_scope = filter_crawl_scope(cards, cantons, max_pages)
    searches = cross_join_cantons(
        cards.select("run_id").distinct(), cantons.select("canton")
    )
    page_counts = searches.join(count_kept_pages(in_scope), SEARCH_KEY, "left").fillna(
        0, "pages_kept"
    )
    next_page_links = in_scope.groupBy(
        *SEARCH_KEY, (F.col("page") - 1).alias("pages_kept")
    ).agg(F.count("link").alias("n_links"))
    reason = (
        F.when(F.col("pages_kept") == max_pages, "page_limit")
        .when(F.isnull("n_links"), "no_cards")
        .when(F.col("n_links") == 0, "no_links")
        .otherwise("repeated")
    )
    joined = page_counts.join(next_page_links, [*SEARCH_KEY, "pages_kept"], "left")
    return joined.select(*SEARCH_KEY, "pages_kept", reason.alias("stop_reason"))


def deduplicate_cards_by_link(kept_cards: DataFrame) -> DataFrame:
    """Keep the first card per run and link in crawl order, so a shared link is assigned to the earliest canton."""
    return first_per_key(
        kept_cards.dropna(subset="link"), ["run_id", "link"], [*_PAGE_ORDER, "card_pos"]
    )


def compute_page_yields(kept_cards: DataFrame) -> DataFrame:
    """Count each page's cards, linked cards and new links (those on no earlier page of the run)."""
    pages_and_links = kept_cards.groupingSets(
        [PAGE_KEY, ["run_id", "link"]], *PAGE_KEY, "link"
    ).agg(
        (F.grouping("link") * F.count("*")).alias("n_cards"),
        (F.grouping("link") * F.count("link")).alias("n_links"),
        F.min(F.struct(*_PAGE_ORDER)).alias("first"),
    )
    return pages_and_links.groupBy("run_id", "first.canton", "first.page").agg(
        F.sum("n_cards").alias("n_cards"),
        F.sum("n_links").alias("n_links"),
        F.count("link").alias("n_new"),
    )

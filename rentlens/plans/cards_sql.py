"""DuckDB SQL equivalents of the card queries that do not need to process a run sequentially."""

CUT_AT_EMPTY_PAGE = """
SELECT card_id, run_id, canton, page, card_pos, href FROM listing_cards
WHERE href <> '' AND page BETWEEN 1 AND 20
QUALIFY page = dense_rank() OVER (PARTITION BY run_id, canton ORDER BY page)
"""

FIRST_SEEN_CARDS = """
WITH linked AS (
    SELECT *, CASE WHEN starts_with(href, '/') THEN origin || href ELSE href END AS link
    FROM listing_cards JOIN crawl_runs USING (run_id) JOIN cantons USING (canton) WHERE href <> '')
SELECT link, card_id, run_id, canton, run_date AS first_seen,
    count(*) OVER (PARTITION BY link) AS n_cards, count(DISTINCT run_id) OVER (PARTITION BY link) AS n_runs
FROM linked
QUALIFY row_number() OVER (PARTITION BY link ORDER BY run_date, run_id, region_order, canton, page, card_pos) = 1
"""

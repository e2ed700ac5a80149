"""DuckDB SQL equivalents of the listings profiling queries."""

from rentlens.plans.preparation_sql import CITY_EXPR, WITH_CLEAN
from rentlens.sources.tables import SCHEMAS

DEDUP_LISTINGS_KEEP_FIRST = f"""{WITH_CLEAN}
SELECT * EXCLUDE (loaded_at), count(*) OVER copies AS n_copies FROM clean
WINDOW copies AS (PARTITION BY source, date_scraped, canton, listing_url)
QUALIFY row_id = min(row_id) OVER copies
"""

AUDIT_LISTING_SNAPSHOTS = f"""{WITH_CLEAN}
SELECT source, date_scraped, count(*) AS n_rows,
    count(DISTINCT canton) AS n_cantons, count(DISTINCT listing_url) AS n_urls,
    n_rows - count(living_area_m2) AS missing_area, n_rows - count(rooms) AS missing_rooms,
    n_rows - count(location_text) AS missing_location, n_rows - count(listing_url) AS missing_url
FROM clean GROUP BY source, date_scraped
"""

SNAPSHOT_PREVIEWS = f"""{WITH_CLEAN}
SELECT row_id, (row_number() OVER (PARTITION BY source, date_scraped ORDER BY row_id))::INT AS position,
    * EXCLUDE (row_id, loaded_at)
FROM clean QUALIFY position <= 10
"""

SNAPSHOT_CHANGES = f"""{WITH_CLEAN},
calendar AS (
    SELECT *, lag(date_scraped) OVER (PARTITION BY source ORDER BY date_scraped) AS previous_date
    FROM (SELECT DISTINCT source, date_scraped FROM clean)),
offers AS (
    SELECT source, date_scraped, listing_url, price_chf FROM clean WHERE listing_url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, date_scraped, listing_url ORDER BY row_id) = 1),
earlier AS (
    SELECT c.source, c.date_scraped, o.listing_url, o.price_chf
    FROM calendar c JOIN offers o ON o.source = c.source AND o.date_scraped = c.previous_date),
compared AS (
    SELECT source, date_scraped, offers.listing_url IS NOT NULL AS is_here, earlier.listing_url IS NOT NULL AS was_here,
        offers.price_chf <> earlier.price_chf AS repriced
    FROM offers FULL JOIN earlier USING (source, date_scraped, listing_url))
SELECT source, date_scraped, previous_date,
    count(*) FILTER (NOT was_here) AS n_new, count(*) FILTER (NOT is_here) AS n_gone,
    count(*) FILTER (is_here AND was_here) AS n_kept, count(*) FILTER (repriced) AS n_repriced
FROM calendar LEFT JOIN compared USING (source, date_scraped) GROUP BY ALL
"""

PROFILE_LISTING_COLUMNS = WITH_CLEAN + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows,
        count(*) - count({name}) AS n_missing, count(DISTINCT {name}) AS n_distinct FROM clean"""
    for name, data_type in map(str.split, SCHEMAS["listings"].split(","))
)

TOP_CITIES = f"""
SELECT city, (row_number() OVER (ORDER BY count(*) DESC, city))::INT AS position, count(*) AS n_listings
FROM (SELECT {CITY_EXPR} AS city FROM listings) WHERE city IS NOT NULL GROUP BY city QUALIFY position <= 20
"""

LUXURY_TAIL_REPORT = f"""{WITH_CLEAN}
SELECT count(*) AS n_total,
    count(*) FILTER (price_chf > 5000) AS n_above_5000, count(*) FILTER (price_chf > 10000) AS n_above_10000,
    max(price_chf) AS max_price, count(*) FILTER (price_chf <= 5000) AS n_normal,
    n_total - n_normal AS n_excluded, 100 * n_normal / nullif(n_total, 0) AS normal_percent
FROM clean
"""

CITY_GROUPING_REPORT = f"""{WITH_CLEAN},
sized AS (
    SELECT city, count(city) OVER (PARTITION BY city) AS size,
        CASE WHEN size >= 20 THEN city ELSE 'Other' END AS city_group
    FROM (SELECT {CITY_EXPR} AS city FROM clean WHERE price_chf <= 5000))
SELECT count(DISTINCT city) AS n_cities, count(DISTINCT city) FILTER (size < 10) AS n_under_10,
    count(DISTINCT city) FILTER (size >= 20) AS n_frequent, count(DISTINCT city_group) AS n_groups,
    count(*) FILTER (city_group = 'Other') AS n_other_rows
FROM sized
"""

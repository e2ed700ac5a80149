"""DuckDB SQL equivalents of the preparation queries, plus fragments shared by the other SQL modules."""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"

CITY_EXPR = f"regexp_replace(regexp_replace(location_text, '^[0-9]{{4}}', ''), '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"

# Defines the ``clean`` CTE: the listings with non-finite numbers replaced by null.
WITH_CLEAN = """
WITH clean AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(price_chf) THEN price_chf END AS price_chf,
        CASE WHEN isfinite(living_area_m2) THEN living_area_m2 END AS living_area_m2,
        CASE WHEN isfinite(rooms) THEN rooms END AS rooms)
    FROM listings)
"""

# Adds the ``joined`` (before imputation) and ``enriched`` (all derived columns) CTEs.
WITH_ENRICHED = f"""{WITH_CLEAN},
joined AS (
    SELECT clean.*, canton_name, capital, CASE WHEN isfinite(gdp_2022) THEN gdp_2022 END AS canton_gdp
    FROM clean LEFT JOIN cantons USING (canton) LEFT JOIN gdp_figures USING (canton_name)),
canton_filled AS (
    SELECT *,
        coalesce(living_area_m2, median(living_area_m2) OVER (PARTITION BY canton)) AS canton_area,
        coalesce(rooms, median(rooms) OVER (PARTITION BY canton)) AS canton_rooms
    FROM joined),
filled AS (
    SELECT * REPLACE (
            coalesce(canton_area, median(canton_area) OVER ()) AS living_area_m2,
            coalesce(canton_rooms, median(canton_rooms) OVER ()) AS rooms),
        living_area_m2 AS given_area, rooms AS given_rooms
    FROM canton_filled),
enriched AS (
    SELECT *,
        price_chf / nullif(living_area_m2, 0) AS price_per_m2,
        CASE WHEN price_chf > 0 THEN ln(price_chf) END AS log_price,
        CASE WHEN price_per_m2 > 0 THEN ln(price_per_m2) END AS log_price_per_m2,
        CASE WHEN canton_gdp > 110000 THEN 'high' WHEN canton_gdp > 80000 THEN 'medium'
             WHEN canton_gdp > 0 THEN 'low' END AS gdp_tier,
        CASE WHEN rooms > 5 THEN '6+' WHEN rooms > 4 THEN '5' WHEN rooms > 3 THEN '4' WHEN rooms > 2 THEN '3'
             WHEN rooms > 0 THEN '<=2' END AS rooms_tier,
        CASE WHEN living_area_m2 > 120 THEN '>120' WHEN living_area_m2 > 80 THEN '80-120'
             WHEN living_area_m2 > 50 THEN '50-80' WHEN living_area_m2 > 0 THEN '<=50' END AS area_tier,
        {CITY_EXPR} AS city,
        CASE WHEN city = coalesce(capital, '') THEN 1 ELSE 0 END AS is_center
    FROM filled)
"""

ENRICH_LISTINGS = f"""{WITH_ENRICHED}
SELECT row_id, canton, date_scraped, listing_url, canton_name, canton_gdp, price_chf, living_area_m2, rooms,
    price_per_m2, log_price, log_price_per_m2, gdp_tier, rooms_tier, area_tier, city, is_center
FROM enriched
"""

FLAG_CAPITAL_LISTINGS = (
    f"{WITH_ENRICHED} SELECT row_id, canton, city, is_center FROM enriched"
)

IMPUTE_AREA_AND_ROOMS = f"""{WITH_ENRICHED}
SELECT row_id, canton, living_area_m2,
    CASE WHEN given_area IS NOT NULL THEN 'given' WHEN canton_area IS NOT NULL THEN 'canton'
         WHEN living_area_m2 IS NOT NULL THEN 'overall' END AS area_origin,
    rooms,
    CASE WHEN given_rooms IS NOT NULL THEN 'given' WHEN canton_rooms IS NOT NULL THEN 'canton'
         WHEN rooms IS NOT NULL THEN 'overall' END AS rooms_origin
FROM enriched
"""

GDP_JOIN_COVERAGE = f"""{WITH_ENRICHED}
SELECT *,
    CASE WHEN canton NOT IN (SELECT canton FROM cantons) THEN 'unknown_code'
         WHEN canton_name NOT IN (SELECT canton_name FROM gdp_figures) THEN 'name_not_found'
         WHEN canton_gdp IS NULL THEN 'no_value' ELSE 'ok' END AS status
FROM (SELECT canton, count(*) AS n_listings, canton_name, canton_gdp FROM joined GROUP BY ALL)
"""

MISSING_BEFORE_AFTER = WITH_ENRICHED + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name,
        (SELECT count(*) - count({name}) FROM joined) AS missing_before,
        (SELECT count(*) - count({name}) FROM enriched) AS missing_after"""
    for name in (
        "canton date_scraped price_chf living_area_m2 rooms location_text listing_url source canton_name canton_gdp"
    ).split()
)

"""DuckDB SQL equivalents of the market summary queries."""

from rentlens.plans.preparation_sql import WITH_ENRICHED

CANTON_TIER_SUMMARY = f"""{WITH_ENRICHED}
SELECT canton, gdp_tier, canton_gdp, count(*) AS n_listings,
    median(living_area_m2) AS median_area, median(rooms) AS median_rooms, median(price_per_m2) AS median_price_m2
FROM enriched WHERE gdp_tier IS NOT NULL GROUP BY ALL
"""

CANTON_MEDIAN_PRICES = f"""{WITH_ENRICHED}
SELECT canton, median(price_per_m2) AS median_price_m2, canton_gdp FROM enriched GROUP BY ALL
"""

MONTHLY_CANTON_RENTS = f"""{WITH_ENRICHED},
once_a_month AS (
    SELECT *, date_trunc('month', date_scraped)::DATE AS month_start FROM enriched
    QUALIFY row_number() OVER (PARTITION BY month_start, canton, listing_url ORDER BY row_id) = 1)
SELECT month_start, canton, canton_gdp, count(*) AS n_listings, median(price_per_m2) AS median_price_m2
FROM once_a_month GROUP BY ALL
"""

GDP_TIER_HOUSING_PROFILE = f"""{WITH_ENRICHED}
SELECT gdp_tier, tier_order, count(row_id) AS n_listings, avg(living_area_m2) AS mean_area, avg(rooms) AS mean_rooms,
    median(living_area_m2) AS median_area, median(rooms) AS median_rooms
FROM (VALUES ('low', 1), ('medium', 2), ('high', 3)) tiers(gdp_tier, tier_order) LEFT JOIN enriched USING (gdp_tier)
GROUP BY ALL
"""

DESCRIBE_LISTING_MEASURES = WITH_ENRICHED + " UNION ALL ".join(
    f"""SELECT '{name}' AS measure, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min_value,
        quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
    FROM (SELECT {name} AS v FROM enriched)"""
    for name in ("price_chf", "living_area_m2", "rooms")
)


def _box_stats_sql(
    keys: str, source_query: str, extra_select: str = "", having: str = "n > 0"
) -> str:
    """Build SQL that computes box plot statistics for column ``v`` of ``source_query``, grouped by ``keys``."""
    return f"""{WITH_ENRICHED},
    observed AS ({source_query}),
    boxes AS (
        SELECT {keys}, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
        FROM observed GROUP BY ALL),
    marked AS (
        SELECT *, v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM observed JOIN boxes USING ({keys}))
    SELECT {keys}, {extra_select} count(v) AS n, q1, median, q3,
        min(v) FILTER (inside) AS whisker_low, max(v) FILTER (inside) AS whisker_high,
        count(*) FILTER (NOT inside) AS n_outliers
    FROM marked GROUP BY ALL HAVING {having}
    """


MEASURE_BOX_STATS = _box_stats_sql(
    "measure",
    """SELECT measure, v FROM enriched
    UNPIVOT (v FOR measure IN (price_chf, living_area_m2, rooms, log_price, price_per_m2, log_price_per_m2))""",
)

CANTON_BOX_STATS = _box_stats_sql(
    "canton", "SELECT canton, log_price_per_m2 AS v FROM enriched"
)

TIER_BOX_STATS = _box_stats_sql(
    "measure, factor, tier",
    """SELECT 'log_price_per_m2' AS measure, factor, tier, log_price_per_m2 AS v FROM enriched
    UNPIVOT (tier FOR factor IN (gdp_tier, rooms_tier, area_tier))
    UNION ALL SELECT 'living_area_m2', 'gdp_tier', gdp_tier, living_area_m2 FROM enriched""",
)

CAPITAL_BOX_STATS = _box_stats_sql(
    "is_center",
    "SELECT is_center, log_price_per_m2 AS v FROM enriched",
    "count(*) AS n_listings,",
    having="true",
)

AREA_DENSITY_BY_GDP_TIER = f"""{WITH_ENRICHED},
tiers AS (
    SELECT gdp_tier, stddev_samp(living_area_m2) * pow(count(living_area_m2), -0.2) AS h,
        min(living_area_m2) - 2 * h AS low, max(living_area_m2) + 2 * h AS high
    FROM enriched GROUP BY gdp_tier HAVING count(DISTINCT living_area_m2) > 1),
grid AS (SELECT *, low + (high - low) * point / 99 AS area FROM (SELECT *, unnest(range(100)) AS point FROM tiers)),
densities AS (
    SELECT gdp_tier, point::INT AS point, area,
        avg(exp(-pow((area - living_area_m2) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM grid JOIN enriched USING (gdp_tier) GROUP BY ALL)
SELECT * REPLACE (CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density) FROM densities
"""

AREA_PRICE_SCATTER = f"""{WITH_ENRICHED}
SELECT gdp_tier, floor(living_area_m2 / 5) * 5 + 0.0 AS living_area_m2_from,
    floor(price_per_m2) + 0.0 AS price_per_m2_from, count(*) AS n_listings
FROM enriched WHERE gdp_tier IS NOT NULL AND price_per_m2 IS NOT NULL GROUP BY ALL
"""

GDP_PRICE_SCATTER = f"""{WITH_ENRICHED}
SELECT canton, floor(100 * log_price_per_m2)::INT AS cell, canton_gdp / 1000 AS gdp_thousands,
    count(*) AS n_listings, avg(log_price_per_m2) AS mean_log_price_per_m2
FROM enriched WHERE canton_gdp IS NOT NULL AND log_price_per_m2 IS NOT NULL GROUP BY ALL
"""

FLAG_PRICE_OUTLIERS = f"""{WITH_ENRICHED},
boxes AS (
    SELECT canton, quantile_cont(log_price_per_m2, 0.25) AS q1, quantile_cont(log_price_per_m2, 0.75) AS q3
    FROM enriched GROUP BY ALL)
SELECT row_id, canton, log_price_per_m2, q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high,
    log_price_per_m2 NOT BETWEEN fence_low AND fence_high AS is_outlier
FROM enriched JOIN boxes USING (canton)
"""

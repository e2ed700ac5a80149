"""DuckDB SQL equivalents of the correlation and simple linear regression queries."""

from itertools import product

from rentlens.plans.market_sql import CANTON_TIER_SUMMARY
from rentlens.plans.preparation_sql import WITH_ENRICHED

_TREND_LINE_AGGS = """CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept"""
_CORRELATION_AGG = (
    "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation"
)
_XY_NOT_NULL = "x IS NOT NULL AND y IS NOT NULL"

PRICE_CORRELATION_MATRIX = WITH_ENRICHED + " UNION ALL ".join(
    f"""SELECT '{x}' AS col_x, '{y}' AS col_y, count(*) AS n, {_CORRELATION_AGG}
    FROM (SELECT {x} AS x, {y} AS y FROM enriched) WHERE {_XY_NOT_NULL}"""
    for x, y in product(
        ("price_chf", "price_per_m2", "log_price", "log_price_per_m2", "canton_gdp"),
        repeat=2,
    )
)

GDP_PRICE_TREND = f"""{WITH_ENRICHED}
SELECT count(*) AS n, {_TREND_LINE_AGGS}, {_CORRELATION_AGG}
FROM (SELECT canton_gdp / 1000 AS x, log_price_per_m2 AS y FROM enriched) WHERE {_XY_NOT_NULL}
"""

AREA_PRICE_TRENDS_BY_TIER = f"""{WITH_ENRICHED}
SELECT gdp_tier, count(*) AS n, {_TREND_LINE_AGGS}
FROM (SELECT gdp_tier, living_area_m2 AS x, price_per_m2 AS y FROM enriched)
WHERE gdp_tier IS NOT NULL AND {_XY_NOT_NULL} GROUP BY gdp_tier
"""

CANTON_MEDIAN_TREND_LINES = f"""
WITH lines AS (
    SELECT gdp_tier, count(*) AS n_cantons, {_TREND_LINE_AGGS}, min(x) AS low, max(x) AS high
    FROM (SELECT gdp_tier, median_area AS x, median_price_m2 AS y FROM ({CANTON_TIER_SUMMARY}))
    WHERE {_XY_NOT_NULL} GROUP BY gdp_tier HAVING n_cantons >= 3 AND low < high)
SELECT gdp_tier, point::INT AS point, n_cantons, slope, intercept,
    low + (high - low) * point / 49 AS area, intercept + slope * area AS fitted
FROM (SELECT *, unnest(range(50)) AS point FROM lines)
"""

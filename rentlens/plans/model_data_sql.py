"""DuckDB SQL equivalents of the training table and city lookup queries."""

from rentlens.plans.preparation_sql import WITH_ENRICHED

BUILD_MODEL_INPUT = f"""{WITH_ENRICHED}
SELECT row_id, listing_url, canton,
    CASE WHEN count(city) OVER (PARTITION BY city) >= 20 THEN city ELSE 'Other' END AS city_grouped,
    living_area_m2, rooms, price_chf
FROM enriched WHERE price_chf <= 5000
QUALIFY living_area_m2 IS NOT NULL AND rooms IS NOT NULL
"""

ENCODE_MODEL_CATEGORIES = f"""
SELECT row_id, canton, (dense_rank() OVER (ORDER BY canton) - 1)::INT AS canton_code,
    city_grouped, (dense_rank() OVER (ORDER BY city_grouped) - 1)::INT AS city_code
FROM ({BUILD_MODEL_INPUT})
"""

FREQUENT_CITY_LOOKUP = f"""{WITH_ENRICHED}
SELECT city, (sum(count(*)) OVER (PARTITION BY city))::BIGINT AS n_listings, canton
FROM enriched WHERE price_chf <= 5000 AND city <> 'Other' GROUP BY city, canton
QUALIFY n_listings >= 20 AND row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, canton) = 1
"""

REQUEST_CHOICES = f"""
SELECT 'city' AS field, 0 AS position, 'Other' AS choice
UNION ALL SELECT 'city', (row_number() OVER (ORDER BY city))::INT, city FROM ({FREQUENT_CITY_LOOKUP})
UNION ALL SELECT 'canton', (row_number() OVER (ORDER BY canton) - 1)::INT, canton FROM cantons
"""

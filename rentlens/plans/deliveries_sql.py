"""DuckDB SQL equivalents of the delivery queries."""

from rentlens.plans.preparation_sql import WITH_CLEAN

EXPORT_LISTINGS_CSV = f"""{WITH_CLEAN}
SELECT row_id, nullif(canton, '') AS canton, date_scraped, price_chf, living_area_m2, rooms,
    nullif(location_text, '') AS location_text, nullif(listing_url, '') AS listing_url, nullif(source, '') AS source
FROM clean
"""

REPLACE_LATEST_SNAPSHOTS = f"""{WITH_CLEAN}
SELECT * EXCLUDE (loaded_at) FROM clean QUALIFY date_scraped = max(date_scraped) OVER (PARTITION BY source)
"""

UPSERT_CURRENT_LISTINGS = f"""{WITH_CLEAN}
SELECT listing_url, row_id, canton, price_chf, living_area_m2, rooms, location_text, source,
    min(date_scraped) OVER (PARTITION BY listing_url) AS first_seen, date_scraped AS last_seen
FROM clean WHERE listing_url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listing_url ORDER BY date_scraped DESC, row_id DESC) = 1
"""

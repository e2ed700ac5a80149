"""DuckDB SQL equivalent of the rent request validation."""

from rentlens.plans.model_data_sql import FREQUENT_CITY_LOOKUP

VALIDATE_RENT_REQUESTS = f"""
SELECT DISTINCT request_id, city_grouped, coalesce(known.canton, request.canton) AS canton,
    CASE WHEN known.city IS NULL AND city_grouped IS DISTINCT FROM 'Other' THEN 'city'
         WHEN known.city IS NULL AND (request.canton IN (SELECT canton FROM cantons)) IS NOT TRUE THEN 'canton'
         WHEN (isfinite(living_area_m2) AND living_area_m2 BETWEEN 10 AND 500) IS NOT TRUE THEN 'area'
         WHEN (rooms * 2 IN (SELECT unnest(range(2, 13)))) IS NOT TRUE THEN 'rooms' END AS reject_reason
FROM rent_requests request LEFT JOIN ({FREQUENT_CITY_LOOKUP}) known ON known.city = request.city_grouped
"""

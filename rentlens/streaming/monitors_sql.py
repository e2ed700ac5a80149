"""DuckDB SQL equivalents of the streaming monitors' output after all input has been processed."""

from rentlens.plans.preparation_sql import WITH_CLEAN

STREAM_DAILY_CANTON_RENTS = f"""{WITH_CLEAN}
SELECT date_scraped, canton, count(*) AS n_listings, count(*) FILTER (price_chf > 5000) AS n_luxury,
    count(*) - count(living_area_m2) AS missing_area, avg(price_chf) FILTER (price_chf <= 5000) AS mean_normal_price
FROM clean GROUP BY date_scraped, canton
"""

STREAM_DAILY_MODEL_ERROR = """
SELECT model_name, scored_at::DATE AS score_date, count(error) AS n_scored, count(*) - count(error) AS n_failed,
    avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM (
    SELECT *,
        CASE WHEN isfinite(actual_price) AND isfinite(predicted_price) THEN predicted_price - actual_price END AS error
    FROM holdout_scores)
GROUP BY model_name, score_date
"""

STREAM_NEW_LISTING_URLS = (
    "SELECT DISTINCT listing_url FROM listings WHERE listing_url IS NOT NULL"
)

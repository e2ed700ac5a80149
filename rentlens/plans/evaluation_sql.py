"""DuckDB SQL equivalents of the model evaluation queries."""

_WITH_SCORED = """
WITH scored AS (
    SELECT *, predicted_price - actual_price AS error FROM holdout_scores
    WHERE isfinite(actual_price) AND isfinite(predicted_price))
"""

COMPARE_MODEL_METRICS = f"""{_WITH_SCORED}
SELECT model_name, count(*) AS n,
    round_even(avg(abs(error)), 0) AS mae, round_even(sqrt(avg(error * error)), 0) AS rmse,
    CASE WHEN count(DISTINCT actual_price) > 1
         THEN round_even((1 - avg(error * error) / var_pop(actual_price)) * 10000, 0) / 10000 END AS r2
FROM scored GROUP BY model_name
"""

ACTUAL_VS_PREDICTED = f"""{_WITH_SCORED}
SELECT score_id, model_name, actual_price, predicted_price,
    1.05 * greatest(max(actual_price) OVER model, max(predicted_price) OVER model) AS axis_limit
FROM scored WINDOW model AS (PARTITION BY model_name)
"""

PREDICTION_RESIDUALS = """
SELECT *, round_even(rounded_price - actual_price, 0) + 0.0 AS error_chf
FROM (
    SELECT score_id, model_name, canton, city_grouped,
        CASE WHEN isfinite(living_area_m2) THEN living_area_m2 END AS living_area_m2,
        CASE WHEN isfinite(rooms) THEN rooms END AS rooms,
        CASE WHEN isfinite(actual_price) THEN actual_price END AS actual_price,
        CASE WHEN isfinite(predicted_price) THEN round_even(predicted_price, 0) + 0.0 END AS rounded_price
    FROM holdout_scores)
"""

CANTON_ERROR_BY_COVERAGE = f"""{_WITH_SCORED}
SELECT model_name, canton, count(*) AS n_scored, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
    (SELECT count(*) FROM listings
     WHERE listings.canton = scored.canton AND isfinite(price_chf) AND price_chf <= 5000) AS n_listings
FROM scored GROUP BY model_name, canton
"""

FORMAT_RENT_QUOTES = """
SELECT score_id,
    CASE WHEN isfinite(predicted_price)
         THEN try_cast(greatest(round_even(predicted_price, 0), 0) AS BIGINT) END AS rent_chf,
    'CHF ' || format('{:,}', rent_chf) AS quote
FROM holdout_scores
"""

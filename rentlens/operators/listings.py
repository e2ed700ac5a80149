"""Derived listing columns used by the analysis and the models."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.numbers import Tiers, finite_or_null, safe_divide
from rentlens.functions.text import city_of
from rentlens.operators.imputation import fill_with_medians

AREA = "living_area_m2"
SIZE_COLUMNS = (AREA, "rooms")

# Monthly rents above this amount in CHF belong to a separate luxury market, which the models exclude.
PRICE_CAP = 5000.0

# Tiers for GDP per capita, room count and living area.
GDP_TIERS = Tiers((80_000, 110_000), ("low", "medium", "high"))
ROOMS_TIERS = Tiers((2, 3, 4, 5), ("<=2", "3", "4", "5", "6+"))
AREA_TIERS = Tiers((50, 80, 120), ("<=50", "50-80", "80-120", ">120"))


def is_normal_price(cap: float = PRICE_CAP) -> Column:
    """Check whether ``price_chf`` is finite and at or below the cap."""
    return (F.abs("price_chf") < math.inf) & (F.col("price_chf") <= cap)


def attach_cantons(rows: DataFrame, cantons: DataFrame) -> DataFrame:
    """Left-join ``canton_name`` and ``capital`` on the exact canton code, keeping rows with unknown codes."""
    return rows.join(
        cantons.select("canton", "canton_name", "capital"), "canton", "left"
    )


def attach_gdp(rows: DataFrame, gdp: DataFrame) -> DataFrame:
    """Left-join the single ``gdp_<year>`` column as ``canton_gdp`` on the exact canton name, keeping unmatched rows."""
    (gdp_col,) = (name for name in gdp.columns if name.startswith("gdp_"))
    return rows.join(
        gdp.select("canton_name", finite_or_null(gdp_col).alias("canton_gdp")),
        "canton_name",
        "left",
    )


def with_unit_prices(rows: DataFrame) -> DataFrame:
    """Add the rent per square metre, and log prices to reduce the right skew of rents. Undefined values are null."""
    priced = rows.withColumn("price_per_m2", safe_divide("price_chf", AREA))
    return priced.withColumns(
        {"log_price": F.log("price_chf"), "log_price_per_m2": F.log("price_per_m2")}
    )


def with_tiers(rows: DataFrame) -> DataFrame:
    """Add ``gdp_tier``, ``rooms_tier`` and ``area_tier``."""
    return rows.withColumns(
        {
            "gdp_tier": GDP_TIERS.label("canton_gdp"),
            "rooms_tier": ROOMS_TIERS.label("rooms"),
            "area_tier": AREA_TIERS.label(AREA),
        }
    )


def with_city(rows: DataFrame) -> DataFrame:
    """Add ``city``, the location text without its postcode."""
    return rows.withColumn("city", city_of("location_text"))


def with_capital_flag(rows: DataFrame) -> DataFrame:
    """Add ``city`` and ``is_center``, which is 1 if the city equals ``capital`` ('' for unknown cantons), else 0."""
    return with_city(rows).withColumn(
        "is_center",
        F.col("city").eqNullSafe(F.ifnull("capital", F.lit(""))).cast("int"),
    )


def impute_with_unit_prices(
    listings: DataFrame, impute_cols: Sequence[str] = SIZE_COLUMNS
) -> DataFrame:
    """Impute missing values in ``impute_cols`` with canton medians, then derive the unit prices."""
    return with_unit_prices(fill_with_medians(listings, "canton", impute_cols))


def enrich(
    listings: DataFrame,
    cantons: DataFrame,
    gdp: DataFrame,
    impute_cols: Sequence[str] = SIZE_COLUMNS,
) -> DataFrame:
    """Impute missing values and add GDP, unit prices, tiers, city and the capital flag to every listing."""
    return with_capital_flag(
        with_tiers(
            attach_gdp(
                attach_cantons(impute_with_unit_prices(listings, impute_cols), cantons),
                gdp,
            )
        )
    )

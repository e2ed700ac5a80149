"""Rent inference for estimate requests and new listings, using a saved model and its lookup tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions.numbers import format_amount, to_integer_amount
from rentlens.models.rent_model import RentModel
from rentlens.models.training_data import OTHER_CITY
from rentlens.operators.categories import collapse_rare
from rentlens.operators.imputation import fill_from_medians
from rentlens.operators.listings import SIZE_COLUMNS, is_normal_price, with_city
from rentlens.runtime import broadcast_if_small, run_concurrently
from rentlens.sources.outputs import Version, published

# A valid request has an area within these limits and 1 to 6 rooms in steps of 0.5.
AREA_LIMITS = (10, 500)
ROOM_CHOICES = [half_rooms / 2 for half_rooms in range(2, 13)]

RESPONSE_COLUMNS = ["request_id", "reject_reason", "canton", "predicted_rent", "quote"]


def save_city_lookups(version: Version, cities: DataFrame) -> None:
    """Write the frequent-cities and city-to-canton lookup tables."""
    version.save("frequent_cities", cities.select("city", "n_listings"))
    version.save("city_cantons", cities.select("city", "canton"))


def load_city_lookups(version: Version) -> DataFrame:
    """Load both city lookup tables and join them on ``city``."""
    return version.load("frequent_cities").join(version.load("city_cantons"), "city")


def format_rent_quote(rent: Column | str) -> Column:
    """Format an integer rent for display, such as 'CHF 1,850'."""
    return format_amount(rent, prefix="CHF ")


def validate_requests(
    requests: DataFrame, cities: DataFrame, cantons: DataFrame
) -> DataFrame:
    """Add ``reject_reason`` and ``outcome``, and resolve ``canton``, keeping the original in ``supplied_canton``.

    The canton is looked up for known cities; only 'Other' relies on the supplied one. ``reject_reason`` is the first
    failed check out of 'city', 'canton', 'area' and 'rooms'. ``outcome`` is 'quarantined' if any check fails, otherwise
    'accepted'.
    """
    known_cities = cities.select(
        F.col("city").alias("city_grouped"), F.col("canton").alias("canton_of_city")
    )
    known_cantons = cantons.select("canton", F.lit(True).alias("is_known_canton"))
    joined = requests.join(known_cities, "city_grouped", "left").join(
        known_cantons, "canton", "left"
    )

    is_known_city = F.isnotnull("canton_of_city")
    checks = {
        "city": is_known_city | (F.col("city_grouped") == OTHER_CITY),
        "canton": is_known_city | F.col("is_known_canton"),
        "area": F.col("living_area_m2").between(*AREA_LIMITS),
        "rooms": F.col("rooms").isin(ROOM_CHOICES),
    }
    validation_cols = {
        "canton": F.coalesce("canton_of_city", "canton"),
        "supplied_canton": F.col("canton"),
        "reject_reason": F.coalesce(
            *(
                F.when(~check.eqNullSafe(True), reason)
                for reason, check in checks.items()
            )
        ),
    }
    outcome = (
        F.when(F.isnull("reject_reason"), "accepted")
        .otherwise("quarantined")
        .alias("outcome")
    )
    return joined.withColumns(validation_cols).select(
        *requests.columns, "supplied_canton", "reject_reason", outcome
    )


@dataclass(frozen=True)
class RentEstimator:
    """A rent model with the city lookups and imputation medians from the same training run."""

    model: RentModel
    cities: DataFrame
    medians: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> RentEstimator:
        """Load the latest completed training run. Raises ``FileNotFoundError`` if the model or a lookup is missing."""
        version = published(spark, model_dir)
        loaders = {
            "model": lambda: RentModel.load(version),
            "cities": lambda: broadcast_if_small(load_city_lookups(version)),
            "medians": lambda: broadcast_if_small(version.load("fill_medians")),
        }
        return cls(**run_concurrently(spark, loaders))

    def answer(self, requests: DataFrame, cantons: DataFrame) -> DataFrame:
        """Validate a batch or stream of requests, and add ``predicted_rent`` and ``quote`` to the accepted ones."""
        validated = validate_requests(requests, self.cities, cantons)
        predicted = self.model.predict(
            validated, "predicted_rent", only=F.isnull("reject_reason")
        )
        estimates = predicted.withColumn(
            "predicted_rent", to_integer_amount("predicted_rent")
        )
        return estimates.withColumn("quote", format_rent_quote("predicted_rent"))

    def appraise(self, listings: DataFrame) -> DataFrame:
        """Apply the training preprocessing to raw listings, and add ``predicted_rent`` and ``error_chf``.

        Both are null for rents above the price cap, which the model was not trained on.
        """
        imputed = with_city(
            fill_from_medians(listings, "canton", SIZE_COLUMNS, self.medians)
        )
        grouped = collapse_rare(
            imputed, "city", self.cities, "city_grouped", OTHER_CITY
        )
        predicted = self.model.predict(grouped, only=is_normal_price())
        estimates = predicted.withColumn(
            "predicted_rent", to_integer_amount("predicted_price")
        )
        return estimates.withColumn(
            "error_chf", F.col("predicted_rent") - F.col("price_chf")
        )

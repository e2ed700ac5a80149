"""Run the field parsers on all stored listing cards and measure their coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions import card_fields
from rentlens.operators.profiling import count_missing, aggregate_by_name
from rentlens.runtime import ensure_min_partitions
from rentlens.sources.tables import read_table

_COMPARED = ("living_area_m2", "rooms", "location_text")


def _parse_card_fields(
    spark: SparkSession, data_dir: str, **fields: Column
) -> DataFrame:
    cards = ensure_min_partitions(
        read_table(spark, data_dir, "listing_cards").select("card_id", "card_text")
    )
    return cards.select(
        "card_id", *(field.alias(name) for name, field in fields.items())
    )


def parse_card_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the monthly rent from each card's text."""
    return _parse_card_fields(spark, data_dir, price_chf=card_fields.price("card_text"))


def parse_card_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the living area from each card's text, accepting any notation for square metres."""
    return _parse_card_fields(
        spark, data_dir, living_area_m2=card_fields.area("card_text")
    )


def parse_card_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the room count from each card's text, falling back to the number after the area."""
    return _parse_card_fields(spark, data_dir, rooms=card_fields.rooms("card_text"))


def parse_card_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the postcode and locality from each card's text, falling back to the words after the room count."""
    return _parse_card_fields(
        spark, data_dir, location_text=card_fields.location("card_text")
    )


def parse_cards_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract area, rooms and location from each card with the basic parser, which has no fallbacks."""
    return _parse_card_fields(
        spark, data_dir, **card_fields.extract_basic_fields("card_text")
    ).drop("price_chf")


def compare_parser_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the basic and current parsers by counting missing values and mismatches per field."""
    parsers = {
        "basic": card_fields.extract_basic_fields("card_text"),
        "current": card_fields.extract_current_fields("card_text"),
    }
    field_exprs = {
        f"{parser}_{name}": fields[name]
        for parser, fields in parsers.items()
        for name in _COMPARED
    }

    def build_coverage_aggs(basic: Column, current: Column) -> dict[str, Column]:
        return {
            "n_cards": F.count("*"),
            "missing_basic": count_missing(basic),
            "missing_current": count_missing(current),
            "n_gained": F.count_if(basic.isNull() & current.isNotNull()),
            "n_lost": F.count_if(basic.isNotNull() & current.isNull()),
            "n_differ": F.count_if(basic != current),
        }

    aggs = {
        name: build_coverage_aggs(F.col(f"basic_{name}"), F.col(f"current_{name}"))
        for name in _COMPARED
    }
    return aggregate_by_name(
        _parse_card_fields(spark, data_dir, **field_exprs), "field", aggs
    )

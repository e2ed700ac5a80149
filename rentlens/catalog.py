"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rentlens.plans import (
    archiving,
    cards,
    collection,
    deliveries,
    evaluation,
    factors,
    fields,
    gdp,
    market,
    model_data,
    preparation,
    profiles,
    scoring,
    study,
    training,
)
from rentlens.streaming import live_market, monitors, quotes, snapshots

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    *(collection, cards, fields, gdp, deliveries, archiving, profiles),
    *(preparation, market, factors, study),
    *(model_data, training, evaluation, scoring),
    *(snapshots, monitors, live_market, quotes),
)
_QUERY_PARAMETERS = (["spark", "data_dir"], ["spark", "data_dir", "boosting"])


def discover_queries() -> dict[str, Query]:
    """Return the public query functions that require only a session and a data directory, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and function.__annotations__.get("return") == "DataFrame"
        and list(inspect.signature(function).parameters) in _QUERY_PARAMETERS
    }

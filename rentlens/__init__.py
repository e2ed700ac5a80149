"""Rental-market analytics on Spark: from stored search pages to market reports and rent estimates."""

__version__ = "0.1.0"

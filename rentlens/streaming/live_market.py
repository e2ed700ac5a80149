"""Maintain the study's canton summary incrementally as listings arrive.

Exact medians cannot be updated from previous medians, and a late row can change the values imputed for earlier rows.
The stream therefore maintains additive histograms per canton: counts of each area, room count, rent per square metre
and, where the area is missing, rent. The summary is recomputed from these counts after each micro-batch. The cost
scales with the number of distinct values rather than listings, and a skewed canton is spread across all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions.numbers import safe_divide
from rentlens.operators.arrivals import build_arrival_filters
from rentlens.operators.cleaning import nullify_non_finite
from rentlens.operators.histogram import Histogram, median_columns
from rentlens.operators.imputation import medians_of_counts
from rentlens.operators.joins import join_groups
from rentlens.operators.listings import (
    AREA,
    GDP_TIERS,
    SIZE_COLUMNS,
    attach_cantons,
    attach_gdp,
)
from rentlens.plans.archiving import ListingArchive
from rentlens.plans.deliveries import read_delivered_lines
from rentlens.runtime import checkpoint_frame, create_scratch_folder, stage
from rentlens.sources.stored_tables import AppendTable
from rentlens.sources.tables import (
    GDP_YEAR,
    validate_table_schemas,
    read_gdp_figures,
    read_table,
)
from rentlens.streaming.inbox import FILES_PER_BATCH, follow, state_on_disk
from rentlens.streaming.monitors import maintain_running_totals

SUMMARY_SCHEMA = (
    "canton string, gdp_tier string, canton_gdp double, n_listings bigint, n_delivered bigint, "
    "median_area double, median_rooms double, median_price_m2 double"
)

_UNIT_PRICE = "price_per_m2"
_PRICE_WITHOUT_AREA = "price_without_area"


def maintain_canton_summary(
    listings: DataFrame, cantons: DataFrame, gdp: DataFrame, output_dir: str
) -> DataFrame:
    """Refresh the ``summary`` table after each micro-batch of archived listings, and return it.

    Each canton code, including unknown ones, gets a row with its listing count, count of listings with a ``file_name``,
    GDP, and exact medians of area, rooms and rent per square metre. Missing areas and room counts are imputed with
    medians computed from all rows so far.
    """
    summary = AppendTable(
        listings.sparkSession, f"{output_dir}/summary", SUMMARY_SCHEMA
    )

    def refresh_summary(counts: DataFrame) -> None:
        with_gdp = attach_gdp(
            attach_cantons(_canton_medians(checkpoint_frame(counts)), cantons), gdp
        )
        summary.overwrite(
            with_gdp.withColumn("gdp_tier", GDP_TIERS.label("canton_gdp"))
        )

    aggs = [F.count("*").alias("weight"), F.count("file_name").alias("n_delivered")]
    with state_on_disk(listings.sparkSession):
        maintain_running_totals(
            _unpivot_measures(listings),
            ["canton", "measure", "value"],
            aggs,
            output_dir,
            refresh_summary,
        )
    return summary.read()


def run_summary_stream(
    spark: SparkSession,
    archive_dir: str,
    data_dir: str,
    output_dir: str,
    year: int = GDP_YEAR,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the canton summary with the listings committed to the archive since the last run.

    ``data_dir`` contains the ``cantons`` and ``gdp_figures`` tables.
    """
    validate_table_schemas(spark, data_dir, "cantons")
    cantons = read_table(spark, data_dir, "cantons")
    gdp = read_gdp_figures(spark, data_dir, year)
    with follow(
        spark,
        archive_dir,
        "listings",
        output_dir,
        files_per_batch,
        ListingArchive.SCHEMA,
    ) as listings:
        return maintain_canton_summary(listings, cantons, gdp, output_dir)


def stream_archive_canton_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the listings and delivered files into an archive, and return the canton summary streamed from it.

    Each source is ingested in two batches. The archive is compacted while one batch is still unread by the stream.
    """
    validate_table_schemas(spark, data_dir, "listings")
    folder = create_scratch_folder(spark, "live")
    listings = read_table(spark, data_dir, "listings")
    archive = ListingArchive(spark, f"{folder}/archive")
    lines = stage(read_delivered_lines(spark, data_dir))
    arrival_filters = build_arrival_filters(listings, "loaded_at", 2)
    for batch_index, arrival_filter in enumerate(arrival_filters):
        archive.add_lines(
            lines.filter(
                F.pmod(F.xxhash64("file_name"), F.lit(len(arrival_filters)))
                == batch_index
            )
        )
        if batch_index:
            archive.listings.compact()
        archive.add_rows(listings.filter(arrival_filter))
        summary = run_summary_stream(
            spark, f"{folder}/archive", data_dir, f"{folder}/market"
        )
    return summary


def _unpivot_measures(listings: DataFrame) -> DataFrame:
    """Unpivot each listing into three rows, each with a ``measure`` and a nullable ``value``."""

    def measure_struct(measure: str, value: Column) -> Column:
        return F.struct(F.lit(measure).alias("measure"), value.alias("value"))

    price_measure = F.when(
        F.isnotnull(AREA), measure_struct(_UNIT_PRICE, safe_divide("price_chf", AREA))
    )
    measures = [measure_struct(name, F.col(name)) for name in SIZE_COLUMNS]
    measures.append(
        price_measure.otherwise(measure_struct(_PRICE_WITHOUT_AREA, F.col("price_chf")))
    )
    return nullify_non_finite(listings).select(
        "canton", "file_name", F.inline(F.array(*measures))
    )


def _canton_medians(counts: DataFrame) -> DataFrame:
    """Impute missing values in the histogram, then compute the medians per canton."""
    keys = ["canton", "measure"]
    measure = F.col("measure")
    value = F.col("value")
    fill_values = medians_of_counts(
        Histogram.of_counts(counts.filter(measure.isin(*SIZE_COLUMNS)), keys),
        SIZE_COLUMNS,
    )
    area_fill, rooms_fill = (
        F.coalesce(f"{name}_in_group", f"{name}_overall") for name in SIZE_COLUMNS
    )
    imputed_cols = {
        "measure": F.when(measure == _PRICE_WITHOUT_AREA, _UNIT_PRICE).otherwise(
            measure
        ),
        "value": F.when(measure == _PRICE_WITHOUT_AREA, safe_divide(value, area_fill))
        .when(measure == AREA, F.coalesce(value, area_fill))
        .when(measure == "rooms", F.coalesce(value, rooms_fill))
        .otherwise(value),
    }
    histogram = Histogram.of_counts(
        join_groups(counts, fill_values, ["canton"]).withColumns(imputed_cols), keys
    )
    medians = median_columns(
        histogram, median_area=AREA, median_rooms="rooms", median_price_m2=_UNIT_PRICE
    )
    delivered_counts = (
        counts.filter(measure == AREA)
        .groupBy("canton")
        .agg(F.sum("n_delivered").alias("n_delivered"))
    )
    return join_groups(
        medians.withColumnRenamed("n_rows", "n_listings"), delivered_counts, ["canton"]
    )

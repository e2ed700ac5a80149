"""The jobs that span several stages: the whole market study, and the run from stored pages to its central table."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.cleaning import nullify_non_finite
from rentlens.operators.grids import complete_groups
from rentlens.operators.listings import GDP_TIERS, enrich
from rentlens.plans import collection, gdp, reports
from rentlens.plans.preparation import save_enriched
from rentlens.runtime import broadcast_if_small, run_concurrently, create_scratch_folder
from rentlens.sources.outputs import OutputFolder, Version, publish
from rentlens.sources.tables import GDP_YEAR, fingerprint, read_table

# The report tables, which are named after their functions.
_FROM_LISTINGS = (
    reports.area_bands,
    reports.tier_boxes,
    reports.scatter_cells,
    reports.area_trends,
)
_FROM_COUNTS = (
    reports.gdp_band,
    reports.summary_statistics,
    reports.measure_boxes,
    reports.canton_boxes,
    reports.capital_boxes,
    reports.area_densities,
    reports.canton_summary,
    reports.tier_profile,
    reports.canton_medians,
    reports.gdp_scatter_cells,
)
_FROM_MOMENTS = (
    reports.correlation_matrix,
    reports.gdp_trend,
    reports.combined_regression,
    reports.partial_r2,
    reports.factor_models,
)


def run_study(
    spark: SparkSession, data_dir: str, output_dir: str, year: int = GDP_YEAR
) -> DataFrame:
    """Publish the enriched listings and every table of the market study as one report, and return its headlines."""
    with publish(spark, output_dir) as report:
        enriched = save_enriched(spark, data_dir, report, year)

        def save(table: Callable[..., DataFrame], *inputs) -> DataFrame:
            return report.save(table.__name__, table(*inputs))

        def save_all(
            group: Sequence[Callable[..., DataFrame]], *inputs
        ) -> dict[str, DataFrame]:
            return run_concurrently(
                spark,
                {table.__name__: partial(save, table, *inputs) for table in group},
            )

        steps = {
            "counts": lambda: save_all(
                _FROM_COUNTS, reports.build_shared_histogram(enriched)
            ),
            "moments": lambda: save_all(
                _FROM_MOMENTS, spark, reports.factor_moments(enriched)
            ),
            "listings": lambda: save_all(_FROM_LISTINGS, enriched),
        }
        tables = ChainMap(*run_concurrently(spark, steps).values())
        save(reports.canton_trends, tables["canton_summary"])
        return report.save("headlines", _summarize_findings(tables))


def _summarize_findings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The study's answers, taken from the tables as written so that the two cannot disagree."""
    is_gdp_panel = (F.col("measure") == reports.LOG_UNIT_PRICE) & (
        F.col("factor") == "gdp_tier"
    )
    tier_medians = complete_groups(
        tables["tier_boxes"].filter(is_gdp_panel), "tier", GDP_TIERS.labels
    )
    sections = {
        "size": tables["capital_boxes"].agg(
            F.lit("listings"), F.zeroifnull(F.sum("n_listings")).cast("double")
        ),
        "gdp_trend": tables["gdp_trend"].unpivot(
            [], ["slope", "intercept", "correlation"], "item", "value"
        ),
        "median_log_price_per_m2": tier_medians.select("tier", "median"),
        "partial_r2": tables["partial_r2"].select("feature", "partial_r2"),
        "model_r2": tables["factor_models"].select("model_name", "r2"),
    }
    labelled = (
        items.select(F.lit(section), "*") for section, items in sections.items()
    )
    return reduce(DataFrame.union, labelled).toDF("section", "item", "value")


def run_pages_to_summary(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Clean the GDP workbooks, collect the listings, then publish and return the canton summary.

    The stages publish to ``gdp``, ``collection`` and ``summary`` inside ``output_dir`` and meet only through those
    files. A restart reuses the first two if they finished on the same input.
    """

    def finished(
        name: str, job: Callable[..., Version], inputs: tuple[str, ...]
    ) -> Version:
        folder = OutputFolder(spark, f"{output_dir}/{name}")
        label = fingerprint(spark, data_dir, inputs)
        return (
            folder.current()
            if folder.is_current(label)
            else job(spark, data_dir, folder.path, label=label)
        )

    stages = run_concurrently(
        spark,
        {
            "gdp": partial(finished, "gdp", gdp.run_gdp_cleaning, ("gdp_workbooks",)),
            "collection": partial(
                finished, "collection", collection.run_collection, collection.INPUTS
            ),
        },
    )
    listings = nullify_non_finite(
        collection.read_collected_listings(stages["collection"])
    )
    figures = gdp.get_latest_edition(gdp.read_cleaned_gdp(stages["gdp"]))
    enriched = enrich(
        listings, read_table(spark, data_dir, "cantons"), broadcast_if_small(figures)
    )
    with publish(spark, f"{output_dir}/summary") as output:
        return output.save("canton_summary", reports.canton_summary(enriched))


def rent_market_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline answers on how GDP, housing and location relate to rent; see :func:`run_study`."""
    return run_study(spark, data_dir, create_scratch_folder(spark, "study"))


def pages_to_canton_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median rents by canton and GDP tier, straight from pages and workbooks; see :func:`run_pages_to_summary`."""
    return run_pages_to_summary(
        spark, data_dir, create_scratch_folder(spark, "pages-to-summary")
    )

"""Report tables for the market study, each derived from the enriched listings or an upstream table.

All tables retain outliers: most are valid high-priced listings, and the log transform limits their influence.

Functions with a ``source`` parameter accept either the listings, aggregating only the counts they need, or the
result of :func:`build_shared_histogram`, which computes the counts for all of them in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import distributions, trends
from rentlens.operators.grids import complete_groups
from rentlens.operators.histogram import Histogram, pivot_measures, median_columns
from rentlens.operators.listings import AREA, GDP_TIERS, SIZE_COLUMNS
from rentlens.operators.profiling import count_missing, aggregate_by_name
from rentlens.operators.regression import Moments
from rentlens.sources.tables import SNAPSHOT_COLUMNS, literal_table

UNIT_PRICE = "price_per_m2"
LOG_UNIT_PRICE = "log_price_per_m2"
MEASURES = ("price_chf", *SIZE_COLUMNS, "log_price", UNIT_PRICE, LOG_UNIT_PRICE)

Source = DataFrame | Histogram

# One (measure, grouping column) pair per box plot panel.
TIER_PANELS = (
    (LOG_UNIT_PRICE, "gdp_tier"),
    (LOG_UNIT_PRICE, "rooms_tier"),
    (LOG_UNIT_PRICE, "area_tier"),
    (AREA, "gdp_tier"),
)

CORRELATION_COLUMNS = (
    "price_chf",
    UNIT_PRICE,
    "log_price",
    LOG_UNIT_PRICE,
    "canton_gdp",
)

# Feature sets for the candidate models of log rent per square metre. The combined model excludes the capital flag.
FACTORS = ("canton_gdp", *SIZE_COLUMNS)
FACTOR_MODELS = {
    "gdp": ("canton_gdp",),
    "housing": SIZE_COLUMNS,
    "location": ("is_center",),
    "combined": FACTORS,
}

# Scatter plot bin widths, in square metres and CHF per square metre.
SCATTER_BIN_WIDTHS = {AREA: 5.0, UNIT_PRICE: 1.0}

# Number of bins per unit of log rent in the GDP scatter plot.
GDP_SCATTER_BINS = 100

MIN_CANTONS_PER_LINE = 3
CANTON_LINE_POINTS = 50


def missing_values(enriched: DataFrame) -> DataFrame:
    """Count nulls per column before and after imputation."""
    null_counts = {}
    for name in (*SNAPSHOT_COLUMNS, "canton_name", "canton_gdp"):
        missing_after = count_missing(name)
        missing_before = (
            F.count_if(~F.col(f"{name}_origin").eqNullSafe("given"))
            if name in SIZE_COLUMNS
            else missing_after
        )
        null_counts[name] = {
            "missing_before": missing_before,
            "missing_after": missing_after,
        }
    return aggregate_by_name(enriched, "column_name", null_counts)


def build_shared_histogram(enriched: DataFrame) -> Histogram:
    """Compute value counts for each measure by canton and capital flag. Each canton has a single GDP value and tier."""
    return Histogram.of_measures(
        enriched, ["canton", "canton_gdp", "gdp_tier", "is_center"], MEASURES
    )


def summary_statistics(source: Source) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and quartiles of rent, area and rooms."""
    measures = ("price_chf", *SIZE_COLUMNS)
    stats = distributions.describe(_histogram(source, [], measures))
    return complete_groups(stats, "measure", measures).drop("ordinal").fillna(0, "n")


def measure_boxes(source: Source) -> DataFrame:
    """Compute box plot statistics for each raw and derived measure."""
    return _non_empty_box_stats(_histogram(source, [], MEASURES))


def canton_boxes(source: Source) -> DataFrame:
    """Compute box plot statistics of log rent per square metre by canton."""
    return _non_empty_box_stats(_histogram(source, ["canton"], [LOG_UNIT_PRICE])).drop(
        "measure"
    )


def tier_boxes(enriched: DataFrame) -> DataFrame:
    """Compute box plot statistics per tier for all ``TIER_PANELS`` in a single pass."""
    panels = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.lit(factor).alias("factor"),
            F.col(factor).alias("tier"),
            F.col(measure).alias("value"),
        )
        for measure, factor in TIER_PANELS
    ]
    unpivoted = enriched.select(F.inline(F.array(*panels))).dropna(subset="tier")
    return _non_empty_box_stats(
        Histogram.of(unpivoted, ["measure", "factor", "tier"], "value")
    )


def capital_boxes(source: Source) -> DataFrame:
    """Compute listing counts and box plot statistics of log rent per square metre, inside and outside the capitals."""
    stats = distributions.box_stats(
        _histogram(source, ["is_center"], [LOG_UNIT_PRICE])
    ).drop("measure")
    return stats.withColumn(
        "n_missing", F.col("n_missing") + F.col("n")
    ).withColumnRenamed("n_missing", "n_listings")


def _non_empty_box_stats(histogram: Histogram) -> DataFrame:
    return distributions.box_stats(histogram).filter(F.col("n") > 0).drop("n_missing")


def area_densities(source: Source) -> DataFrame:
    """Compute a kernel density estimate of living area for each GDP tier."""
    densities = distributions.kernel_density(
        _histogram(source, ["gdp_tier"], [AREA])
    ).drop("measure")
    return densities.withColumnRenamed("x", "area")


def scatter_cells(enriched: DataFrame) -> DataFrame:
    """Count listings per GDP tier in 2D bins of area and rent per square metre, labelled by their lower edges."""
    lower_edges = [
        (F.floor(F.col(name) / width) * width).alias(f"{name}_from")
        for name, width in SCATTER_BIN_WIDTHS.items()
    ]
    by_bin = (
        _drop_null_gdp_tiers(enriched)
        .dropna(subset=UNIT_PRICE)
        .groupBy("gdp_tier", *lower_edges)
    )
    return by_bin.agg(F.count("*").alias("n_listings"))


def gdp_scatter_cells(source: Source) -> DataFrame:
    """Bin log rent per square metre for each canton with GDP data, returning the listing count and mean per bin."""
    value, weight = F.col("value"), F.col("weight")
    bin_index = F.floor(GDP_SCATTER_BINS * value).cast("int").alias("cell")
    by_bin = _gdp_points(source).groupBy("canton", bin_index, "gdp_thousands")
    weighted_mean = F.sum(value * weight) / F.sum(weight)
    return by_bin.agg(
        F.sum(weight).alias("n_listings"), weighted_mean.alias(f"mean_{LOG_UNIT_PRICE}")
    )


def canton_medians(source: Source) -> DataFrame:
    """Return each canton's median rent per square metre and its GDP, which may be null."""
    medians = _histogram(source, ["canton", "canton_gdp"], [UNIT_PRICE]).quantiles(
        median_price_m2=0.5
    )
    return medians.select("canton", "median_price_m2", "canton_gdp")


def canton_summary(source: Source) -> DataFrame:
    """Compute the listing count and median area, rooms and rent per square metre for each canton with a GDP tier."""
    measure_by_alias = {
        "median_area": AREA,
        "median_rooms": "rooms",
        "median_price_m2": UNIT_PRICE,
    }
    histogram = _histogram(
        source, ["canton", "gdp_tier", "canton_gdp"], list(measure_by_alias.values())
    )
    return median_columns(histogram, **measure_by_alias).withColumnRenamed(
        "n_rows", "n_listings"
    )


def tier_profile(source: Source) -> DataFrame:
    """Compute mean and median area and rooms per GDP tier, including tiers with no listings."""
    size_histogram = _histogram(source, ["gdp_tier"], SIZE_COLUMNS)
    profile = pivot_measures(
        size_histogram.quantiles(median=0.5).join(
            distributions.mean_stats(size_histogram), list(size_histogram.keys)
        ),
        ["gdp_tier"],
        n_listings=(AREA, F.col("n") + F.col("n_missing")),
        mean_area=(AREA, "mean"),
        mean_rooms=("rooms", "mean"),
        median_area=(AREA, "median"),
        median_rooms=("rooms", "median"),
    )
    all_tiers = complete_groups(profile, "gdp_tier", GDP_TIERS.labels)
    return all_tiers.withColumnRenamed("ordinal", "tier_order").fillna(0, "n_listings")


def gdp_trend(spark: SparkSession, moments: Moments) -> DataFrame:
    """Regress log rent per square metre on GDP in thousands, returning the fit and the correlation."""
    fit = moments.fit(LOG_UNIT_PRICE, ["canton_gdp"])
    _, correlation = moments.correlation("canton_gdp", LOG_UNIT_PRICE)
    slope = None if fit.intercept is None else 1000 * fit.coefficients[0]
    schema = "n bigint, slope double, intercept double, correlation double"
    return literal_table(spark, [(fit.n, slope, fit.intercept, correlation)], schema)


def gdp_band(source: Source) -> DataFrame:
    """Compute the 95% bootstrap confidence band for :func:`gdp_trend`."""
    band = trends.trend_bands(
        _gdp_points(source), [], "gdp_thousands", "value", weight="weight"
    )
    return band.withColumnRenamed("x", "gdp_thousands")


def area_trends(enriched: DataFrame) -> DataFrame:
    """Regress rent per square metre on living area for each GDP tier."""
    fits = trends.trend_lines(
        _drop_null_gdp_tiers(enriched), ["gdp_tier"], AREA, UNIT_PRICE
    )
    return fits.select("gdp_tier", "n", "slope", "intercept")


def area_bands(enriched: DataFrame) -> DataFrame:
    """Compute the 95% bootstrap confidence bands for :func:`area_trends`."""
    return trends.trend_bands(
        _drop_null_gdp_tiers(enriched), ["gdp_tier"], AREA, UNIT_PRICE
    ).withColumnRenamed("x", "area")


def canton_trends(summary: DataFrame) -> DataFrame:
    """Fit a regression line to the :func:`canton_summary` medians for each GDP tier with enough cantons."""
    fits = trends.trend_lines(summary, ["gdp_tier"], "median_area", "median_price_m2")
    points = trends.line_points(
        fits.filter(F.col("n") >= MIN_CANTONS_PER_LINE), CANTON_LINE_POINTS
    )
    renamed = points.withColumnsRenamed({"n": "n_cantons", "x": "area"})
    return renamed.select(
        "gdp_tier", "point", "n_cantons", "slope", "intercept", "area", "fitted"
    )


def correlation_matrix(spark: SparkSession, moments: Moments) -> DataFrame:
    """Compute Pearson's r for every ordered pair of the price measures and GDP, using pairwise-complete rows."""
    rows = [
        (x, y, *moments.correlation(x, y))
        for x, y in product(CORRELATION_COLUMNS, repeat=2)
    ]
    return literal_table(
        spark, rows, "col_x string, col_y string, n bigint, correlation double"
    )


def factor_moments(
    enriched: DataFrame,
    features: Sequence[str] = (*CORRELATION_COLUMNS, *FACTORS, "is_center"),
) -> Moments:
    """Aggregate the moments shared by the correlation matrix, the GDP trend and the three regression tables."""
    return Moments(enriched, list(dict.fromkeys((LOG_UNIT_PRICE, *features))))


def combined_regression(spark: SparkSession, moments: Moments) -> DataFrame:
    """Fit a multiple regression of log rent per square metre on GDP, area and rooms."""
    fit = moments.fit(LOG_UNIT_PRICE, FACTORS)
    schema = "n bigint, intercept double, coef_gdp double, coef_area double, coef_rooms double, r2 double"
    return literal_table(
        spark, [(fit.n, fit.intercept, *fit.coefficients, fit.r2)], schema
    )


def partial_r2(spark: SparkSession, moments: Moments) -> DataFrame:
    """Compute the partial R-squared of GDP, area and rooms, each controlling for the other two."""
    schema = (
        "feature string, n bigint, r2_full double, r2_reduced double, partial_r2 double"
    )
    return literal_table(spark, moments.partial_r2(LOG_UNIT_PRICE, FACTORS), schema)


def factor_models(spark: SparkSession, moments: Moments) -> DataFrame:
    """Compute the R-squared of each candidate model, using the rows that are complete for that model's features."""
    fits = {
        name: moments.fit(LOG_UNIT_PRICE, features)
        for name, features in FACTOR_MODELS.items()
    }
    rows = [(name, fit.n, fit.r2) for name, fit in fits.items()]
    return literal_table(spark, rows, "model_name string, n bigint, r2 double")


def _drop_null_gdp_tiers(enriched: DataFrame) -> DataFrame:
    return enriched.filter(F.isnotnull("gdp_tier"))


def _histogram(
    source: Source, group_cols: Sequence[str], measures: Sequence[str]
) -> Histogram:
    """Compute value counts per group and ``measure``. Grouping by GDP tier excludes listings with a null tier."""
    row_filter = F.isnotnull("gdp_tier") if "gdp_tier" in group_cols else F.lit(True)
    if isinstance(source, Histogram):
        return source.rolled_up(
            [*group_cols, "measure"], row_filter & F.col("measure").isin(*measures)
        )
    return Histogram.of_measures(source.filter(row_filter), group_cols, measures)


def _gdp_points(source: Source) -> DataFrame:
    """Return rows with canton, ``gdp_thousands``, log rent per square metre (``value``) and listing count (``weight``)."""
    if isinstance(source, Histogram):
        points = source.counts.filter(F.col("measure") == LOG_UNIT_PRICE)
    else:
        points = source.withColumns(
            {"value": F.col(LOG_UNIT_PRICE), "weight": F.lit(1)}
        )
    return points.dropna(subset=["canton_gdp", "value"]).withColumn(
        "gdp_thousands", F.col("canton_gdp") / 1000
    )

"""Rent model inputs: training data, train/test split, ordinal and target encodings, and city lookups."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.models.encodings import TargetStatistics, fit_ordinal_encoding
from rentlens.models.estimates import load_city_lookups, save_city_lookups
from rentlens.models.training_data import (
    CATEGORIES,
    OTHER_CITY,
    TARGET,
    frequent_cities,
    prepare_model_input,
    filter_split,
    split_sizes,
    with_folds,
    with_split,
)
from rentlens.operators.selection import with_global_row_number
from rentlens.runtime import (
    checkpoint_frame,
    run_concurrently,
    create_scratch_folder,
    stage,
)
from rentlens.sources.outputs import publish, published
from rentlens.sources.tables import validate_table_schemas, literal_table, read_table

_STATISTICS = {"canton": "canton_stat", "city_grouped": "city_stat"}


def build_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table: impute missing values, exclude luxury rents and group rare cities as 'Other'."""
    listings = read_table(spark, data_dir, "listings")
    return prepare_model_input(listings, frequent_cities(listings))


def run_split(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Publish and return a deterministic 80/20 train/test split that keeps all rows of a listing in the same set.

    The split sizes are logged, written to ``sizes.json`` and attached as metadata to the ``split`` column.
    """
    validate_table_schemas(spark, data_dir, "listings")
    assignments = with_split(build_model_input(spark, data_dir)).select(
        "row_id", "canton", "listing_url", "split"
    )
    with publish(spark, output_dir) as output:
        saved_assignments = output.save("split", assignments)
        sizes = split_sizes(saved_assignments)
        output.report("sizes", sizes)
    return saved_assignments.withMetadata("split", sizes)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each model input row to the train or test set; see :func:`run_split`."""
    return run_split(spark, data_dir, create_scratch_folder(spark, "split"))


def encode_model_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the canton and city of each model input row, assigning codes in sorted name order."""
    df = build_model_input(spark, data_dir)
    locations = checkpoint_frame(df.select("canton", "city_grouped").distinct())
    encodings = run_concurrently(
        spark,
        {
            "canton_code": lambda: fit_ordinal_encoding(locations, "canton"),
            "city_code": lambda: fit_ordinal_encoding(locations, "city_grouped"),
        },
    )
    for output_col, encoding in encodings.items():
        df = encoding.apply(df, output_col)
    return df.select("row_id", "canton", "canton_code", "city_grouped", "city_code")


def run_rent_statistics(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Target-encode canton and city with mean training rents, excluding each row's own listing to avoid leakage.

    Training rows get out-of-fold means, matching the features the saved model is trained on. Test rows get means over
    the full training set from the published ``encodings``, a ``PipelineModel`` that also handles unseen categories.
    The result is published as ``rows`` and returned.
    """
    validate_table_schemas(spark, data_dir, "listings")
    model_input = build_model_input(spark, data_dir).select(
        "row_id", "listing_url", *CATEGORIES, TARGET
    )
    df = stage(with_folds(with_split(model_input)))
    target_stats = TargetStatistics.fit(filter_split(df, "train"), CATEGORIES, TARGET)
    with_prior = df.withColumn("prior", target_stats.prior(F.col("fold")))
    train = filter_split(with_prior, "train")
    test = filter_split(with_prior, "test")
    with publish(spark, output_dir) as output:
        PipelineModel([target_stats.encoding(column) for column in CATEGORIES]).save(
            output.path_of("encodings")
        )
        for encoding in PipelineModel.load(output.path_of("encodings")).stages:
            test = encoding.apply(test, _STATISTICS[encoding.column])
        return output.save(
            "rows", target_stats.out_of_fold(train, _STATISTICS).unionByName(test)
        )


def out_of_fold_rent_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's fold and its canton and city target encodings; see :func:`run_rent_statistics`."""
    return run_rent_statistics(
        spark, data_dir, create_scratch_folder(spark, "statistics")
    )


def run_city_lookup(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Publish the frequent cities and the city-to-canton mapping, then reload and return them."""
    validate_table_schemas(spark, data_dir, "listings")
    with publish(spark, output_dir) as output:
        save_city_lookups(
            output,
            checkpoint_frame(frequent_cities(read_table(spark, data_dir, "listings"))),
        )
    return load_city_lookups(published(spark, output_dir))


def frequent_city_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city in the models' vocabulary with its most frequent canton; see :func:`run_city_lookup`."""
    return run_city_lookup(spark, data_dir, create_scratch_folder(spark, "cities"))


def request_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid city and canton options for a rent request form, in display order."""
    cities = frequent_cities(read_table(spark, data_dir, "listings")).select("city")
    cities = literal_table(spark, [(OTHER_CITY,)], "choice string").union(cities)
    cantons = read_table(spark, data_dir, "cantons").select(
        F.col("canton").alias("choice")
    )
    choices = run_concurrently(
        spark,
        {
            "city": lambda: with_global_row_number(
                cities, [F.col("choice") != OTHER_CITY, "choice"], "position"
            ),
            "canton": lambda: with_global_row_number(cantons, ["choice"], "position"),
        },
    )
    city_df, canton_df = (
        df.select(F.lit(name).alias("field"), "position", "choice")
        for name, df in choices.items()
    )
    return city_df.union(canton_df)

"""Batch jobs that validate and score rent estimate requests and appraise delivered listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.models.estimates import RESPONSE_COLUMNS, RentEstimator, validate_requests
from rentlens.models.rent_model import BoostingConfig
from rentlens.models.training_data import frequent_cities
from rentlens.plans.deliveries import SnapshotIngestor, read_delivered_lines
from rentlens.plans.training import saved_model_folder
from rentlens.runtime import broadcast_if_small, create_scratch_folder
from rentlens.sources.outputs import publish
from rentlens.sources.tables import validate_table_schemas, read_table

APPRAISAL_SCHEMA = (
    "listing_url string, canton string, city_grouped string, living_area_m2 double, rooms double, price_chf double, "
    "predicted_rent bigint, error_chf double"
)


def run_validation(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Validate each distinct request against the archive's frequent cities, the cantons and the size limits.

    Publishes ``requests`` in two partitions: ``outcome=accepted`` and ``outcome=quarantined``. Quarantined rows
    retain their original values along with the rejection reason.
    """
    validate_table_schemas(spark, data_dir, "rent_requests", "listings", "cantons")
    cities = broadcast_if_small(
        frequent_cities(read_table(spark, data_dir, "listings"))
    )
    requests = read_table(spark, data_dir, "rent_requests").distinct()
    validated = validate_requests(
        requests, cities, read_table(spark, data_dir, "cantons")
    )
    with publish(spark, output_dir) as output:
        return output.save("requests", validated, partition_by="outcome")


def run_scoring(
    spark: SparkSession, data_dir: str, output_dir: str, model_dir: str
) -> DataFrame:
    """Score each distinct request with the model saved in ``model_dir``.

    Publishes ``answers``, with the estimates under ``outcome=accepted`` and the rejected requests, with their reasons,
    under ``outcome=quarantined``.
    """
    validate_table_schemas(spark, data_dir, "rent_requests", "cantons")
    requests = read_table(spark, data_dir, "rent_requests").distinct()
    responses = RentEstimator.load(spark, model_dir).answer(
        requests, read_table(spark, data_dir, "cantons")
    )
    with publish(spark, output_dir) as output:
        return output.save("answers", responses, partition_by="outcome").select(
            *RESPONSE_COLUMNS
        )


def run_appraisal(
    spark: SparkSession, data_dir: str, output_dir: str, model_dir: str
) -> DataFrame:
    """Compare each delivered listing's asking rent with the prediction of the model saved in ``model_dir``.

    ``data_dir`` contains either the ``snapshot_lines`` table or CSV files. Imputation and city grouping use the
    lookups from training, so an appraisal does not depend on other rows in the batch. Appraisals are appended to
    ``records`` and rejected lines to ``quarantine``; reprocessing a file is idempotent. Returns all appraisals to date.
    """
    estimator = RentEstimator.load(spark, model_dir)
    ingestor = SnapshotIngestor(spark, output_dir, APPRAISAL_SCHEMA)
    ingestor.load(read_delivered_lines(spark, data_dir), estimator.appraise)
    return ingestor.records.read().drop("line_hash")


def validate_rent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's resolved canton and rejection reason, if any; see :func:`run_validation`."""
    validated = run_validation(
        spark, data_dir, create_scratch_folder(spark, "requests")
    )
    return validated.select("request_id", "city_grouped", "canton", "reject_reason")


def score_rent_requests(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Score or reject each request using the model trained on the listings in ``data_dir``; see :func:`run_scoring`."""
    return run_scoring(
        spark,
        data_dir,
        create_scratch_folder(spark, "quotes"),
        saved_model_folder(spark, data_dir, boosting),
    )


def appraise_delivered_listings(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Predict rent for valid delivered listings using the model trained on ``data_dir``; see :func:`run_appraisal`."""
    model_dir = saved_model_folder(spark, data_dir, boosting)
    return run_appraisal(
        spark, data_dir, create_scratch_folder(spark, "appraisals"), model_dir
    )

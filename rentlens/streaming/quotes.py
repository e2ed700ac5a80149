"""Streaming inference for rent estimate requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.models.estimates import RESPONSE_COLUMNS, RentEstimator
from rentlens.models.rent_model import BoostingConfig
from rentlens.plans.training import saved_model_folder
from rentlens.runtime import run_concurrently, create_scratch_folder
from rentlens.sources.tables import read_table
from rentlens.streaming.inbox import (
    FILES_PER_BATCH,
    catch_up,
    read_inbox,
    replay,
    state_on_disk,
)


def keep_answering(
    requests: DataFrame, output_dir: str, data_dir: str, model_dir: str
) -> DataFrame:
    """Score each streamed request exactly once, and return all responses so far. ``data_dir`` contains ``cantons``.

    Quotes are written to ``answers/outcome=accepted`` and rejected requests to ``answers/outcome=quarantined``. A
    single sink commits both atomically. The model is loaded once and is fixed for the duration of the call.

    A separate query deduplicates requests into ``distinct`` while the model loads. This keeps the city lookup query
    stateless, which adaptive query execution requires in order to split a skewed city key like 'Other'.
    """
    spark = requests.sparkSession
    path = f"{output_dir}/answers"
    distinct_path = f"{output_dir}/distinct/requests"

    def deduplicate_requests() -> None:
        with state_on_disk(spark):
            writer = requests.dropDuplicates(["request_id"]).writeStream.format(
                "parquet"
            )
            catch_up(writer.option("path", distinct_path), f"{output_dir}/distinct")

    steps = {
        "estimator": lambda: RentEstimator.load(spark, model_dir),
        "distinct": deduplicate_requests,
    }
    estimator = run_concurrently(spark, steps)["estimator"]
    distinct_requests = read_inbox(
        spark, distinct_path, "rent_requests", FILES_PER_BATCH
    )
    responses = estimator.answer(
        distinct_requests, read_table(spark, data_dir, "cantons")
    )
    catch_up(
        responses.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", path),
        output_dir,
    )
    return spark.read.schema(responses.schema).parquet(path).select(*RESPONSE_COLUMNS)


def stream_score_rent_requests(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Replay the requests and return a quote or rejection for each, using a model trained on ``data_dir`` listings."""
    model_dir = saved_model_folder(spark, data_dir, boosting)
    requests = replay(spark, data_dir, "rent_requests")
    return keep_answering(
        requests, create_scratch_folder(spark, "answers"), data_dir, model_dir
    )

"""Tests for query plan properties that determine scalability on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from rentlens.operators import crawl
from rentlens.plans import (
    cards,
    collection,
    evaluation,
    factors,
    fields,
    market,
    model_data,
    preparation,
    profiles,
)
from rentlens.streaming.inbox import catch_up, deduplicate_stream
from tests.support import physical_plan, spark_settings

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def _get_final_plan_shuffles(df):
    return re.findall(
        r"Exchange hashpartitioning\((.*)\)",
        physical_plan(df).partition("Initial Plan")[0],
    )


@pytest.mark.parametrize(
    "query",
    [
        fields.compare_parser_coverage,
        market.area_density_by_gdp_tier,
        market.flag_price_outliers,
        factors.gdp_price_trend,
        model_data.encode_model_categories,
        profiles.snapshot_changes,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, awkward_dir, query):
    plan = physical_plan(query(spark, awkward_dir))
    assert not re.search("CartesianProduct|NestedLoop|Python|InArrow|InPandas", plan)


@pytest.mark.parametrize(
    "query",
    [
        preparation.impute_area_and_rooms,
        preparation.flag_capital_listings,
        market.flag_price_outliers,
        model_data.build_model_input,
        evaluation.actual_vs_predicted,
    ],
)
def test_row_level_queries_do_not_shuffle(spark, awkward_dir, query):
    assert _get_final_plan_shuffles(query(spark, awkward_dir)) == []


def test_scans_use_column_pruning_and_predicate_pushdown(spark, awkward_dir):
    plan = physical_plan(profiles.city_grouping_report(spark, awkward_dir))
    assert "ReadSchema: struct<price_chf:double,location_text:string>" in plan
    assert "LessThanOrEqual(price_chf,5000.0)" in plan
    assert "card_text" not in physical_plan(cards.page_yield(spark, awkward_dir))


@pytest.mark.parametrize(
    "query", [profiles.snapshot_previews, evaluation.sample_predictions]
)
def test_window_group_limit_is_applied_before_shuffle(spark, awkward_dir, query):
    assert re.search(
        "WindowGroupLimit .* Partial", physical_plan(query(spark, awkward_dir))
    )


def test_skew_join_splits_hot_run_when_broadcast_is_disabled(spark):
    runs = spark.range(1000).selectExpr(
        "nullif(id, -1) AS run_id", "'https://site.example' AS origin"
    )
    records = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 7, id % 1000) AS run_id", "'/' || id AS href"
    )
    with spark_settings(spark, LARGE_DATA_CONF):
        duplicates = (
            crawl.with_absolute_links(records, runs)
            .groupBy("run_id", "link")
            .count()
            .where("count > 1")
        )
        assert duplicates.collect() == []
        assert "SortMergeJoin(skew=true)" in physical_plan(duplicates)
        assert "link" in _get_final_plan_shuffles(duplicates)[0]


def test_stream_is_partially_deduplicated_before_shuffle(spark, tmp_path):
    spark.range(90_000).select(
        F.greatest("id", F.lit(89_990)).alias("key")
    ).write.parquet(str(tmp_path / "in"))
    stream = deduplicate_stream(
        spark.readStream.schema("key bigint").parquet(str(tmp_path / "in")), "key"
    )
    writer = stream.writeStream.format("noop").option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    state = query.lastProgress.stateOperators[0]
    assert state.numRowsTotal == 10
    assert state.customMetrics["numDroppedDuplicateRows"] < 200


def test_stateless_stream_splits_skewed_city_across_partitions(spark, tmp_path):
    cities = spark.range(1000).selectExpr("id AS city", "id AS code")
    requests = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 7, id % 1000) AS city", "hash(id) AS request"
    )
    requests.write.parquet(str(tmp_path / "in"))
    with spark_settings(spark, LARGE_DATA_CONF):
        joined = (
            spark.readStream.schema(requests.schema)
            .parquet(str(tmp_path / "in"))
            .join(cities, "city", "left")
        )
        writer = joined.withColumn("task", F.spark_partition_id()).writeStream.format(
            "parquet"
        )
        catch_up(writer.option("path", str(tmp_path / "out")), str(tmp_path))
    assert (
        spark.read.parquet(str(tmp_path / "out"))
        .where("city = 7")
        .select("task")
        .distinct()
        .count()
        > 1
    )


def test_page_deduplication_does_not_shuffle_cards(spark, awkward_dir):
    assert (
        _get_final_plan_shuffles(collection.extract_listing_cards(spark, awkward_dir))
        == []
    )

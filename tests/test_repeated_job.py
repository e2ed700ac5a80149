"""Tests for RepeatedJob, which reruns one Spark job with different arguments."""

from concurrent.futures import ThreadPoolExecutor
from operator import mul, truediv

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import Accumulator

from rentlens.models.repeated_job import RepeatedJob
from rentlens.runtime import ship_package


@pytest.fixture
def items(spark):
    """Return an RDD of three items in five partitions, so that two partitions are empty."""
    ship_package(spark)
    return spark.sparkContext.parallelize([1, 2, 3], 5)


def test_concurrent_jobs_have_isolated_results(items):
    def compute_products(factors):
        job = RepeatedJob(items, mul)
        return [job.run(factor) for factor in factors]

    with ThreadPoolExecutor(2) as pool:
        first_results, second_results = pool.map(
            compute_products, [range(5), range(5, 10)]
        )
    assert first_results + second_results == [
        [factor, 2 * factor, 3 * factor] for factor in range(10)
    ]


def test_duplicate_and_stale_accumulator_updates_do_not_affect_results(
    items, monkeypatch
):
    original_add, updates = Accumulator.add, []

    def add_and_replay_updates(accumulator, update):
        updates.append(update)
        for replayed_update in [update, *reversed(updates)]:
            original_add(accumulator, replayed_update)

    monkeypatch.setattr(Accumulator, "add", add_and_replay_updates)
    job = RepeatedJob(items, mul)
    assert [job.run(2), job.run(10)] == [[2, 4, 6], [10, 20, 30]]
    assert len(updates) == 10


def test_missing_result_raises(items, monkeypatch):
    monkeypatch.setattr(Accumulator, "add", lambda *_: None)
    with pytest.raises(RuntimeError, match="did not arrive"):
        RepeatedJob(items, mul).run(2)


def test_failed_run_raises_and_does_not_affect_next_run(items):
    job = RepeatedJob(items, truediv)
    with pytest.raises(Py4JJavaError, match="ZeroDivisionError"):
        job.run(0)
    assert job.run(2) == [0.5, 1, 1.5]


def test_first_run_materializes_pending_checkpoint(items):
    items.checkpoint()
    job = RepeatedJob(items, mul, checkpoint_due=True)
    assert job.run(2) == [2, 4, 6] and items.isCheckpointed()
    assert job.run(3) == [3, 6, 9]

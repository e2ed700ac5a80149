"""Run a short Spark job repeatedly over the same cached partitions, with a different argument each time.

Each run computes for only a few milliseconds. With ``mapPartitions(...).collect()``, far more time is spent defining
a new RDD and re-inspecting the same bytecode. Here the RDD is defined once and run by an asynchronous action, which
has much less bytecode to inspect. The argument is passed as a Spark local property, and results are returned through
an accumulator.
"""

from __future__ import annotations

import gc
import pickle
import threading
import zlib
from base64 import b64decode, b64encode
from collections.abc import Callable, Iterable
from functools import cache, partial

import numpy as np
from pyspark import RDD, Accumulator, AccumulatorParam, TaskContext

_ARGUMENT_PROPERTY = "rentlens.job.argument"

# PySpark's accumulator ID assignment is not thread-safe, and models are fitted concurrently.
_NUMBERING_LOCK = threading.Lock()


class RepeatedJob:
    """Computes ``function(item, argument)`` for all ``items`` on the executors. Arguments and results must be small.

    Set ``checkpoint_due`` if ``items`` has a pending checkpoint, because only a blocking action writes it.
    """

    def __init__(
        self, items: RDD, function: Callable, checkpoint_due: bool = False
    ) -> None:
        self._context = items.context
        self._checkpoint_due = checkpoint_due
        self._run_no = 0
        with _NUMBERING_LOCK:
            self._results = self._context.accumulator({}, _DictAccumulatorParam())
        task_rdd = items.mapPartitionsWithIndex(
            partial(_run_task, function, self._results)
        )
        # Asynchronous actions are only available on the Java RDD.
        self._tasks = task_rdd._jrdd
        self._n_tasks = task_rdd.getNumPartitions()

    def run(self, argument: object) -> list:
        """Run the job and return the results in item order. Results of re-executed tasks are deduplicated."""
        self._run_no += 1
        payload = zlib.compress(pickle.dumps((self._run_no, argument)), 1)
        self._context.setLocalProperty(_ARGUMENT_PROPERTY, b64encode(payload).decode())
        try:
            if self._checkpoint_due and self._run_no == 1:
                self._tasks.count()
            else:
                self._tasks.countAsync().get()
        finally:
            self._context.setLocalProperty(_ARGUMENT_PROPERTY, None)
        task_results, self._results.value = self._results.value, {}
        keys = [(self._run_no, partition) for partition in range(self._n_tasks)]
        if not all(key in task_results for key in keys):
            raise RuntimeError("the result of a finished task did not arrive")
        return [result for key in keys for result in task_results[key]]


class _DictAccumulatorParam(AccumulatorParam):
    def zero(self, value: dict) -> dict:
        return {}

    def addInPlace(self, value1: dict, value2: dict) -> dict:
        value1.update(value2)
        return value1


def _run_task(
    function: Callable, results: Accumulator, partition: int, items: Iterable
) -> list:
    _prepare_worker()
    run_no, argument = pickle.loads(
        zlib.decompress(
            b64decode(TaskContext.get().getLocalProperty(_ARGUMENT_PROPERTY))
        )
    )
    results.add({(run_no, partition): [function(item, argument) for item in items]})
    return []


@cache
def _prepare_worker() -> None:
    """Reduce a worker's GC and memory allocation overhead, each of which costs as much as a short task.

    The worker runs garbage collection after every task; freezing excludes its loaded modules from those scans. Its
    allocator also returns freed arrays to the OS and faults them back in page by page, until it has freed one large
    allocation.
    """
    gc.freeze()
    np.empty(30 * 2**20, np.uint8)

"""Helpers for simulating executor loss mid-run on a local Spark session."""

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import assert_same_rows

_POLL_SECONDS = 0.002
_MAX_ATTEMPTS = 8


def assert_recovers_from_executor_loss(
    spark: SparkSession, job: Callable[[], DataFrame], every_jobs: int = 1
) -> None:
    """Assert that `job` returns the same rows with and without executor loss."""
    assert_same_rows(
        run_with_executor_loss(spark, lambda: job().toArrow(), every_jobs), job()
    )


def run_with_executor_loss[T](
    spark: SparkSession,
    action: Callable[[], T],
    every_jobs: int = 1,
    by_stage: bool = False,
) -> T:
    """Return the result of `action`, dropping all shuffle output and cached blocks every `every_jobs` Spark jobs.

    If no task needed the lost data, recovery was not exercised and the run is retried.
    Set `by_stage` to count stages instead when the action is a single job, such as a micro-batch.
    """
    tracker = spark.sparkContext.statusTracker()
    get_job_count = spark._jsc.sc().dagScheduler().numTotalJobs
    progress = (
        (lambda: max(tracker.getActiveStageIds(), default=0))
        if by_stage
        else get_job_count
    )
    initial_failures = _count_failed_tasks(spark)
    for attempt in range(_MAX_ATTEMPTS):
        with _simulate_executor_loss(spark, progress, max(1, every_jobs - attempt)):
            result = action()
        if _count_failed_tasks(spark) > initial_failures:
            return result
    raise AssertionError("no task missed the lost data")


@contextmanager
def _simulate_executor_loss(
    spark: SparkSession, progress: Callable[[], int], every: int
):
    """Repeatedly report the worker as lost and drop cached blocks, so Spark recovers as it would on a cluster."""
    context = spark._jsc.sc()
    stop_event = threading.Event()
    scheduler = context.dagScheduler()
    block_manager = context.env().blockManager()
    host = block_manager.blockManagerId().host()

    def inject_failures() -> None:
        next_failure_at = progress() + every
        while not stop_event.wait(_POLL_SECONDS):
            if (current := progress()) >= next_failure_at:
                scheduler.workerRemoved("worker", host, "lost by the test")
                for rdd_id in spark._jsc.getPersistentRDDs():
                    block_manager.master().removeRdd(rdd_id, False)
                next_failure_at = current + every

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    future.result()


def _count_failed_tasks(spark: SparkSession) -> int:
    context = spark._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").failedTasks()

"""Spark session setup and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only: results don't depend on these settings.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default codegen cache is too small to reuse all stages across loads or micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a year of partitions for a few forms is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tieout").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def map_in_parallel(
    job: Callable[[Item], Result], items: Iterable[Item], at_once: int = 8
) -> list[Result]:
    """Run one job per item in a thread pool, so that small jobs don't leave the cluster idle.

    Waits for all jobs to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [_submit_job(pool, job, item) for item in items]
    return [future.result() for future in futures]


def run_in_parallel(*jobs: Callable[[], Result]) -> list[Result]:
    """Run the given jobs concurrently using ``map_in_parallel``."""
    return map_in_parallel(lambda job: job(), jobs)


@contextmanager
def meanwhile(job: Callable[[], Result]) -> Iterator[Future[Result]]:
    """Run a job in a background thread and wait for it when the ``with`` block exits."""
    with ThreadPoolExecutor(1) as pool:
        yield _submit_job(pool, job)


def _submit_job(
    pool: ThreadPoolExecutor, job: Callable[..., Result], *args
) -> Future[Result]:
    """Submit a job with its own copy of the caller's job group and other local properties."""
    thread_target = inheritable_thread_target(SparkSession.active())(job)
    return pool.submit(copy_context().run, thread_target, *args)

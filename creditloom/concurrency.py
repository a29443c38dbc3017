"""Helpers for submitting independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS_CONF_KEY = "spark.creditloom.concurrentJobs"
DEFAULT_CONCURRENT_JOBS = 12

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply an action that runs Spark jobs to each item in a thread pool, and return the results in input order.

    The jobs inherit the caller's job group, scheduler pool and scratch scope. The first failure is re-raised,
    and tasks that have not started by then are cancelled.
    """
    max_workers = int(
        spark.conf.get(CONCURRENT_JOBS_CONF_KEY, str(DEFAULT_CONCURRENT_JOBS))
    )
    pool = ThreadPoolExecutor(max_workers)
    try:
        # Wrap the action per item so that each thread gets its own copy of the caller's Spark local properties.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument callables with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)

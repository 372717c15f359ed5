"""Submit independent Spark jobs concurrently, so small jobs can use the task slots that large jobs leave idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 16


def parallel_map[Item, Result](
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> dict[Item, Result]:
    """Run ``job`` on each item in a thread pool under the caller's job group, and return the results keyed by item."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap per item so each gets its own copy of the local properties, which Spark mutates during a query.
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run distinct jobs concurrently and return their results in argument order."""
    return list(parallel_map(spark, lambda job: job(), jobs).values())

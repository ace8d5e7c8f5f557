"""Run independent writes concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *tasks: Callable[[], object]) -> None:
    """Submit each task's Spark jobs from a separate thread so that small stages can overlap.

    Waits for all tasks to finish, even if one raises an exception.
    """
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    for future in futures:
        future.result()

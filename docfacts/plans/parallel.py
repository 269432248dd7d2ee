"""Submit independent Spark jobs concurrently, so straggler tasks do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run the actions concurrently and return their results. Errors propagate only after all finish."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

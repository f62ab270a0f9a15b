"""Run independent Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


class SparkActionPool(ThreadPoolExecutor):
    """A thread pool whose Spark jobs inherit the caller's job group and scheduler pool."""

    def __init__(self, spark: SparkSession, size: int = 8):
        super().__init__(max_workers=max(size, 1))
        self._spark = spark

    def start(self, action: Callable[..., Any], *args: Any) -> Future:
        """Submit an action to run in the background and return its future."""
        return self.submit(inheritable_thread_target(self._spark)(action), *args)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run the actions concurrently and return their results, raising any error only after all finish.

    This keeps executors busy during any one action's stragglers and small stages.
    """
    with SparkActionPool(spark, len(actions)) as pool:
        futures = [pool.start(action) for action in actions]
    return [future.result() for future in futures]

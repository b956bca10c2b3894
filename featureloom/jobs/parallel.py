"""Run independent Spark jobs concurrently to make use of otherwise idle cores."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run ``steps`` in threads and return their results. All steps finish before the first failure is raised.

    Their Spark jobs inherit the caller's job group, so cancelling the group or stopping a stream cancels them too.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]

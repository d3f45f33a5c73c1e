"""Run a job's independent Spark actions concurrently, so small ones can use idle cores."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run ``actions`` concurrently and return their results in input order.

    All actions finish before any error is raised. They inherit the caller's job group and tags,
    so cancelling those cancels them too. They also share the caller's scope for scratch tables.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]

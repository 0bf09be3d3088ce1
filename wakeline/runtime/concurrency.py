"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_Result = TypeVar("_Result")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], _Result]
) -> list[_Result]:
    """Run the actions concurrently and return their results in argument order.

    This lets one action use the cores left idle by another's final tasks. The actions inherit the
    caller's job group, tags and context variables. If an action fails, its exception is raised after
    all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]

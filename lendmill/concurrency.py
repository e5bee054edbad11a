"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[Result](
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run a small number of actions concurrently and return their results in submission order.

    Spark runs a thread's actions sequentially, leaving the cluster underutilized during small stages and straggler
    tasks. Exceptions are raised only after all actions finish, so no in-flight write can overlap with a rerun.
    """
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each of a small number of items using ``run_concurrently``."""
    return run_concurrently(spark, *(partial(action, item) for item in items))

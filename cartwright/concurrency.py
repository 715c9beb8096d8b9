"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from operator import call

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply `action` to the items concurrently so that small jobs do not leave the cluster idle.

    Each call inherits the caller's job group and scheduler pool. If a call fails, its exception
    is raised after the other calls finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_pipelined[Item](
    spark: SparkSession, steps: Sequence[Callable[[Item], None]], items: Sequence[Item]
) -> None:
    """Run each item through `steps` in order, overlapping the steps of consecutive items."""
    for cycle in range(len(items) + len(steps) - 1):
        ready_calls = [
            partial(step, items[cycle - step_index])
            for step_index, step in enumerate(steps)
            if 0 <= cycle - step_index < len(items)
        ]
        run_concurrently(spark, call, ready_calls)

"""Run independent Spark jobs concurrently, so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def start(spark: SparkSession, job: Callable[[], Any]) -> Future:
    """Start a job in a dedicated thread and return its future.

    It inherits the caller's job group and tags, so cancelling the caller cancels it too.
    """
    pool = ThreadPoolExecutor(max_workers=1)
    future = pool.submit(inheritable_thread_target(spark)(job))
    pool.shutdown(wait=False)
    return future


def wait_for_all(futures: Sequence[Future]) -> list[Any]:
    """Return the futures' results in order. A failure is raised only after all have finished."""
    wait(futures)
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run all jobs concurrently and return their results in order."""
    return wait_for_all([start(spark, job) for job in jobs])

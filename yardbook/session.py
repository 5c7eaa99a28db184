"""Spark session setup for the CLI, and helpers for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
MAX_OPEN_FILES = 64

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def build_session(app_name: str = "yardbook") -> SparkSession:
    """Return the active session, or create one. Master and resources come from ``spark-submit``."""
    return SparkSession.getActiveSession() or (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        # Let export tasks keep one file open per season instead of sorting rows by season.
        .config(_OPEN_FILES_SETTING, MAX_OPEN_FILES)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous = spark.conf.get(key)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def allow_unsorted_writes(spark: SparkSession) -> None:
    """Enable concurrent output writers, so tasks keep one file open per output partition.

    By default a task sorts its rows by the partition columns, spilling them all to disk once they
    exceed its memory. An existing writer limit is preserved. The setting is never reverted, as
    that would fail any write that another thread has already planned without a sort.
    """
    if int(spark.conf.get(_OPEN_FILES_SETTING)) == 0:
        spark.conf.set(_OPEN_FILES_SETTING, MAX_OPEN_FILES)


def clone_session(spark: SparkSession, overrides: Mapping[str, object]) -> SparkSession:
    """Create a session with the config of ``spark`` plus ``overrides`` isolated from other jobs."""
    session = spark.newSession()
    for key, value in (spark.conf.getAll | dict(overrides)).items():
        if session.conf.isModifiable(key):
            session.conf.set(key, str(value))
    return session


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item on a thread pool and return the results in input order.

    The threads inherit the caller's job group and scheduler pool, so cancellation still works.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def process_work_queue(
    spark: SparkSession, action: Callable[[Item], Iterable[Item]], items: Iterable[Item]
) -> None:
    """Like :func:`map_concurrently`, but for an action that returns follow-up work items.

    Follow-up items are submitted immediately, without waiting for running actions to finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:

        def submit_all(items: Iterable[Item]) -> set:
            return {
                pool.submit(inheritable_thread_target(spark)(action), item)
                for item in items
            }

        running = submit_all(items)
        while running:
            finished, running = wait(running, return_when=FIRST_COMPLETED)
            running |= submit_all(
                item for future in finished for item in future.result()
            )

"""Timeouts for the Spark jobs run within a block of code."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import SparkSession

# The limit is 12 hours, but elapsed time is rounded to the nearest 0.1 hour, so it expires at 11h57m.
RUN_DEADLINE = timedelta(hours=11, minutes=57)

_TAG_PREFIX = "deadline-"
_CANCEL_INTERVAL_SECONDS = 0.5


class DeadlineReached(TimeoutError):
    """Raised when a block exceeds its time limit and cancellation is enabled."""


@contextmanager
def deadline(
    spark: SparkSession,
    limit: timedelta,
    on_reached: Callable[[], None],
    cancel: bool = False,
) -> Iterator[None]:
    """Call `on_reached` from a background thread if the block is still running after `limit`.

    By default the block keeps running. If `cancel` is set, its Spark jobs are cancelled and
    `DeadlineReached` is raised; jobs from other threads in the same application are unaffected.
    """
    sc = spark.sparkContext
    tag = _TAG_PREFIX + uuid.uuid4().hex
    finished = threading.Event()

    def monitor_deadline() -> bool:
        if finished.wait(limit.total_seconds()):
            return False
        try:
            on_reached()
        finally:
            while cancel and not finished.is_set():
                sc.cancelJobsWithTag(tag)
                finished.wait(_CANCEL_INTERVAL_SECONDS)
        return True

    with ThreadPoolExecutor(1) as pool:
        sc.addJobTag(tag)
        timeout_future = pool.submit(monitor_deadline)
        try:
            yield
        finally:
            finished.set()
            sc.removeJobTag(tag)
            if timeout_future.result() and cancel:
                raise DeadlineReached(f"stopped at the time limit of {limit}")


@contextmanager
def exempt_from_deadlines(spark: SparkSession) -> Iterator[None]:
    """Exempt the block's Spark jobs from cancellation by any enclosing deadline."""
    sc = spark.sparkContext
    tags = [tag for tag in sc.getJobTags() if tag.startswith(_TAG_PREFIX)]
    for tag in tags:
        sc.removeJobTag(tag)
    try:
        yield
    finally:
        for tag in tags:
            sc.addJobTag(tag)

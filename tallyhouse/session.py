"""Spark session setup and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Submits a function and its arguments to a background thread.
SubmitFn = Callable[..., Future]

_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 24
_writing_sessions: list[SparkSession] = []
_overridden_sessions: list[SparkSession] = []
_SESSION_CONF_LOCK = Lock()


def session_builder(app_name: str = "tallyhouse") -> SparkSession.Builder:
    """Return a builder with the config the jobs require; the caller sets master and resources.

    ANSI mode makes numeric overflow fail the job instead of producing null. Adaptive query
    execution sizes shuffle partitions and splits skewed ones. The larger codegen cache lets a
    stream reuse generated code across micro-batches.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers so that partitioned writes avoid sorting and spilling.

    The setting must not change during a write, so it is reset only when the last context exits.
    """
    with _SESSION_CONF_LOCK:
        if spark.conf.get(_MAX_WRITERS_SETTING, None) is None:
            spark.conf.set(_MAX_WRITERS_SETTING, _MAX_CONCURRENT_WRITERS)
            _overridden_sessions.append(spark)
        _writing_sessions.append(spark)
    try:
        yield
    finally:
        with _SESSION_CONF_LOCK:
            _writing_sessions.remove(spark)
            while _overridden_sessions and not _writing_sessions:
                _overridden_sessions.pop().conf.unset(_MAX_WRITERS_SETTING)


@contextmanager
def background_jobs(spark: SparkSession, count: int) -> Iterator[SubmitFn]:
    """Yield a submit function that runs up to ``count`` jobs concurrently; wait for all on exit."""
    with ThreadPoolExecutor(max_workers=max(count, 1)) as pool:
        yield lambda job, *args: pool.submit(
            inheritable_thread_target(spark)(job), *args
        )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on a few items, one thread each, so straggler tasks do not block other jobs."""
    items = list(items)
    with background_jobs(spark, len(items)) as submit:
        futures = [submit(job, item) for item in items]
    return [future.result() for future in futures]

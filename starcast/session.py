"""Helpers for building and configuring a Spark session and sharing it between threads."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 9

# The limit lies between the column counts of the feature tables and the wider design matrix.
CODEGEN_MAX_FIELDS_SETTING = "spark.sql.codegen.maxFields"
CODEGEN_MAX_FIELDS = 40


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session for the CLI and tests. Cluster sizing is left to ``spark-submit``."""
    builder = (
        SparkSession.builder.appName("starcast")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(conf or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_storage_memory_bytes(spark: SparkSession) -> int:
    """Return the application's total storage memory for caching, in bytes."""
    memory_statuses = (
        spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().toList()
    )
    return sum(
        memory_statuses.apply(index)._1() for index in range(memory_statuses.size())
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def wide_steps_apart(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable whole-stage codegen for wide rows, where it generates long, slow methods.

    An existing limit is left unchanged, so contexts can nest or overlap without leaking the setting.
    """
    if spark.conf.get(CODEGEN_MAX_FIELDS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(CODEGEN_MAX_FIELDS_SETTING, CODEGEN_MAX_FIELDS)
    try:
        yield
    finally:
        spark.conf.unset(CODEGEN_MAX_FIELDS_SETTING)


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Any]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    Each inherits the caller's job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

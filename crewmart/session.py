"""Spark session configuration and execution helpers for the jobs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A cycle runs a few hundred small stages. Cache their generated code for the next cycle.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # No session adds its own classes, so avoid remote class lookups during code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # A pointer marks a directory as complete, so _SUCCESS files are unnecessary.
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Matches the number of files Spark assigns to one scan task by default.
_OPEN_FILES_PER_TASK = 32


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    merged = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("crewmart").config(map=merged).getOrCreate()


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Make Spark keep the last value of a duplicate JSON key instead of rejecting the document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


@contextmanager
def unsorted_partition_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers to avoid the sort before a partitioned write.

    If the session already sets a writer limit, it is left unchanged.
    """
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    if spark.conf.get(config_key, None) is not None:
        yield
        return
    spark.conf.set(config_key, _OPEN_FILES_PER_TASK)
    try:
        yield
    finally:
        spark.conf.unset(config_key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so small Spark jobs use capacity large ones leave idle.

    Steps inherit the caller's job group and context. Results are returned in step order. If a
    step fails, its exception is raised after all steps have finished.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        wrapped_steps = map(inheritable_thread_target(spark), steps)
        futures = [pool.submit(copy_context().run, step) for step in wrapped_steps]
    return [future.result() for future in futures]

"""Helpers for creating and working with Spark sessions."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings do not affect query results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def create_session_builder(name: str = "oddhours") -> SparkSession.Builder:
    """Return a builder with the recommended settings. Master, memory and partitions are left to the deployment."""
    return SparkSession.builder.appName(name).config(map=RECOMMENDED_SETTINGS)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    original_value = spark.conf.get(name)
    if value == original_value:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions, one thread each. Wait for all to finish before raising any failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

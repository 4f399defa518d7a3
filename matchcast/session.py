"""Spark session configuration and helpers for running jobs concurrently."""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key", bound=Hashable)
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile methods above this size, so Spark should split them up.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A single session needs no isolated class loader, which slows compilation of generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every Column doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "matchcast", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults, leaving the master to ``spark-submit``."""
    config = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per partition in a file scan."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group."""
    with ThreadPoolExecutor(max_workers) as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Run ``action`` concurrently for each key and return ``{key: action(key)}``."""
    keys = list(keys)
    return dict(
        zip(keys, run_concurrently(spark, *(partial(action, key) for key in keys)))
    )


def register_pickle_by_value(module_name: str) -> None:
    """Serialise a module's code with its tasks, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

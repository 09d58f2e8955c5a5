"""Spark session setup and job submission."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# These settings never affect results.
RECOMMENDED_SETTINGS = {
    # Let AQE split the skewed partition of a very large stay in every join.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reuse generated code across a job's stages, and avoid methods too large to JIT-compile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, extended or overridden by `settings`."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("stayline")
        .config(map=merged_settings)
        .getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not explicitly set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_storage_partition_count(spark: SparkSession) -> int:
    """Return the partition count for data stored by key, such as exports and streaming state.

    Spark cannot adapt this count to the data. It is the session's shuffle partition count if
    explicitly set, and is otherwise derived from the default parallelism.
    """
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    parallelism = spark.sparkContext.defaultParallelism
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is not None:
        return shuffle_partitions
    return parallelism if is_local(spark) else max(parallelism, shuffle_partitions)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that a small one does not leave executors idle.

    Returns their results in order. The jobs inherit the caller's job group, tags and scratch scope.
    """
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

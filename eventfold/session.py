"""SparkSession setup and configuration.

The library works with any session: results do not depend on the session time zone or ANSI mode,
and any setting that a job overrides is restored once the job has started.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Batches and triggers repeat the same plans, so cache generated code and share it between queries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
_MIN_BYTES_PER_PARTITION = 512 * 1024
_MAX_BYTES_PER_PARTITION = 64 * 1024 * 1024
_STARTUP_LOCK = threading.Lock()


def build_session(
    app_name: str = "eventfold",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply session settings for the duration of a block, then restore the previous values."""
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
def starting_with(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply settings to the streaming queries started within a block.

    Queries copy the session configuration at startup, so a lock serializes these blocks.
    """
    with _STARTUP_LOCK, session_settings(spark, settings):
        yield


def run_concurrently(
    spark: SparkSession,
    first_step: Callable[[], object],
    *other_steps: Callable[[], object],
) -> None:
    """Run independent steps concurrently so that small Spark jobs share the cluster, and wait for all to finish."""
    with ThreadPoolExecutor(len(other_steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in other_steps
        ]
        first_step()
        for future in futures:
            future.result()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(spark: SparkSession, input_bytes: int) -> int:
    """Estimate a partition count from the input size, for jobs that write one file per partition at every step."""
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(input_bytes / _MIN_BYTES_PER_PARTITION),
    )
    return max(2, parallelism, math.ceil(input_bytes / _MAX_BYTES_PER_PARTITION))


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")

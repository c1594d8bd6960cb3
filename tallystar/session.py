"""SparkSession setup and the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default of five times the median can narrowly miss a hot key with a third of the rows.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, which codegen can produce for the wide fact table.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Sales rows are four times wider when written than when shuffled, so during the fact table write
# a hot partition becomes a straggler well before its shuffle size would mark it as skewed.
FACT_WRITE_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("tallystar")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def _restore_settings_on_exit(
    spark: SparkSession, before: Mapping[str, str | None], settings: Mapping[str, str]
) -> Iterator[None]:
    for key in before:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    return _restore_settings_on_exit(
        spark, {key: spark.conf.get(key, None) for key in settings}, settings
    )


def temporary_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Apply settings like :func:`temporary_settings`, skipping any the user has overridden."""
    current = {key: spark.conf.get(key, None) for key in settings}
    overridable = {
        key: current[key]
        for key in current
        if current[key] in (None, SESSION_SETTINGS.get(key))
    }
    return _restore_settings_on_exit(spark, overridable, settings)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave cores idle.

    Results follow the order of ``actions``. Errors are raised only after all actions finish.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

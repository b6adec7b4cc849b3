"""Helpers for creating a Spark session and sharing it between jobs."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording each column's Python call site takes ten extra round trips to the JVM, per batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Cache generated code and share it across all streams to avoid recompiling on each batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}

# Per session and config key: the original value, followed by the active overrides.
_setting_histories: WeakKeyDictionary[SparkSession, dict[str, list]] = (
    WeakKeyDictionary()
)
_settings_lock = threading.Lock()


def build_session(
    app_name: str = "tillstream", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. Master, sizing and `spark.checkpoint.dir` come from the cluster."""
    conf = {**_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings within a block, restoring each one when its last override ends.

    Blocks may overlap in any order, as they do when jobs run concurrently.
    """
    with _settings_lock:
        histories = _setting_histories.setdefault(spark, {})
        for key, value in settings.items():
            histories.setdefault(key, [spark.conf.get(key, None)]).append(value)
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            for key, value in settings.items():
                original, *overrides = histories.pop(key)
                overrides.remove(value)
                if overrides:
                    histories[key] = [original, *overrides]
                _set_or_unset_conf(spark, key, overrides[-1] if overrides else original)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `action` with one thread per item. Meant for a few items, such as one write per table."""
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def _set_or_unset_conf(spark: SparkSession, key: str, value: str | None) -> None:
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)

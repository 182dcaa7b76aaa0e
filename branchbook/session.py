"""Spark session creation and configuration."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.app.name": "branchbook",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

BROADCAST_LIMIT_SETTING = "spark.branchbook.broadcastLimit"

_DEFAULT_BROADCAST_LIMIT = 256 << 20
# Building, sending and probing a broadcast table uses several times its measured size in heap memory.
_HEAP_PER_BROADCAST_BYTE = 32

_override_lock = Lock()
_override_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on them."""
    return SparkSession.builder.config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_auto_broadcast_threshold(spark: SparkSession) -> int:
    """Return Spark's automatic broadcast join threshold in bytes; negative if broadcasts are disabled."""
    return _get_size_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "10m")


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table broadcast to avoid shuffling a much larger one.

    Defaults to 256 MB, or less for small heaps. Set ``BROADCAST_LIMIT_SETTING`` to override it.
    """
    if get_auto_broadcast_threshold(spark) < 0:
        return -1
    memory_keys = ["spark.driver.memory"]
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        memory_keys.append("spark.executor.memory")
    min_heap_bytes = min(
        _get_size_setting(spark, key, "1g", plain_unit="m") for key in memory_keys
    )
    default = min(_DEFAULT_BROADCAST_LIMIT, min_heap_bytes // _HEAP_PER_BROADCAST_BYTE)
    return _get_size_setting(spark, BROADCAST_LIMIT_SETTING, str(default))


def _get_size_setting(
    spark: SparkSession, key: str, default: str, plain_unit: str = "b"
) -> int:
    """Read a size setting such as ``10m`` or ``8GB`` and convert it to bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([bkmgtp]?)b?", spark.conf.get(key, default).strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or plain_unit)


@contextmanager
def override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings. The last thread to exit restores the original values."""
    with _override_lock:
        for key, value in settings.items():
            if not _override_ref_counts[spark, key]:
                _original_settings[spark, key] = spark.conf.get(key, None)
            _override_ref_counts[spark, key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _override_lock:
            for key in settings:
                _override_ref_counts[spark, key] -= 1
                if _override_ref_counts[spark, key]:
                    continue
                del _override_ref_counts[spark, key]
                if (original_value := _original_settings.pop((spark, key))) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)


def run_concurrently(spark: SparkSession, *calls: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently and return the results in submission order."""
    with ThreadPoolExecutor(len(calls)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(call)) for call in calls
        ]
    return [future.result() for future in futures]

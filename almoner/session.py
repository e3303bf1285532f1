"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Whole-stage codegen fuses operators into one method, but the JVM does not JIT-compile methods over 8000 bytes.
# With this limit Spark falls back to smaller methods, which makes wide tables several times faster to prepare.
WIDE_ROW_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Even below that limit, a method that copies every grant column takes millions of rows of JIT warm-up, repeated
# in each job and on each executor. This setting restricts whole-stage codegen to operators with narrower rows.
GRANT_CODEGEN_CONF = {"spark.sql.codegen.maxFields": "40"}

# Grants take about 12x their on-disk size in memory. A task can sort an input split of this size without spilling.
SPLIT_BYTES = 16 * 2**20

# Performance tuning only; these settings never affect results.
TUNING_CONF = WIDE_ROW_CONF | {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the value passed to spark-submit applies."""
    builder = SparkSession.builder.appName("almoner").config(
        map={**TUNING_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_small_split_conf(spark: SparkSession) -> dict[str, str]:
    """Return config overrides that cap input splits at `SPLIT_BYTES`, omitting settings that are already low enough.

    The file open cost is scaled down with the split size; otherwise four tiny files would fill a partition.
    """
    limits = {
        "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
        "spark.sql.files.openCostInBytes": SPLIT_BYTES // 32,
    }
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    return {
        key: str(size)
        for key, size in limits.items()
        if parse_bytes(spark.conf.get(key)) > size
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Only changed values are restored on exit, so contexts may overlap."""
    previous = {
        key: old
        for key, new in settings.items()
        if (old := spark.conf.get(key, None)) != new
    }
    for key in previous:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that small jobs use the cores that large ones leave idle.

    Waits for all actions to finish, then returns their results or raises the first exception in submission order.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

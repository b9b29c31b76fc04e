"""Spark session setup. Results do not depend on the session's time zone or ANSI mode."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Read at session startup. A nightly run or a single micro-batch generates more classes than
# Spark's codegen cache holds by default, which would cause repeated recompilation.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Defaults, applied only when neither the cluster nor the caller has set a value.
_PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    merged_settings = _STARTUP_SETTINGS | dict(settings or {})
    builder = SparkSession.builder.appName("patronage").config(map=merged_settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _PREFERRED_SETTINGS.items():
        set_if_unset(spark, key, value)
    return spark


def set_if_unset(spark: SparkSession, key: str, value: str) -> None:
    """Set a runtime config option unless it is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


@contextmanager
def preferring(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a runtime config option for the duration of a block, unless it is already set."""
    is_unset = spark.conf.get(key, None) is None
    if is_unset:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores.

    All actions finish before the first failure is raised, so none keeps running in the background.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

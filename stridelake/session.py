"""Helpers for creating a Spark session, running concurrent jobs and shipping code to executors."""

import json
import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource

Result = TypeVar("Result")

# These settings reduce run time and scratch space usage without affecting results.
SPARK_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One import generates more classes than the default of 100, forcing a stream to recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_registered_sources: WeakKeyDictionary[SparkSession, set[type]] = WeakKeyDictionary()


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from the cluster config."""
    config = SPARK_CONFIG | (overrides or {})
    return SparkSession.builder.appName("stridelake").config(map=config).getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all jobs to finish, then returns their results or raises the first error in
    submission order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that they ship with the tasks that call them.

    Executors then need only NumPy and PyArrow, not an installed copy of this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def read_stream_from(
    spark: SparkSession, source: type[DataSource], ddl: str, settings: dict
) -> DataFrame:
    """Read a stream from one of this package's data sources, passing ``settings`` as JSON."""
    if source not in _registered_sources.setdefault(spark, set()):
        # Without this, a restarted stream from these sources stops after replaying its last batch.
        spark.conf.set("spark.sql.streaming.triggerAvailableNowWrapper.enabled", "true")
        spark.dataSource.register(source)
        _registered_sources[spark].add(source)
    return spark.readStream.load(
        None, source.name(), ddl, settings=json.dumps(settings)
    )

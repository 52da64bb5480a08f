"""Simulate executor loss in a local Spark session by dropping all shuffle output."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


def lose_shuffle_output(spark: SparkSession) -> None:
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Repeatedly drop shuffle output while the block runs, backing off so every job can finish."""
    stop_event = Event()

    def inject_failures() -> None:
        delay_seconds = 0.3
        while not stop_event.wait(delay_seconds):
            lose_shuffle_output(spark)
            delay_seconds *= 1.2

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    future.result()

"""Helpers for starting streaming queries and reading their output."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stridelake.sources.folders import is_local_mode

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# State never expires, so use RocksDB to keep it on disk instead of on the JVM heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Trigger:
    """Trigger and shuffle settings for a streaming query.

    ``every`` is a processing-time interval, such as "1 minute". If unset, the query processes the
    available data and stops. ``partitions`` overrides the session's shuffle partitions. A stateful
    query keeps its initial partition count, so choose it for the eventual state size rather than
    for the current cluster.
    """

    every: str | None = None
    partitions: int | None = None


AVAILABLE_NOW = Trigger()


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def caught_up(self) -> DataFrame:
        """Wait for an ``AVAILABLE_NOW`` query to process all its input, then read the table."""
        self.query.awaitTermination()
        return self.read()


def start(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, trigger: Trigger
) -> StreamingQuery:
    """Start a streaming query, or resume it from the checkpoint in ``output_dir``.

    Uses the RocksDB state store unless the session configures another provider.
    """
    defaults = dict(_STATE_STORE_CONFIG)
    overrides = {}
    if trigger.partitions:
        overrides[_SHUFFLE_PARTITIONS_KEY] = str(trigger.partitions)
    elif is_local_mode(spark):
        # Each batch commits every state partition, so the default 200 is too many for one machine.
        defaults[_SHUFFLE_PARTITIONS_KEY] = str(spark.sparkContext.defaultParallelism)
    original_conf = {name: spark.conf.get(name, None) for name in defaults | overrides}
    query_conf = {
        name: value for name, value in defaults.items() if original_conf[name] is None
    } | overrides
    trigger_options = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    # A query copies the session config on start, so the original values can be restored right away.
    for name, value in query_conf.items():
        spark.conf.set(name, value)
    try:
        return writer.trigger(**trigger_options).start(
            checkpointLocation=f"{output_dir}/checkpoint"
        )
    finally:
        for name in query_conf:
            if original_conf[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_conf[name])


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``process_batch``, which must be idempotent."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(stream_df.sparkSession, writer, output_dir, trigger)

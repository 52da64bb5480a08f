"""Sessionize out-of-order samples into continuous recording segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, try_divide, when

from stridelake.functions.dates import from_epoch_second
from stridelake.operators.blocks import BLOCK, so_far
from stridelake.operators.intervals import group_connected_intervals
from stridelake.operators.timeline import (
    BLOCK_SECONDS,
    MAX_GAP_SECONDS,
    time_ordered_window,
    assign_time_blocks,
)
from stridelake.schemas import ACTIVITY_KEY, RECORDS
from stridelake.sources.folders import checkpoint, new_scratch_path
from stridelake.sources.store import Store
from stridelake.sources.versions import KeyedTable
from stridelake.streaming.runner import (
    AVAILABLE_NOW,
    LiveTable,
    Trigger,
    for_each_batch,
)


def stream_recording_segments(
    records: DataFrame, output_dir: str, trigger: Trigger = AVAILABLE_NOW
) -> LiveTable:
    """Incrementally maintain each recording's segments, split at pauses.

    New samples can extend or merge segments but never split them, so the segments are the only
    state needed. Spark's session windows would either need a watermark, which drops late samples,
    or rewrite every segment in each batch.
    """
    table = KeyedTable(records.sparkSession, f"{output_dir}/table", ACTIVITY_KEY)

    def upsert_segments(batch_df: DataFrame, batch_id: int) -> None:
        partial_segments = checkpoint(_build_partial_segments(batch_df))
        if table.exists():
            partial_segments = partial_segments.unionByName(
                table.rows_of(partial_segments)
            )
        table.upsert(_merge_segments(partial_segments), batch_id)

    def read() -> DataFrame:
        return table.read().select(
            *ACTIVITY_KEY,
            from_epoch_second("start").alias("segment_start"),
            from_epoch_second("end").alias("segment_end"),
            "samples",
            try_divide("beats", "hr_samples").alias("avg_hr"),
            "max_speed",
        )

    samples = assign_time_blocks(records).select(
        *ACTIVITY_KEY, BLOCK, "second", "heart_rate", "speed"
    )
    return LiveTable(
        for_each_batch(samples, upsert_segments, output_dir, trigger), read
    )


def _build_partial_segments(samples: DataFrame) -> DataFrame:
    """Aggregate a micro-batch's samples into segments within each time block."""
    second = col("second")
    is_continuation = (
        second - lag(second).over(time_ordered_window()) <= MAX_GAP_SECONDS
    )
    return (
        samples.withColumn("start", when(is_continuation, None).otherwise(second))
        .withColumn("start", F.max("start").over(so_far(time_ordered_window())))
        .groupBy(*ACTIVITY_KEY, BLOCK, "start")
        .agg(
            F.max(second).alias("end"),
            count("*").alias("samples"),
            F.sum("heart_rate").alias("beats"),
            count("heart_rate").alias("hr_samples"),
            F.max("speed").alias("max_speed"),
        )
        .drop(BLOCK)
    )


def _merge_segments(partial_segments: DataFrame) -> DataFrame:
    """Merge segments that overlap or are not separated by a pause."""
    padded_segments = partial_segments.withColumn(
        "reach", col("end") + MAX_GAP_SECONDS + 1
    )
    return (
        group_connected_intervals(
            padded_segments, ACTIVITY_KEY, "start", "reach", BLOCK_SECONDS
        )
        .groupBy(*ACTIVITY_KEY, col("chain").alias("start"))
        .agg(
            F.max("end").alias("end"),
            *[F.sum(name).alias(name) for name in ("samples", "beats", "hr_samples")],
            F.max("max_speed").alias("max_speed"),
        )
    )


def query_stream_recording_segments(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stream the samples into a table of continuous recording segments."""
    records = Store(spark, store_dir).snapshot().stream(RECORDS)
    return stream_recording_segments(
        records, new_scratch_path(spark, "segments")
    ).caught_up()

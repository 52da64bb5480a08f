"""Detection of sustained intervals in heart-rate zones 3 to 5."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, when

from stridelake.functions.dates import from_epoch_second
from stridelake.functions.zones import HR_EDGES, MAX_HR
from stridelake.operators.blocks import (
    BLOCK,
    with_group_aggregates,
    highest,
    so_far,
    total,
)
from stridelake.operators.timeline import (
    BLOCK_SECONDS,
    MAX_GAP_SECONDS,
    time_ordered_window,
    time_block,
    assign_overlapping_time_blocks,
)
from stridelake.schemas import ACTIVITY_KEY
from stridelake.sources.folders import checkpoint
from stridelake.sources.store import Store

HARD_EFFORT_MIN_BPM = HR_EDGES[2] + 1
MIN_EFFORT_SECONDS = 60


def hard_effort_intervals(records: DataFrame) -> DataFrame:
    """Find continuous hard intervals of at least a minute and the recovery time between them.

    An out-of-range or null heart rate ends an interval, as does a pause. Samples are aggregated
    into intervals and numbered per block. Only the few partial intervals at block boundaries and
    one summary row per block are shuffled by activity.
    """
    start = col("start")
    end = col("end")
    partition_cols = [*ACTIVITY_KEY, "inside_block"]
    intervals = checkpoint(
        _find_block_intervals(records)
        .withColumn(
            "start",
            F.max(start).over(so_far(Window.partitionBy(*partition_cols).orderBy(end))),
        )
        .groupBy(*partition_cols, "start")
        .agg(
            F.max(end).alias("end"),
            F.sum("samples").alias("samples"),
            F.sum("beats").alias("beats"),
            F.max("max_hr").alias("max_hr"),
        )
        .filter(end - start >= MIN_EFFORT_SECONDS)
        .withColumn(BLOCK, time_block("start"))
    )
    preceding_aggregates = {"earlier": total(lit(1)), "last_end": highest(end)}
    return with_group_aggregates(
        intervals, ACTIVITY_KEY, start, before=preceding_aggregates
    ).select(
        *ACTIVITY_KEY,
        (col("earlier") + 1).cast("int").alias("interval_number"),
        from_epoch_second("start").alias("start_time"),
        (end - start).alias("duration_s"),
        "samples",
        (col("beats") / col("samples")).alias("avg_hr"),
        "max_hr",
        (start - col("last_end")).alias("recovery_s"),
    )


def _find_block_intervals(records: DataFrame) -> DataFrame:
    """Find per-block intervals that meet the minimum duration or may span a block boundary.

    ``start`` is null for an interval that continues from the previous block, and
    ``inside_block`` is null for an interval at either boundary.
    """
    window = time_ordered_window()
    second = col("second")
    is_hard = col("heart_rate").between(HARD_EFFORT_MIN_BPM, MAX_HR)
    is_continuation = (
        second - lag(when(is_hard, second)).over(window) <= MAX_GAP_SECONDS
    )
    interval_start = when(is_continuation, None).when(is_hard & col("is_own"), second)
    may_continue = col("end") + MAX_GAP_SECONDS >= (col(BLOCK) + 1) * BLOCK_SECONDS
    is_at_boundary = col("start").isNull() | may_continue
    meets_min_duration = col("end") - col("start") >= MIN_EFFORT_SECONDS
    return (
        assign_overlapping_time_blocks(records, look_back=MAX_GAP_SECONDS)
        .withColumn("start", interval_start)
        .withColumn("start", F.max("start").over(so_far(window)))
        .filter(is_hard & col("is_own"))
        .groupBy(*ACTIVITY_KEY, BLOCK, "start")
        .agg(
            F.max(second).alias("end"),
            count("*").alias("samples"),
            F.sum("heart_rate").alias("beats"),
            F.max("heart_rate").alias("max_hr"),
        )
        .filter(is_at_boundary | meets_min_duration)
        .withColumn("inside_block", when(~is_at_boundary, col(BLOCK)))
    )


def query_hard_effort_intervals(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return sustained intervals in heart-rate zones 3 to 5 and the recovery time between them."""
    return hard_effort_intervals(Store(spark, store_dir).records)

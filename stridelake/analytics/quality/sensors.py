"""Detection of sensor dropouts, spikes and clock errors in recordings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    when,
    zeroifnull,
)

from stridelake.functions.numbers import speed_kmh
from stridelake.functions.zones import MAX_HR, MAX_RUNNING_KMH
from stridelake.operators.blocks import (
    BLOCK,
    block_summary_window,
    preceding_rows,
    so_far,
    block_window,
)
from stridelake.operators.timeline import assign_file_order_blocks
from stridelake.schemas import ACTIVITY_KEY
from stridelake.sources.store import Store

_COUNT_COLUMNS = ("samples", "missing_hr", "high_hr", "high_speed")
# Maps each violation count column to the source column that should be non-decreasing.
_MONOTONIC_CHECKS = {"distance_back": "distance", "time_back": "timestamp"}


def sensor_quality(records: DataFrame) -> DataFrame:
    """Count sensor faults per recording, in file order. A heart rate of null or 0 is a dropout.

    Each block of samples is aggregated independently. Faults that cross a block boundary are then
    detected from the per-block statistics.
    """
    summary_window = block_summary_window(ACTIVITY_KEY)
    offset = coalesce(F.sum("samples").over(preceding_rows(summary_window)), lit(0))
    last_hr_position = F.max(col("offset") + col("last_beat")).over(
        preceding_rows(summary_window)
    )
    preceding_dropout = col("offset") - coalesce(last_hr_position, lit(0))

    def add_boundary_violation(name: str, column: str) -> Column:
        has_decreased = col(f"first_{column}") < lag(f"last_{column}").over(
            summary_window
        )
        return col(name) + when(has_decreased, 1).otherwise(0)

    return (
        _compute_block_stats(records)
        .withColumn("offset", offset)
        .withColumns(
            {
                name: add_boundary_violation(name, column)
                for name, column in _MONOTONIC_CHECKS.items()
            }
        )
        .withColumn("opening_dropout", col("opening_dropout") + preceding_dropout)
        .groupBy(*ACTIVITY_KEY)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in (*_COUNT_COLUMNS, *_MONOTONIC_CHECKS)
            ],
            F.max(greatest("longest_dropout", "opening_dropout")).alias(
                "longest_dropout"
            ),
        )
    )


def _compute_block_stats(records: DataFrame) -> DataFrame:
    """Compute each block's counts, first and last values, and last heart-rate sample position."""
    window = block_window(ACTIVITY_KEY, "record_number")
    is_missing = zeroifnull("heart_rate") == 0
    decrease_flags = {
        name: col(c) < lag(c).over(window) for name, c in _MONOTONIC_CHECKS.items()
    }
    last_hr_position = F.max(when(~is_missing, col("position"))).over(so_far(window))
    return (
        assign_file_order_blocks(records)
        .withColumns(decrease_flags | {"position": row_number().over(window)})
        .withColumn("last_beat", last_hr_position)
        .groupBy(*ACTIVITY_KEY, BLOCK)
        .agg(
            count("*").alias("samples"),
            count_if(is_missing).alias("missing_hr"),
            count_if(col("heart_rate") > MAX_HR).alias("high_hr"),
            count_if(speed_kmh() >= MAX_RUNNING_KMH).alias("high_speed"),
            *[count_if(name).alias(name) for name in _MONOTONIC_CHECKS],
            *[
                min_by(c, "record_number").alias(f"first_{c}")
                for c in _MONOTONIC_CHECKS.values()
            ],
            *[
                max_by(c, "record_number").alias(f"last_{c}")
                for c in _MONOTONIC_CHECKS.values()
            ],
            count_if(col("last_beat").isNull()).alias("opening_dropout"),
            F.max(col("position") - col("last_beat")).alias("longest_dropout"),
            F.max("last_beat").alias("last_beat"),
        )
    )


def query_sensor_quality(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count each recording's dropouts, spikes and clock errors to identify unreliable metrics."""
    return sensor_quality(Store(spark, store_dir).records)

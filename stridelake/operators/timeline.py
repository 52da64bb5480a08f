"""Partitioning of recordings into blocks, by time or by file order.

A recording has at most one sample per second, so a block holds at most ``BLOCK_SECONDS`` rows
however long the recording is. Most workouts fit in one or two blocks.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, floor, lead, lit, when

from stridelake.functions.dates import epoch_second
from stridelake.operators.blocks import (
    BLOCK,
    split_into_overlapping_blocks,
    block_window,
)
from stridelake.operators.sizing import repartition_by_keys, estimate_partition_count
from stridelake.schemas import ACTIVITY_KEY

# Divides a day evenly, so that no block straddles two dates or two weeks.
BLOCK_SECONDS = 4 * 3600
DAY_SECONDS = 24 * 3600

# The size of blocks that follow file order instead of time.
RECORDS_PER_BLOCK = 16_384

# A longer gap between consecutive samples counts as a pause.
MAX_GAP_SECONDS = 30


def get_timed_samples(records: DataFrame) -> DataFrame:
    """Return the samples with a non-null timestamp, adding its epoch seconds as ``second``."""
    timestamped = records.filter(col("timestamp").isNotNull())
    return timestamped.withColumn("second", epoch_second("timestamp"))


def time_block(second_column: str = "second", width: int = BLOCK_SECONDS) -> Column:
    return floor(col(second_column) / width)


def assign_time_blocks(records: DataFrame, width: int = BLOCK_SECONDS) -> DataFrame:
    """Assign each timestamped sample to a block of ``width`` seconds."""
    return get_timed_samples(records).withColumn(BLOCK, time_block(width=width))


def assign_file_order_blocks(
    df: DataFrame, position_column: str = "record_number"
) -> DataFrame:
    """Assign every row, with or without a timestamp, to a block by its position in the file."""
    return df.withColumn(BLOCK, floor(col(position_column) / RECORDS_PER_BLOCK))


def assign_overlapping_time_blocks(
    records: DataFrame, *, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Assign timestamped samples to blocks that overlap adjacent blocks by the given seconds."""
    return split_into_overlapping_blocks(
        get_timed_samples(records),
        "second",
        BLOCK_SECONDS,
        look_back=look_back,
        look_ahead=look_ahead,
    )


def time_ordered_window() -> WindowSpec:
    """Return a window partitioned by activity and block, and ordered by time."""
    return block_window(ACTIVITY_KEY, "second")


def with_next_sample(
    records: DataFrame, *columns: str, by_time: bool = False
) -> DataFrame:
    """Return timestamped samples with ``gap`` (seconds to the next sample) and ``next_*`` values.

    The added columns are null on the last sample before a pause or the end of the recording.
    ``by_time`` clusters concurrent recordings so that their timestamps compress well when written.
    That costs an extra scan, but no extra shuffle.
    """
    samples = assign_overlapping_time_blocks(records, look_ahead=MAX_GAP_SECONDS)
    if by_time:
        keys = [BLOCK, "activity_id", "athlete_id"]
        num_partitions = estimate_partition_count(samples)
        samples = samples.repartitionByRange(
            *([num_partitions] if num_partitions else []), *keys
        )
        window = Window.partitionBy(*keys).orderBy("second")
    else:
        samples, window = (
            repartition_by_keys(samples, *ACTIVITY_KEY, BLOCK),
            time_ordered_window(),
        )
    gap = lead("second").over(window) - col("second")
    lead_columns = {"gap": gap} | {
        f"next_{name}": lead(name).over(window) for name in columns
    }
    is_continuous = col("gap") <= MAX_GAP_SECONDS
    return (
        samples.withColumns(lead_columns)
        .filter(time_block() == col(BLOCK))
        .withColumns({name: when(is_continuous, col(name)) for name in lead_columns})
    )


def sample_seconds() -> Column:
    """Return the duration of a ``with_next_sample`` row: its ``gap``, or one second if null."""
    return coalesce("gap", lit(1))

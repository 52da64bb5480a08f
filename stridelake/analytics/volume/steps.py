"""Distance deltas (steps) between consecutive samples.

An activity's samples are ordered by timestamp, nulls last, and then by record number. A sample's
delta is its cumulative distance minus the previous sample's: 0 for the first sample or if either
distance is null, and negative if the distance decreased.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    nanvl,
    pmod,
    row_number,
    struct,
    when,
    zeroifnull,
)

from stridelake.functions.dates import epoch_second, from_epoch_second, week_start
from stridelake.functions.numbers import speed_kmh, sum_or_zero
from stridelake.functions.zones import speed_zone
from stridelake.operators.blocks import (
    BLOCK,
    with_group_aggregates,
    last_value_aggregate,
    block_summary_window,
    block_window,
)
from stridelake.operators.sizing import repartition_by_keys
from stridelake.operators.timeline import BLOCK_SECONDS, time_block
from stridelake.schemas import ACTIVITY_KEY

# Epoch-second offset that sorts samples with a null timestamp after any real timestamp.
_NULL_TIMESTAMP_SENTINEL = 2**40


def assign_step_blocks(records: DataFrame) -> DataFrame:
    """Add the ``block`` and within-block ``position`` that order samples for computing deltas."""
    record_number = col("record_number").cast("bigint")
    second = coalesce(
        epoch_second("timestamp"), record_number + _NULL_TIMESTAMP_SENTINEL
    )
    position = pmod("second", BLOCK_SECONDS) * 2**32 + record_number
    with_second = records.withColumn("second", second)
    return with_second.withColumns({BLOCK: time_block(), "position": position}).drop(
        "second"
    )


def block_week() -> Column:
    """Return the Monday of a block's week, or null for blocks of samples without a timestamp."""
    block_start = col(BLOCK) * BLOCK_SECONDS
    return when(
        block_start < _NULL_TIMESTAMP_SENTINEL // 2,
        week_start(from_epoch_second(block_start)),
    )


def with_distance_deltas(records: DataFrame, activities: DataFrame) -> DataFrame:
    """Return the samples of the given activities with their distance delta as ``delta_m``."""
    distance = coalesce("distance", lit(float("nan")))
    with_previous = with_group_aggregates(
        assign_step_blocks(records),
        ACTIVITY_KEY,
        col("position"),
        before={"previous": last_value_aggregate(distance)},
        groups=activities.select(*ACTIVITY_KEY),
    )
    delta = zeroifnull(nanvl(distance - col("previous"), lit(0.0)))
    return with_previous.withColumn("delta_m", delta).drop(
        "previous", "position", BLOCK
    )


def sum_distance_by(samples: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``samples`` and sum deltas (``distance_m``) per block and ``group_cols``.

    Expects the output of ``assign_step_blocks``, which it reads and shuffles once. Deltas are summed
    within each block, then the boundary delta from the previous block's last distance is added.
    """
    sample_window = block_window(ACTIVITY_KEY, "position")
    block_totals = (
        repartition_by_keys(samples, *ACTIVITY_KEY, BLOCK)
        .withColumns(
            {
                "step": col("distance") - lag("distance").over(sample_window),
                "opening": when(row_number().over(sample_window) == 1, col("distance")),
            }
        )
        .groupBy(*ACTIVITY_KEY, BLOCK, *group_cols)
        .agg(
            count("*").alias("samples"),
            sum_or_zero("step").alias("inside"),
            F.max("opening").alias("opening"),
            F.max("position").alias("last_position"),
            max_by("distance", "position").alias("closing"),
        )
    )
    preceding_blocks = block_summary_window(ACTIVITY_KEY).rangeBetween(
        Window.unboundedPreceding, -1
    )
    previous_distance = max_by("closing", struct(BLOCK, "last_position")).over(
        preceding_blocks
    )
    distance = col("inside") + coalesce(col("opening") - previous_distance, lit(0.0))
    return block_totals.select(
        *ACTIVITY_KEY,
        block_week().alias("week_start"),
        *group_cols,
        "samples",
        distance.alias("distance_m"),
    )


def distance_by_speed_zone(records: DataFrame) -> DataFrame:
    """Sum distance per block, default speed ``zone`` and ``has_speed`` (non-null speed) flag."""
    group_cols = {
        "zone": speed_zone(speed_kmh()),
        "has_speed": col("speed").isNotNull(),
    }
    return sum_distance_by(
        assign_step_blocks(records).withColumns(group_cols), *group_cols
    )

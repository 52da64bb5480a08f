"""Group overlapping intervals with a sweep line rather than pairwise comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stridelake.operators.blocks import (
    BLOCK,
    join_block_summaries,
    block_summary_window,
    preceding_rows,
    block_window,
)
from stridelake.operators.timeline import time_block


def group_connected_intervals(
    df: DataFrame, keys: list[str], start_col: str, end_col: str, width: int
) -> DataFrame:
    """Add a group id, ``chain``: the earliest start among the key's intervals connected to each row.

    Intervals are numeric, non-empty and half-open: [``start_col``, ``end_col``). They are connected
    if they overlap, directly or transitively. Also adds the ``block`` of ``width`` units in which
    each interval starts.

    Intervals are first grouped within each block. A local group that starts before the intervals
    of earlier blocks have ended then inherits the id of the group still open from those blocks.
    """
    local_window = block_window(keys, start_col, end_col)
    summary_window = block_summary_window(keys)
    prev_max_end = F.max(end_col).over(preceding_rows(local_window))
    local_groups_df = (
        df.withColumn(BLOCK, time_block(start_col, width))
        .withColumn(
            "chain", when(col(start_col) < prev_max_end, None).otherwise(col(start_col))
        )
        .withColumn("chain", F.max("chain").over(local_window))
    )

    is_continuation = col("chain") < col("open_until")
    new_group_start = when(is_continuation, None).otherwise(col("chain"))
    open_groups_df = (
        local_groups_df.groupBy(*keys, BLOCK)
        .agg(F.max(end_col).alias("open_until"), F.max("chain").alias("chain"))
        .withColumn(
            "open_until", F.max("open_until").over(preceding_rows(summary_window))
        )
        .withColumn(
            "open_chain", F.max(new_group_start).over(preceding_rows(summary_window))
        )
        .drop("chain")
    )
    return (
        join_block_summaries(local_groups_df, open_groups_df, keys)
        .withColumn(
            "chain", when(is_continuation, col("open_chain")).otherwise(col("chain"))
        )
        .drop("open_until", "open_chain")
    )

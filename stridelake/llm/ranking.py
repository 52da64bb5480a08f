"""Assign row numbers in sort order within arbitrarily large groups."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright

# monotonically_increasing_id() stores the row number in this many bits, below the partition id.
_ROW_BITS = 33


def rank_within_groups(
    df: DataFrame,
    group_col: str,
    order_cols: list[str],
    stage: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the group's ``size``.

    Rows are range-partitioned, so a large group spans many tasks and the window only processes one
    count per group and partition. The rows are read twice. Group keys must not be null.
    """
    sorted_df = df.repartitionByRange(group_col, *order_cols).sortWithinPartitions(
        group_col, *order_cols
    )
    indexed_df = stage(sorted_df.withColumn("place", monotonically_increasing_id()))
    indexed_df = indexed_df.withColumn("part", shiftright("place", _ROW_BITS))
    group_window = Window.partitionBy(group_col)
    count = col("count")
    offset = F.sum(count).over(group_window.orderBy("part")) - count - col("first")
    partition_offsets = (
        indexed_df.groupBy(group_col, "part")
        .agg(F.count("*").alias("count"), F.min("place").alias("first"))
        .select(
            group_col,
            "part",
            offset.alias("shift"),
            F.sum(count).over(group_window).alias("size"),
        )
    )
    position = (col("place") + col("shift")).alias("position")
    return indexed_df.join(stage(partition_offsets), [group_col, "part"]).select(
        *df.columns, position, "size"
    )

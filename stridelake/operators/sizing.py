"""Shuffle partition counts that scale with the input, keeping the data per task bounded.

Spark sizes tasks by compressed bytes and never exceeds the session's shuffle partition count.
Samples compress so well that one task can get many millions of rows, which each sort must buffer.
"""

from pyspark.sql import DataFrame

# About a million samples in Parquet.
BYTES_PER_TASK = 12 << 20

_UNKNOWN_SIZE = 2**63 - 1


def estimate_partition_count(rows: DataFrame) -> int | None:
    """Estimate a partition count from the plan's largest source table, without running a job.

    Return None if one task per core is enough, in which case the choice is best left to Spark.
    """
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    sizes = {
        node.relation().sizeInBytes()
        for node in sources
        if node.nodeName() == "LogicalRelation"
    }
    num_partitions = -(-max(sizes - {_UNKNOWN_SIZE}, default=0) // BYTES_PER_TASK)
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return None
    # With fewer partitions than the session setting, a join would trigger another shuffle.
    return max(num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition large inputs so that a window or join on ``keys`` needs no further shuffle."""
    num_partitions = estimate_partition_count(rows)
    return rows.repartition(num_partitions, *keys) if num_partitions else rows

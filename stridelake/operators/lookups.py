"""Many-to-one joins for skewed data, where one hot key may hold a third of the rows.

The lookup side grows with the number of athletes, so it is broadcast only after a size check. If it
is too large, the skewed side is salted instead, and each lookup row is replicated only for the salt
values that occur with its key.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    struct,
    to_json,
    zeroifnull,
)

from stridelake.functions.dates import day_from_activity_id
from stridelake.operators.blocks import BLOCK, join_block_summaries
from stridelake.schemas import ATHLETE_KEY

_MIN_ROW_BYTES = 16


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_in_broadcast(rows: DataFrame) -> bool:
    """Return whether the JSON-serialised size of ``rows`` is within the broadcast threshold.

    Spark's own estimate comes from compressed files and is inaccurate after a filter or a join. If
    it exceeds the threshold, a row count runs first to rule out large tables without serialising them.
    """
    threshold = get_broadcast_threshold(rows.sparkSession)
    if threshold <= 0:
        return False
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if estimated_bytes > threshold and rows.count() * _MIN_ROW_BYTES > threshold:
        return False
    json_bytes = zeroifnull(F.sum(octet_length(to_json(struct("*")))))
    return rows.select(json_bytes).first()[0] <= threshold


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` fits the threshold. For joins that need no salted fallback."""
    return broadcast(rows) if fits_in_broadcast(rows) else rows


def broadcast_if_small_by_count(
    rows: DataFrame, row_count: int, row_bytes: int
) -> DataFrame:
    """Like ``broadcast_if_small``, but use a known row count and size bound to avoid a Spark job."""
    return (
        broadcast(rows)
        if row_count * row_bytes <= get_broadcast_threshold(rows.sparkSession)
        else rows
    )


def join_by_block(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Inner-join blocked rows to a lookup with one row per key; broadcast or salt by block."""
    if fits_in_broadcast(lookup):
        return rows.join(broadcast(lookup), keys)
    replicated_df = rows.select(*keys, BLOCK).distinct().join(lookup, keys)
    return join_block_summaries(rows, replicated_df, keys)


def left_join_salted(
    rows: DataFrame, lookup: DataFrame, keys: list[str], salt: Column
) -> DataFrame:
    """Left-join rows to a lookup with one row per key, salting if it is too large to broadcast."""
    if fits_in_broadcast(lookup):
        return rows.join(broadcast(lookup), keys, "left")
    salted_df = rows.withColumn("salt", salt)
    replicated_df = salted_df.select(*keys, "salt").distinct().join(lookup, keys)
    return salted_df.join(replicated_df, [*keys, "salt"], "left").drop("salt")


def with_athlete_columns(activities: DataFrame, athlete_df: DataFrame) -> DataFrame:
    """Left-join activities to a lookup with one row per athlete, salting by day if needed."""
    return left_join_salted(
        activities, athlete_df, ATHLETE_KEY, day_from_activity_id(col("activity_id"))
    )

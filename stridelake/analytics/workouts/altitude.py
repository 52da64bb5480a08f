"""Altitude profiles downsampled for charting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from stridelake.operators.blocks import BLOCK
from stridelake.operators.polyline import simplify_traces
from stridelake.operators.timeline import assign_time_blocks
from stridelake.schemas import ACTIVITY_KEY
from stridelake.sources.store import Store


def simplify_altitude_profile(
    records: DataFrame, tolerance_m: float = 2.0
) -> DataFrame:
    """Return the record numbers that approximate each altitude trace to within ``tolerance_m``."""
    points = assign_time_blocks(records.filter(col("altitude").isNotNull())).select(
        *ACTIVITY_KEY,
        BLOCK,
        col("second").cast("double").alias("x"),
        col("altitude").alias("y"),
        col("record_number").alias("id"),
    )
    return simplify_traces(points, ACTIVITY_KEY, tolerance_m).select(
        *ACTIVITY_KEY,
        "points",
        array_size("kept_ids").cast("bigint").alias("kept"),
        col("kept_ids").alias("kept_records"),
    )


def query_simplify_altitude_profile(spark: SparkSession, store_dir: str) -> DataFrame:
    """Downsample each activity's altitude trace for charting, with a two-metre tolerance."""
    return simplify_altitude_profile(Store(spark, store_dir).records)

"""Time weighting and resampling for watches that sample less than once per second."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, when

from stridelake.functions.dates import from_epoch_second
from stridelake.functions.zones import load_points
from stridelake.operators.timeline import sample_seconds, with_next_sample
from stridelake.schemas import ACTIVITY_KEY
from stridelake.sources.store import Store

FORWARD_FILLED_SENSORS = ("heart_rate", "cadence", "power")
INTERPOLATED_SENSORS = ("distance", "speed", "altitude")


def gap_aware_load(records: DataFrame) -> DataFrame:
    """Compute each activity's time-weighted load and its unweighted load (one second per sample).

    Each sample is weighted by the time until the next one. The last sample before a pause or the
    end of the recording counts as one second.
    """
    sample_duration = sample_seconds()
    return (
        with_next_sample(records)
        .withColumn("points", load_points())
        .groupBy(*ACTIVITY_KEY)
        .agg(
            F.sum(sample_duration).alias("recorded_s"),
            (F.sum(sample_duration * col("points")) / 60).alias("timed_ztrimp"),
            (F.sum("points") / 60).alias("counted_ztrimp"),
            count("heart_rate").alias("hr_samples"),
        )
        .filter(col("hr_samples") > 0)
        .drop("hr_samples")
    )


def resample_records(records: DataFrame) -> DataFrame:
    """Resample timestamped records to one row per second, leaving pauses unfilled.

    Heart rate, cadence and power are forward-filled; distance, speed and altitude are linearly
    interpolated.
    """
    offset = col("offset")

    def interpolate(sensor: str) -> Column:
        current = col(sensor)
        delta = col(f"next_{sensor}") - col(sensor)
        return when(offset == 0, current).otherwise(
            current + delta * offset / col("gap")
        )

    offsets = sequence(lit(0).cast("bigint"), sample_seconds() - 1)
    return (
        with_next_sample(records, *INTERPOLATED_SENSORS, by_time=True)
        .withColumn("offset", explode(offsets))
        .select(
            *ACTIVITY_KEY,
            from_epoch_second(col("second") + offset).alias("timestamp"),
            *FORWARD_FILLED_SENSORS,
            *[interpolate(sensor).alias(sensor) for sensor in INTERPOLATED_SENSORS],
            (offset > 0).alias("is_filled"),
        )
    )


def query_gap_aware_load(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each activity's load weighted by sample interval, alongside its unweighted load."""
    return gap_aware_load(Store(spark, store_dir).records)


def query_resample_records(spark: SparkSession, store_dir: str) -> DataFrame:
    """Resample every recording to one-second intervals, without filling pauses."""
    return resample_records(Store(spark, store_dir).records)

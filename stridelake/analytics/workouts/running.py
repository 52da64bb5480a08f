"""Running metrics that relate speed, heart rate and gradient."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, try_divide, when, zeroifnull

from stridelake.analytics.selection import filter_by_activities, filter_runs
from stridelake.functions.numbers import (
    KMH_PER_METRE_PER_SECOND,
    centimetres,
    clamp,
    speed_kmh,
)
from stridelake.functions.zones import (
    has_plausible_hr,
    hr_zone,
    is_running_speed,
    speed_zone,
)
from stridelake.operators.blocks import with_group_aggregates, total
from stridelake.operators.pruning import prune_by_activity_keys
from stridelake.operators.timeline import assign_time_blocks, with_next_sample
from stridelake.schemas import ACTIVITY_KEY, ATHLETE_KEY
from stridelake.sources.store import Store

MIN_DECOUPLING_SAMPLES = 60
MIN_STEP_CM = 100
MAX_GRADIENT_PCT = 20


def filter_moving_samples(records: DataFrame) -> DataFrame:
    """Keep samples that have both a plausible heart rate and a plausible running speed."""
    return records.filter(has_plausible_hr() & is_running_speed(speed_kmh()))


def aerobic_decoupling(activities: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each run's efficiency in metres per heartbeat, overall and for each half.

    ``retention`` is the ratio of second-half to first-half efficiency.
    """
    indexed_samples = with_group_aggregates(
        assign_time_blocks(
            filter_moving_samples(
                prune_by_activity_keys(records, filter_runs(activities))
            )
        ),
        ACTIVITY_KEY,
        col("second"),
        before={"earlier": total(lit(1))},
        overall={"samples": total(lit(1))},
        groups=filter_runs(activities).select(*ACTIVITY_KEY),
    )
    in_first_half = col("earlier") < floor(col("samples") / 2)

    def efficiency(condition: Column) -> Column:
        speed_sum, hr_sum = (
            F.sum(when(condition, col(name))) for name in ("speed", "heart_rate")
        )
        return 60 * speed_sum / hr_sum

    return (
        indexed_samples.filter(col("samples") >= MIN_DECOUPLING_SAMPLES)
        .groupBy(*ACTIVITY_KEY, "samples")
        .agg(
            efficiency(lit(True)).alias("efficiency"),
            efficiency(in_first_half).alias("first_half"),
            efficiency(~in_first_half).alias("second_half"),
        )
        .withColumn("retention", try_divide("second_half", "first_half"))
    )


def hr_speed_zone_matrix(activities: DataFrame, records: DataFrame) -> DataFrame:
    """Count each runner's samples by heart-rate zone and speed zone, using 0 for no zone."""
    zone_columns = {
        "hr_zone": hr_zone(col("heart_rate")),
        "speed_zone": speed_zone(speed_kmh()),
    }
    activity_counts = records.groupBy(
        *ACTIVITY_KEY,
        *[zeroifnull(zone).alias(name) for name, zone in zone_columns.items()]
    ).count()
    total_samples = F.sum("samples").over(Window.partitionBy(*ATHLETE_KEY))
    return (
        filter_by_activities(activity_counts, filter_runs(activities))
        .groupBy(*ATHLETE_KEY, *zone_columns)
        .agg(F.sum("count").alias("samples"))
        .withColumn("sample_share", col("samples") / total_samples)
    )


def speed_by_gradient(activities: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate each runner's distance, speed and heart rate into 1% gradient buckets.

    A step is a pair of consecutive samples at least a metre apart, with no pause between them.
    """
    samples = prune_by_activity_keys(records, filter_runs(activities)).withColumns(
        {
            "along": centimetres("distance"),
            "height": centimetres("altitude"),
            "bpm": when(has_plausible_hr(), col("heart_rate")),
        }
    )
    step_cm = col("next_along") - col("along")
    rise_cm = col("next_height") - col("height")
    gradient = floor(
        clamp(100 * rise_cm / step_cm, -MAX_GRADIENT_PCT, MAX_GRADIENT_PCT)
    )
    activity_totals = (
        with_next_sample(samples, "along", "height", "bpm")
        .filter((step_cm >= MIN_STEP_CM) & rise_cm.isNotNull())
        .groupBy(*ACTIVITY_KEY, gradient.cast("int").alias("gradient_pct"))
        .agg(
            count("*").alias("steps"),
            F.sum(step_cm).alias("centimetres"),
            F.sum("gap").alias("seconds"),
            F.sum("next_bpm").alias("beats"),
            count("next_bpm").alias("hr_samples"),
        )
    )
    metres = F.sum("centimetres") / 100
    return (
        filter_by_activities(activity_totals, filter_runs(activities))
        .groupBy(*ATHLETE_KEY, "gradient_pct")
        .agg(
            F.sum("steps").alias("step_count"),
            metres.alias("distance_m"),
            (KMH_PER_METRE_PER_SECOND * metres / F.sum("seconds")).alias("speed_kmh"),
            try_divide(F.sum("beats"), F.sum("hr_samples")).alias("avg_hr"),
        )
    )


def query_aerobic_decoupling(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each run's metres per heartbeat and its change from the first half to the second."""
    store = Store(spark, store_dir).snapshot()
    return aerobic_decoupling(store.activities, store.records)


def query_hr_speed_zone_matrix(spark: SparkSession, store_dir: str) -> DataFrame:
    """Cross-tabulate each runner's heart-rate and speed zones to show whether they agree."""
    store = Store(spark, store_dir).snapshot()
    return hr_speed_zone_matrix(store.activities, store.records)


def query_speed_by_gradient(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each runner's speed and heart rate by gradient to show the effect of hills."""
    store = Store(spark, store_dir).snapshot()
    return speed_by_gradient(store.activities, store.records)

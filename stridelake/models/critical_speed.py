"""Critical speed: the highest speed a runner can sustain without depleting anaerobic reserves.

For efforts of a few minutes or more, the distance a runner can cover is approximately linear in
time. The slope is the critical speed, and the intercept is the distance that can be run above that
speed before exhaustion (Monod and Scherrer, 1965; Hill, 1993). The model needs no heart rate data,
so it provides a reference for the speed zones of runners without that sensor.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    when,
)

from stridelake.analytics.selection import filter_runs
from stridelake.analytics.workouts.best_efforts import fastest_distances
from stridelake.functions.numbers import KMH_PER_METRE_PER_SECOND, centimetres
from stridelake.functions.zones import MAX_RUNNING_KMH
from stridelake.operators.blocks import (
    BLOCK,
    with_group_aggregates,
    last_value_aggregate,
    total,
)
from stridelake.operators.pruning import prune_by_activity_keys
from stridelake.operators.timeline import assign_time_blocks
from stridelake.schemas import ACTIVITY_KEY, ATHLETE_KEY
from stridelake.sources.folders import checkpoint
from stridelake.sources.store import Store

FITTED_DISTANCES_M = (800, 1500, 3000, 5000)
MIN_DISTANCES = 3


def fit_critical_speed(activities: DataFrame, records: DataFrame) -> DataFrame:
    """Regress distance on best time for each runner, excluding implausible distance jumps."""
    metres = col("target_m")
    seconds = col("best_seconds")
    cleaned_df = checkpoint(
        remove_distance_jumps(prune_by_activity_keys(records, filter_runs(activities)))
    )
    return (
        fastest_distances(activities, cleaned_df, FITTED_DISTANCES_M)
        .groupBy(*ATHLETE_KEY, metres)
        .agg(F.min(seconds).alias("best_seconds"))
        .groupBy(*ATHLETE_KEY)
        .agg(
            count("*").alias("distances"),
            (regr_slope(metres, seconds) * KMH_PER_METRE_PER_SECOND).alias(
                "critical_speed_kmh"
            ),
            regr_intercept(metres, seconds).alias("reserve_m"),
            regr_r2(metres, seconds).alias("r_squared"),
        )
        .filter((col("distances") >= MIN_DISTANCES) & (col("critical_speed_kmh") > 0))
    )


def remove_distance_jumps(records: DataFrame) -> DataFrame:
    """Recompute cumulative distance for timestamped samples, excluding implausibly fast deltas.

    Such a delta, positive or negative, indicates a lost GPS fix. It is set to zero, so it can only
    slow down the efforts that contain it and does not affect any others.
    """
    second = col("second")
    distance_cm = col("level")
    previous = col("previous")
    samples = assign_time_blocks(records.filter(col("distance").isNotNull()))
    samples = samples.withColumn("level", centimetres("distance"))
    lagged_df = with_group_aggregates(
        samples,
        ACTIVITY_KEY,
        second,
        before={"previous": last_value_aggregate(struct(second, distance_cm))},
    )
    delta_cm = distance_cm - previous.level
    delta_seconds = second - previous.second
    is_plausible = (
        F.abs(delta_cm) * KMH_PER_METRE_PER_SECOND
        < 100 * MAX_RUNNING_KMH * delta_seconds
    )
    delta_cm = when(is_plausible, delta_cm).otherwise(0).alias("step")
    deltas_df = checkpoint(
        lagged_df.select(*ACTIVITY_KEY, BLOCK, "timestamp", second, delta_cm)
    )
    cumulative_df = with_group_aggregates(
        deltas_df, ACTIVITY_KEY, second, before={"so_far": total(col("step"))}
    )
    distance = (col("so_far") + col("step")) / 100
    return cumulative_df.select(*ACTIVITY_KEY, "timestamp", distance.alias("distance"))


def query_critical_speed(spark: SparkSession, store_dir: str) -> DataFrame:
    """Estimate each runner's critical speed from best efforts, as a reference for speed zones."""
    store = Store(spark, store_dir).snapshot()
    return fit_critical_speed(store.activities, store.records)

"""Fastest times over standard distances within each run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stridelake.analytics.selection import filter_runs
from stridelake.functions.dates import from_epoch_second, day_from_activity_id
from stridelake.functions.numbers import centimetres
from stridelake.operators.blocks import BLOCK, with_group_aggregates, lowest
from stridelake.operators.fastest_rise import find_fastest_rises
from stridelake.operators.pruning import prune_by_activity_keys
from stridelake.operators.timeline import DAY_SECONDS, assign_time_blocks
from stridelake.schemas import ACTIVITY_KEY, ATHLETE_KEY
from stridelake.sources.folders import checkpoint
from stridelake.sources.store import Store

TARGETS_M = (400, 1000, 5000, 10_000)


def fastest_distances(
    activities: DataFrame, records: DataFrame, targets_m: tuple[int, ...] = TARGETS_M
) -> DataFrame:
    """Find the minimum elapsed time between two samples of a run at least ``target_m`` apart.

    Elapsed time includes pauses, distance need not be monotonic, and no interpolation is applied.
    """
    distance_samples = prune_by_activity_keys(records, filter_runs(activities)).filter(
        col("distance").isNotNull()
    )
    points = assign_time_blocks(distance_samples, DAY_SECONDS).withColumn(
        "level", centimetres("distance")
    )
    targets_cm = [100 * target for target in targets_m]
    return find_fastest_rises(
        points, ACTIVITY_KEY, targets_cm, filter_runs(activities).select(*ACTIVITY_KEY)
    ).select(
        *ACTIVITY_KEY,
        (col("amount") / 100).cast("int").alias("target_m"),
        col("seconds").alias("best_seconds"),
        from_epoch_second("start").alias("effort_start"),
    )


def best_efforts(activities: DataFrame, records: DataFrame) -> DataFrame:
    """Return ``fastest_distances``, flagging efforts that beat all of the athlete's earlier runs."""
    efforts = checkpoint(fastest_distances(activities, records))
    with_previous_best = with_group_aggregates(
        efforts.withColumn(BLOCK, day_from_activity_id(col("activity_id"))),
        [*ATHLETE_KEY, "target_m"],
        col("activity_id"),
        before={"to_beat": lowest(col("best_seconds"))},
    )
    is_personal_best = col("to_beat").isNull() | (col("best_seconds") < col("to_beat"))
    return with_previous_best.select(
        *efforts.columns, is_personal_best.alias("is_personal_best")
    )


def query_best_efforts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the fastest 400 m, 1 km, 5 km and 10 km within each run, flagging personal bests."""
    store = Store(spark, store_dir).snapshot()
    return best_efforts(store.activities, store.records)

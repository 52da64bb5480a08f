"""Weekly running volume by speed zone, computed from the samples.

Each distance delta is attributed to the speed zone and week of its later sample, so a run that
crosses midnight on Sunday is split between two weeks.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    desc_nulls_last,
    lit,
    posexplode,
    row_number,
    when,
)

from stridelake.analytics.profiles import usable
from stridelake.analytics.selection import filter_by_activities, filter_runs
from stridelake.analytics.volume.steps import (
    sum_distance_by,
    distance_by_speed_zone,
    assign_step_blocks,
    with_distance_deltas,
)
from stridelake.functions.dates import week_start
from stridelake.functions.labels import km_label
from stridelake.functions.numbers import speed_kmh, sum_or_zero
from stridelake.functions.zones import (
    SPEED_EDGES_KMH,
    ZONES,
    or_default,
    speed_zone,
    zone_name,
)
from stridelake.operators.lookups import join_by_block, with_athlete_columns
from stridelake.operators.pruning import prune_by_activity_keys
from stridelake.periods import DEFAULT_AS_OF
from stridelake.schemas import ACTIVITY_KEY, ATHLETE_KEY
from stridelake.sources.store import Store

ATHLETE_WEEK_KEYS = [*ATHLETE_KEY, "week_start"]
WEEKS_SHOWN = 10


def filter_recent_runs(
    activities: DataFrame, as_of: date, weeks: int = WEEKS_SHOWN
) -> DataFrame:
    """Return runs starting no earlier than ``weeks`` weeks before ``as_of``, with no upper bound."""
    cutoff = lit(as_of - timedelta(weeks=weeks)).cast("timestamp_ntz")
    return filter_runs(activities).filter(col("start_time_gmt") >= cutoff)


def running_samples(
    activities: DataFrame, records: DataFrame, as_of: date
) -> DataFrame:
    """Return every sample of recent runs with its week, speed zone and distance delta."""
    runs = filter_recent_runs(activities, as_of)
    return with_distance_deltas(prune_by_activity_keys(records, runs), runs).select(
        *ACTIVITY_KEY,
        "record_number",
        "timestamp",
        week_start("timestamp").alias("week_start"),
        speed_kmh().alias("speed_kmh"),
        speed_zone(speed_kmh()).alias("zone"),
        "delta_m",
    )


def weekly_volume_by_speed_zone(
    activities: DataFrame,
    records: DataFrame,
    as_of: date,
    weeks: int = WEEKS_SHOWN,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Sum distance in each of the five zones for each athlete's latest weeks with running samples.

    Athletes whose recent runs have no speed data are omitted to avoid an all-zero chart. If
    ``profiles`` is given, an athlete's valid speed zone boundaries override the defaults.
    """
    runs = filter_recent_runs(activities, as_of, weeks)
    if profiles is None:
        block_totals = filter_by_activities(
            distance_by_speed_zone(prune_by_activity_keys(records, runs)), runs
        )
    else:
        block_totals = _distance_by_profile_zone(runs, records, profiles)
    weekly = block_totals.groupBy(*ATHLETE_WEEK_KEYS).agg(
        _metres_per_zone(), bool_or("has_speed").alias("has_speed")
    )

    newest_first = Window.partitionBy(*ATHLETE_KEY).orderBy(
        desc_nulls_last("week_start")
    )
    all_weeks = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_shown = (row_number().over(newest_first) <= weeks) & F.max("has_speed").over(
        all_weeks
    )
    flagged = weekly.withColumn("is_shown", is_shown & col("week_start").isNotNull())
    return _explode_zones(flagged.filter("is_shown")).select(
        *ATHLETE_WEEK_KEYS,
        "zone",
        zone_name(col("zone")).alias("speed_zone"),
        "distance_m",
        "distance_km",
    )


def weekly_totals(volume: DataFrame) -> DataFrame:
    """Sum ``weekly_volume_by_speed_zone`` across zones for each week and add a display label."""
    totals = volume.groupBy(*ATHLETE_WEEK_KEYS).agg(
        F.sum("distance_km").alias("distance_km")
    )
    return totals.withColumn("km_label", km_label("distance_km", 1))


def weekly_volume_by_profile(
    activities: DataFrame, records: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Sum weekly distance in each athlete's five personal speed zones over the full history."""
    edges = or_default("speed_edges_kmh", SPEED_EDGES_KMH)
    settings = profiles.select(*ATHLETE_KEY, usable("speed_edges_kmh"))
    block_totals = _distance_by_profile_zone(filter_runs(activities), records, profiles)
    weekly = (
        block_totals.filter(col("week_start").isNotNull())
        .groupBy(*ATHLETE_WEEK_KEYS)
        .agg(_metres_per_zone())
    )
    return _explode_zones(weekly.join(settings, ATHLETE_KEY, "left")).select(
        *ATHLETE_WEEK_KEYS,
        "zone",
        edges[col("zone") - 1].alias("low_kmh"),
        edges[col("zone")].alias("high_kmh"),
        "distance_km",
    )


def _distance_by_profile_zone(
    runs: DataFrame, records: DataFrame, profiles: DataFrame
) -> DataFrame:
    settings = profiles.select(*ATHLETE_KEY, usable("speed_edges_kmh"))
    with_edges = with_athlete_columns(runs.select(*ACTIVITY_KEY), settings)
    samples = join_by_block(
        assign_step_blocks(prune_by_activity_keys(records, runs)),
        with_edges,
        ACTIVITY_KEY,
    )
    zone = speed_zone(speed_kmh(), or_default("speed_edges_kmh", SPEED_EDGES_KMH))
    group_cols = {"zone": zone, "has_speed": col("speed").isNotNull()}
    return sum_distance_by(samples.withColumns(group_cols), *group_cols)


def _metres_per_zone() -> Column:
    zone_totals = [
        sum_or_zero(when(col("zone") == zone, col("distance_m"))) for zone in ZONES
    ]
    return array(*zone_totals).alias("metres")


def _explode_zones(weekly: DataFrame) -> DataFrame:
    exploded = weekly.select("*", posexplode("metres").alias("zone", "distance_m"))
    return exploded.withColumns(
        {"zone": col("zone") + 1, "distance_km": col("distance_m") / 1e3}
    )


def query_running_samples(
    spark: SparkSession, store_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return every sample of recent runs with its week, speed zone and distance delta."""
    store = Store(spark, store_dir).snapshot()
    return running_samples(store.activities, store.records, as_of)


def query_weekly_volume_by_speed_zone(
    spark: SparkSession, store_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return weekly running distance by speed zone for each athlete's last ten weeks with data."""
    store = Store(spark, store_dir).snapshot()
    return weekly_volume_by_speed_zone(store.activities, store.records, as_of)


def query_weekly_totals(
    spark: SparkSession, store_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return weekly running distance across zones for each athlete's last ten weeks with data."""
    return weekly_totals(query_weekly_volume_by_speed_zone(spark, store_dir, as_of))


def query_weekly_volume_by_profile(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return weekly running distance by personal speed zone over the full history."""
    store = Store(spark, store_dir).snapshot()
    return weekly_volume_by_profile(store.activities, store.records, store.profiles)

"""Time in heart-rate zones and the zone-weighted load (zTRIMP) derived from it.

Load is the sum of the minutes in each zone times the zone's weight, counting each sample as one
second. Samples are aggregated per activity map-side, so raw samples are never shuffled. If
``profiles`` is provided, each athlete's custom edges and weights override the defaults when valid.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    element_at,
    lit,
    posexplode,
    row_number,
    when,
    zeroifnull,
)

from stridelake.analytics.profiles import usable
from stridelake.analytics.selection import started
from stridelake.functions.dates import start_date, week_start
from stridelake.functions.numbers import sum_or_zero
from stridelake.functions.zones import (
    HR_EDGES,
    MAX_HR,
    WEIGHTS,
    ZONES,
    hr_zone,
    or_default,
)
from stridelake.operators.boxes import athlete_range_boundaries, prune_by_bounding_boxes
from stridelake.operators.lookups import with_athlete_columns
from stridelake.operators.pruning import MONTH
from stridelake.schemas import ACTIVITY_KEY, ATHLETE_KEY
from stridelake.sources.folders import checkpoint_with_metrics
from stridelake.sources.store import Store

ZONE_SECONDS = [f"z{zone}_s" for zone in ZONES]
ZONE_MINUTES = [f"z{zone}_min" for zone in ZONES]


def heart_rate_histogram(records: DataFrame) -> DataFrame:
    """Count ``samples`` per activity and heart rate."""
    hr_records = records.filter(col("heart_rate").isNotNull())
    return hr_records.groupBy(*ACTIVITY_KEY, "heart_rate").agg(
        count("*").alias("samples")
    )


def profile_zone_columns(include_lowest: bool = True) -> dict[str, Column]:
    """Build zone and weight columns from ``hr_edges`` and ``weights``, using defaults if null."""
    zone = hr_zone(col("heart_rate"), or_default("hr_edges", HR_EDGES), include_lowest)
    weight = zeroifnull(element_at(or_default("weights", WEIGHTS), zone))
    return {"zone": zone, "weight": weight}


def zone_totals(records: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """Compute seconds per zone and load ``points`` for each activity with heart-rate data."""
    seconds = [
        sum_or_zero(when(col("zone") == zone, col("samples"))).alias(name)
        for zone, name in zip(ZONES, ZONE_SECONDS)
    ]
    return (
        _assign_zones(records, profiles, True)
        .groupBy(*ACTIVITY_KEY)
        .agg(*seconds, _sum_points())
    )


def nonzero_zone_totals(records: DataFrame) -> DataFrame:
    """Return ``zone_totals`` for activities with time in at least one zone."""
    return zone_totals(records.filter(col("heart_rate").between(HR_EDGES[0], MAX_HR)))


def activity_points(
    records: DataFrame, include_lowest: bool = True, profiles: DataFrame | None = None
) -> DataFrame:
    """Compute load ``points`` and ``hr_samples`` for each activity with heart-rate data."""
    with_zones = _assign_zones(records, profiles, include_lowest)
    return with_zones.groupBy(*ACTIVITY_KEY).agg(
        _sum_points(), F.sum("samples").alias("hr_samples")
    )


def with_load(
    activities: DataFrame, records: DataFrame, profiles: DataFrame | None = None
) -> DataFrame:
    """Add ``points`` and ``ztrimp`` to each activity. Both are null without heart-rate data."""
    scored = activities.join(
        activity_points(records, profiles=profiles), ACTIVITY_KEY, "left"
    )
    return scored.withColumn("ztrimp", col("points") / 60)


def daily_points(activities: DataFrame, records: DataFrame) -> DataFrame:
    """Sum load ``points`` per athlete and ``load_date``, for dates on which an activity starts."""
    return (
        with_load(started(activities), records)
        .groupBy(*ATHLETE_KEY, start_date().alias("load_date"))
        .agg(sum_or_zero("points").alias("points"))
    )


def time_in_hr_zones(
    records: DataFrame, profiles: DataFrame | None = None
) -> DataFrame:
    """Compute minutes per zone for each recording with heart-rate data.

    All values are 0 if no sample falls within a zone.
    """
    return _with_minutes(zone_totals(records, profiles)).select(
        *ACTIVITY_KEY, *ZONE_MINUTES
    )


def activity_load(
    activities: DataFrame, records: DataFrame, profiles: DataFrame | None = None
) -> DataFrame:
    """Return each activity's load, which is null if it has no heart-rate data."""
    output_cols = ("start_time_gmt", "sport", "distance_m", "ztrimp")
    return with_load(activities, records, profiles).select(*ACTIVITY_KEY, *output_cols)


def recent_load_report(
    activities: DataFrame,
    records: DataFrame,
    limit: int = 10,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Return each athlete's latest activities with their load and minutes per zone.

    If ``records`` is partitioned by month, the scan is pruned to samples near each athlete's
    selected activities. Spark also applies the rank limit before the shuffle, so a high-volume
    account shuffles at most ``limit`` rows per task.
    """
    recency_window = Window.partitionBy(*ATHLETE_KEY).orderBy(
        desc_nulls_last("start_time_gmt"), desc("activity_id")
    )
    rank = row_number().over(recency_window).alias("recency_rank")
    ranked = activities.select(
        *ACTIVITY_KEY, rank, "start_time_gmt", "sport", "distance_m"
    )
    recent = ranked.filter(col("recency_rank") <= limit)
    if MONTH in records.columns:
        recent, metrics = checkpoint_with_metrics(
            recent, cuts=athlete_range_boundaries()
        )
        records = prune_by_bounding_boxes(records, recent, metrics["cuts"])
    totals = _with_minutes(zone_totals(records, profiles))
    load = (col("points") / 60).alias("ztrimp")
    return recent.join(totals, ACTIVITY_KEY, "left").select(
        *recent.columns, load, *ZONE_MINUTES
    )


def weekly_intensity_distribution(
    activities: DataFrame, records: DataFrame
) -> DataFrame:
    """Compute each zone's minutes, time share and load share per athlete and week.

    Weeks with no time in any zone are omitted.
    """
    week_keys = [*ATHLETE_KEY, "week_start"]
    weekly = (
        started(activities)
        .join(nonzero_zone_totals(records), ACTIVITY_KEY)
        .groupBy(*ATHLETE_KEY, week_start("start_time_gmt").alias("week_start"))
        .agg(*[F.sum(name).alias(name) for name in (*ZONE_SECONDS, "points")])
    )
    zone, seconds = col("pos") + 1, col("col")
    return weekly.select("*", posexplode(array(*ZONE_SECONDS))).select(
        *week_keys,
        zone.alias("zone"),
        (seconds / 60).alias("zone_minutes"),
        (seconds / sum(map(col, ZONE_SECONDS))).alias("time_share"),
        (seconds * zone / col("points")).alias("load_share"),
    )


def _assign_zones(
    records: DataFrame, profiles: DataFrame | None, include_lowest: bool
) -> DataFrame:
    """Assign a ``zone`` and ``weight`` to heart-rate data, with a ``samples`` count per row."""
    if profiles is not None:
        settings = profiles.select(*ATHLETE_KEY, usable("hr_edges"), usable("weights"))
        histogram = with_athlete_columns(heart_rate_histogram(records), settings)
        return histogram.withColumns(profile_zone_columns(include_lowest))
    zone = hr_zone(col("heart_rate"), include_lowest=include_lowest)
    with_zones = records.filter(col("heart_rate").isNotNull()).select(
        *ACTIVITY_KEY, zone.alias("zone")
    )
    return with_zones.withColumns(
        {"weight": coalesce("zone", lit(0)), "samples": lit(1)}
    )


def _sum_points() -> Column:
    return F.sum(col("weight") * col("samples")).alias("points")


def _with_minutes(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {m: col(s) / 60 for m, s in zip(ZONE_MINUTES, ZONE_SECONDS)}
    )


def query_time_in_hr_zones(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the minutes in each heart-rate zone per recording."""
    return time_in_hr_zones(Store(spark, store_dir).records)


def query_activity_load(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each activity's zone-weighted load."""
    store = Store(spark, store_dir).snapshot()
    return activity_load(store.activities, store.records)


def query_recent_load_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each athlete's ten latest activities with their load and minutes per zone."""
    store = Store(spark, store_dir).snapshot()
    return recent_load_report(store.activities, store.records)


def query_weekly_intensity_distribution(
    spark: SparkSession, store_dir: str
) -> DataFrame:
    """Return the weekly distribution of time and load across heart-rate zones."""
    store = Store(spark, store_dir).snapshot()
    return weekly_intensity_distribution(store.activities, store.records)

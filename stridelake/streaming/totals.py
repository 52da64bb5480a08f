"""Streaming daily and weekly aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stridelake.analytics.load.stress import (
    ATHLETE_DAY_KEYS,
    stress_points,
    total_stress_score,
    with_stress,
)
from stridelake.analytics.selection import started
from stridelake.analytics.volume.weekly import ATHLETE_WEEK_KEYS
from stridelake.functions.dates import week_start
from stridelake.functions.numbers import total_km, total_minutes
from stridelake.schemas import ACTIVITIES, ACTIVITY_KEY, ATHLETE_KEY, RECORDS
from stridelake.sources.folders import checkpoint, new_scratch_path
from stridelake.sources.store import Store
from stridelake.sources.versions import KeyedTable
from stridelake.streaming.matching import ActivityMatcher
from stridelake.streaming.runner import (
    AVAILABLE_NOW,
    LiveTable,
    Trigger,
    for_each_batch,
)


def stream_weekly_kpis(
    activities: DataFrame, output_dir: str, trigger: Trigger = AVAILABLE_NOW
) -> LiveTable:
    """Incrementally maintain each athlete's weekly session count, distance and effort time."""
    table = KeyedTable(
        activities.sparkSession, f"{output_dir}/table", ATHLETE_WEEK_KEYS
    )
    weekly_kpis = (
        started(activities)
        .groupBy(*ATHLETE_KEY, week_start("start_time_gmt").alias("week_start"))
        .agg(
            count("*").alias("sessions"),
            total_km().alias("total_km"),
            total_minutes().alias("total_minutes"),
            F.max("start_time_gmt").alias("last_start"),
        )
    )

    def upsert_kpis(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits aggregation state only when the batch is evaluated, so materialize it even
        # on a replay.
        table.upsert(checkpoint(batch_df), batch_id)

    return LiveTable(
        for_each_batch(weekly_kpis, upsert_kpis, output_dir, trigger), table.read
    )


def stream_daily_stress(
    records: DataFrame, store: Store, output_dir: str, trigger: Trigger = AVAILABLE_NOW
) -> LiveTable:
    """Incrementally maintain daily stress, counting samples once their activity is in the store.

    Stress is a sum of integer units per sample, so each batch is pre-aggregated to one row per
    activity before any join, and its daily sums are added to the stored totals.
    """
    table = KeyedTable(records.sparkSession, f"{output_dir}/table", ATHLETE_DAY_KEYS)
    matcher = ActivityMatcher(store, f"{output_dir}/matches")
    sum_columns = ("hr_samples", "stress_units")

    def upsert_totals(matched: DataFrame, batch_id: int) -> None:
        subtotals = with_stress(started(matched)).select(
            *ATHLETE_DAY_KEYS, *sum_columns
        )
        if table.exists():
            subtotals = subtotals.unionByName(
                table.rows_of(subtotals).select(*subtotals.columns)
            )
        totals = subtotals.groupBy(*ATHLETE_DAY_KEYS).agg(
            *[F.sum(name).alias(name) for name in sum_columns],
            total_stress_score().alias("daily_stress_score"),
        )
        table.upsert(totals, batch_id)

    heart_rates = records.filter(col("heart_rate").isNotNull()).select(
        *ACTIVITY_KEY, "heart_rate"
    )
    query = matcher.start(
        heart_rates, stress_points, upsert_totals, output_dir, trigger
    )
    return LiveTable(query, lambda: table.read().drop("stress_units"))


def query_stream_weekly_kpis(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stream the activities into a table of weekly distance, sessions and effort time."""
    activities = Store(spark, store_dir).snapshot().stream(ACTIVITIES)
    return stream_weekly_kpis(
        activities, new_scratch_path(spark, "weekly-kpis")
    ).caught_up()


def query_stream_daily_stress(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stream the samples into a table of daily stress."""
    store = Store(spark, store_dir).snapshot()
    output_dir = new_scratch_path(spark, "daily-stress")
    return stream_daily_stress(store.stream(RECORDS), store, output_dir).caught_up()

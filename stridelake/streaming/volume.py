"""Weekly running volume computed from out-of-order samples."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from stridelake.analytics.selection import filter_by_activities, filter_runs
from stridelake.analytics.volume.steps import distance_by_speed_zone
from stridelake.analytics.volume.weekly import ATHLETE_WEEK_KEYS
from stridelake.operators.pruning import SPORT, prune_by_activity_keys
from stridelake.schemas import ACTIVITY_KEY, RECORDS
from stridelake.sources.folders import new_scratch_path, materialize_parquet
from stridelake.sources.store import Store
from stridelake.sources.versions import KeyedTable
from stridelake.streaming.matching import ActivityMatcher
from stridelake.streaming.runner import AVAILABLE_NOW, LiveTable, Trigger


def stream_weekly_volume(
    records: DataFrame, store: Store, output_dir: str, trigger: Trigger = AVAILABLE_NOW
) -> LiveTable:
    """Incrementally maintain distance by week and speed zone for the runs in the store.

    A late sample can fall between any two existing samples and change the next distance delta, so
    samples are persisted as Parquet unless tagged with another sport. Each batch recomputes the
    affected runs, reading only the folders that contain their samples, then re-aggregates only the
    affected weeks.
    """
    spark = records.sparkSession
    matcher = ActivityMatcher(store, f"{output_dir}/matches")
    folder_index = KeyedTable(
        spark, f"{output_dir}/arrivals", ["folder", *ACTIVITY_KEY]
    )
    run_volume = KeyedTable(spark, f"{output_dir}/runs", [*ACTIVITY_KEY, "week_start"])
    table = KeyedTable(spark, f"{output_dir}/table", ATHLETE_WEEK_KEYS)
    if SPORT in records.columns:
        records = records.filter(col(SPORT).isNull() | (col(SPORT) == "running"))
    sample_stream = records.select(
        *ACTIVITY_KEY, "timestamp", "record_number", "distance", "speed"
    )

    def write_samples(samples: DataFrame) -> DataFrame:
        folder = uuid.uuid4().hex
        stored_samples = materialize_parquet(samples, f"{output_dir}/samples/{folder}")
        return stored_samples.select(
            lit(folder).alias("folder"), *ACTIVITY_KEY
        ).distinct()

    def upsert_volume(matched: DataFrame, batch_id: int) -> None:
        affected_runs = filter_runs(matched).select("folder", *ACTIVITY_KEY)
        folder_index.upsert(affected_runs, batch_id)
        (folders,) = (
            folder_index.rows_of(affected_runs, ACTIVITY_KEY)
            .agg(collect_set("folder"))
            .first()
        )
        paths = [f"{output_dir}/samples/{folder}" for folder in folders]
        samples = prune_by_activity_keys(
            spark.read.schema(sample_stream.schema).parquet(*paths), affected_runs
        )
        distances = filter_by_activities(distance_by_speed_zone(samples), affected_runs)
        run_volume.upsert(
            _aggregate_volume(
                distances.dropna(subset=["week_start", "zone"]), *ACTIVITY_KEY
            ),
            batch_id,
        )
        affected_week_rows = run_volume.rows_of(
            run_volume.last_written(), ATHLETE_WEEK_KEYS
        )
        table.upsert(_aggregate_volume(affected_week_rows, "athlete_id"), batch_id)

    return LiveTable(
        matcher.start(sample_stream, write_samples, upsert_volume, output_dir, trigger),
        table.read,
    )


def _aggregate_volume(subtotals: DataFrame, *group_keys: str) -> DataFrame:
    return subtotals.groupBy(*group_keys, "week_start", "zone").agg(
        F.sum("samples").alias("samples"), F.sum("distance_m").alias("distance_m")
    )


def query_stream_weekly_volume(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stream the samples into a table of weekly running distance by speed zone."""
    store = Store(spark, store_dir).snapshot()
    output_dir = new_scratch_path(spark, "weekly-volume")
    return stream_weekly_volume(store.stream(RECORDS), store, output_dir).caught_up()

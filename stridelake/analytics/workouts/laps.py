"""Per-lap training load and pacing metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from stridelake.analytics.selection import filter_runs
from stridelake.functions.dates import epoch_second
from stridelake.functions.numbers import KMH_PER_METRE_PER_SECOND
from stridelake.functions.zones import load_points
from stridelake.operators.asof import asof_join
from stridelake.operators.blocks import (
    BLOCK,
    with_group_aggregates,
    last_value_aggregate,
    total,
)
from stridelake.operators.timeline import BLOCK_SECONDS, get_timed_samples
from stridelake.schemas import ACTIVITY_KEY, ATHLETE_KEY
from stridelake.sources.store import Store

LAPS_PER_BLOCK = 4096


def lap_load(laps: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the sample count, training load, average speed and average power per lap.

    An as-of join assigns each sample to the latest lap that started at or before it. Ties are
    broken by the highest lap id.
    """
    lap_starts = laps.dropna(subset=["activity_id", "start_time_gmt"]).select(
        *ACTIVITY_KEY, epoch_second("start_time_gmt").alias("second"), "id"
    )
    lap_starts = lap_starts.groupBy(*ACTIVITY_KEY, "second").agg(
        F.max("id").alias("id")
    )
    samples = get_timed_samples(records).select(
        *ACTIVITY_KEY, "second", "heart_rate", "speed", "power"
    )
    lap_metrics = (
        asof_join(samples, lap_starts, ACTIVITY_KEY, "second", "id", BLOCK_SECONDS)
        .groupBy(*ATHLETE_KEY, "id")
        .agg(
            count("*").alias("samples"),
            when(count("heart_rate") > 0, F.sum(load_points()) / 60).alias("ztrimp"),
            (avg("speed") * KMH_PER_METRE_PER_SECOND).alias("avg_speed_kmh"),
            avg("power").alias("avg_power"),
        )
    )
    return laps.join(lap_metrics, [*ATHLETE_KEY, "id"], "left").select(
        "id",
        *ACTIVITY_KEY,
        "lap_number",
        zeroifnull("samples").alias("samples"),
        "ztrimp",
        "avg_speed_kmh",
        "avg_power",
    )


def lap_pacing(laps: DataFrame, activities: DataFrame) -> DataFrame:
    """Compare each running lap's pace with the previous lap and with the whole run.

    Laps without a positive distance and duration are excluded from all calculations.
    """
    metres = col("distance_m")
    seconds = col("total_timer_time_s")
    pace = col("pace_s_per_km")
    laps_with_pace = laps.filter((metres > 0) & (seconds > 0)).withColumns(
        {
            "pace_s_per_km": 1000 * seconds / metres,
            BLOCK: floor(col("lap_number") / LAPS_PER_BLOCK),
        }
    )
    laps_with_aggregates = with_group_aggregates(
        laps_with_pace,
        ACTIVITY_KEY,
        struct("lap_number", "id"),
        before={
            "previous_pace": last_value_aggregate(pace),
            "metres_before": total(metres),
        },
        overall={"run_metres": total(metres), "run_seconds": total(seconds)},
        groups=filter_runs(activities).select(*ACTIVITY_KEY),
    )
    run_pace = 1000 * col("run_seconds") / col("run_metres")
    return laps_with_aggregates.select(
        "id",
        *ACTIVITY_KEY,
        "lap_number",
        "lap_trigger",
        pace,
        try_divide(pace, "previous_pace").alias("vs_previous"),
        try_divide(pace, run_pace).alias("vs_activity"),
        (col("metres_before") + metres).alias("cumulative_m"),
    )


def query_lap_load(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each lap's heart-rate load, speed and power, aggregated from its samples."""
    store = Store(spark, store_dir).snapshot()
    return lap_load(store.laps, store.records)


def query_lap_pacing(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each running lap's pace relative to the previous lap and the whole run."""
    store = Store(spark, store_dir).snapshot()
    return lap_pacing(store.laps, store.activities)

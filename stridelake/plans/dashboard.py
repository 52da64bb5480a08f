"""The dashboard refresh, which builds all dashboard tables in one run.

The tables for an ``as_of`` date are published atomically. A rerun replaces them all, and readers
see the previous version until it succeeds. All tables are partitioned by the same athlete id
ranges, so loading a page lists one folder per table, however many athletes there are.
"""

from bisect import bisect_right
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit

from stridelake.analytics.load.stress import daily_stress
from stridelake.analytics.summaries.overview import (
    explode_by_period,
    rank_newest_first,
    period_kpis,
)
from stridelake.analytics.volume.weekly import (
    weekly_totals,
    weekly_volume_by_speed_zone,
)
from stridelake.operators.ranges import even_cuts, bucketize
from stridelake.periods import (
    DEFAULT_AS_OF,
    per_period,
    preset_periods,
    covering_period,
)
from stridelake.schemas import ATHLETE_KEY
from stridelake.session import run_concurrently
from stridelake.sources.filing import FEW_ROWS
from stridelake.sources.folders import exists, new_scratch_path
from stridelake.sources.store import Store
from stridelake.sources.versions import VersionPointer

PAGE_KEY = [*ATHLETE_KEY, "period"]
ACTIVITIES_PER_RANGE = 200_000

_RANGE_COLUMN = "athlete_range"
_MAX_RANGES = 10_000

# Maps each dashboard table to the columns it is sorted by on write.
TABLES = {
    "key_figures": PAGE_KEY,
    "daily_stress": [*PAGE_KEY, "activity_date"],
    "weekly_volume": [*ATHLETE_KEY, "week_start", "zone"],
    "weekly_totals": [*ATHLETE_KEY, "week_start"],
    "activity_list": [*PAGE_KEY, "list_position"],
    "headlines": PAGE_KEY,
}


def refresh_dashboard(
    store: Store,
    as_of: date,
    output_dir: str,
    personal_zones: bool = True,
    activities_per_range: int = ACTIVITIES_PER_RANGE,
) -> DataFrame:
    """Write every table in ``TABLES`` for all athletes and periods, and return ``headlines``.

    Stress and volume use the store's current profiles if ``personal_zones`` is set, and the default
    zones otherwise. Totals and headlines are computed from the written tables, so they are always
    consistent with them.
    """
    store = store.snapshot()
    activities = store.activities
    records = store.records
    periods = preset_periods(as_of)
    profiles = store.profiles if personal_zones else None
    pointer = _editions(store.spark, output_dir, as_of)
    folder = pointer.new_folder()
    boundaries = _compute_range_boundaries(activities, activities_per_range)
    schemas = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        schemas[name], path = (
            df.schema.toNullable().toDDL(),
            f"{pointer.path}/{folder}/{name}",
        )
        sorted_df = _repartition_by_athlete_range(
            df, boundaries, activities_per_range
        ).sortWithinPartitions(_RANGE_COLUMN, *TABLES[name])
        sorted_df.write.partitionBy(_RANGE_COLUMN).parquet(path)
        return store.spark.read.schema(schemas[name]).parquet(path).drop(_RANGE_COLUMN)

    def write_volume() -> DataFrame:
        volume = weekly_volume_by_speed_zone(
            activities, records, as_of, profiles=profiles
        )
        return write("weekly_totals", weekly_totals(write("weekly_volume", volume)))

    def write_stress() -> DataFrame:
        stress = daily_stress(
            activities, records, covering_period(periods), profiles=profiles
        )
        return write("daily_stress", per_period(stress, col("activity_date"), periods))

    def write_overview() -> DataFrame:
        write(
            "activity_list",
            rank_newest_first(explode_by_period(activities, as_of), PAGE_KEY),
        )
        return write("key_figures", period_kpis(activities, as_of))

    written_tables = run_concurrently(
        store.spark, write_overview, write_stress, write_volume
    )
    headlines = write("headlines", _build_page_summaries(*written_tables))
    pointer.publish(folder=folder, cuts=boundaries, schemas=schemas)
    return headlines


def read_dashboard(
    spark: SparkSession,
    output_dir: str,
    as_of: date,
    table: str,
    athlete_id: int | None = None,
    period: str | None = None,
) -> DataFrame:
    """Read one of the ``TABLES`` from the latest completed refresh for ``as_of``.

    With ``athlete_id``, rows are returned in display order. Weekly tables have no period column,
    so ``period`` does not filter them.
    """
    pointer = _editions(spark, output_dir, as_of)
    if "cuts" not in (manifest := pointer.read()):
        raise FileNotFoundError(f"{output_dir} holds no dashboard as of {as_of}")
    if period not in (None, *preset_periods(as_of)):
        raise ValueError(f"the periods are {', '.join(preset_periods(as_of))}")
    paths = [f"{pointer.path}/{manifest['folder']}/{table}"]
    if athlete_id is not None:
        partition_path = (
            f"{paths[0]}/{_RANGE_COLUMN}={bisect_right(manifest['cuts'], athlete_id)}"
        )
        paths = [partition_path] if exists(spark, partition_path) else []
    df = (
        spark.read.schema(manifest["schemas"][table])
        .parquet(*paths)
        .drop(_RANGE_COLUMN)
    )
    if period and "period" in df.columns:
        df = df.filter(col("period") == period)
    if athlete_id is not None:
        df = df.filter(col("athlete_id") == athlete_id).orderBy(*TABLES[table])
    return df


def _editions(spark: SparkSession, output_dir: str, as_of: date) -> VersionPointer:
    return VersionPointer(spark, f"{output_dir}/{as_of.isoformat()}")


def _compute_range_boundaries(
    activities: DataFrame, activities_per_range: int
) -> list[int]:
    """Return the athlete id boundaries that split the activities into ranges of similar size."""
    num_ranges = min(-(-activities.count() // activities_per_range), _MAX_RANGES)
    return (
        activities.agg(even_cuts("athlete_id", num_ranges)).first()[0]
        if num_ranges > 1
        else []
    )


def _repartition_by_athlete_range(
    df: DataFrame, boundaries: list[int], activities_per_range: int
) -> DataFrame:
    """Repartition by athlete range, spreading very long activity lists over several partitions."""
    bucketed = df.withColumn(_RANGE_COLUMN, bucketize("athlete_id", boundaries))
    if not boundaries:
        return bucketed.coalesce(1)
    position = col("list_position") if "list_position" in df.columns else lit(0)
    num_partitions = max(
        len(boundaries) + 1, df.sparkSession.sparkContext.defaultParallelism
    )
    return bucketed.repartition(
        num_partitions,
        _RANGE_COLUMN,
        floor(position / max(activities_per_range, FEW_ROWS)),
    )


def _build_page_summaries(
    kpis: DataFrame, stress: DataFrame, totals: DataFrame
) -> DataFrame:
    stress_sums = stress.groupBy(*PAGE_KEY).agg(
        count("*").alias("stress_days"),
        F.sum("daily_stress_score").alias("total_stress"),
    )
    volume_sums = totals.groupBy(*ATHLETE_KEY).agg(
        count("*").alias("volume_weeks"), F.sum("distance_km").alias("volume_km")
    )
    return (
        kpis.select(*PAGE_KEY, "sessions", "total_km", "total_minutes")
        .join(stress_sums, PAGE_KEY, "left")
        .join(volume_sums, ATHLETE_KEY, "left")
        .fillna(0)
    )


def query_dashboard_refresh(
    spark: SparkSession, store_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the dashboard with the default zones in a scratch folder and return ``headlines``."""
    output_dir = new_scratch_path(spark, "dashboard")
    return refresh_dashboard(
        Store(spark, store_dir), as_of, output_dir, personal_zones=False
    )

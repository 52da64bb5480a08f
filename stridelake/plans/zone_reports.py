"""Materialized reports based on athletes' zones, rescored when those zones are edited."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, posexplode

from stridelake.analytics.load.stress import (
    ATHLETE_DAY_KEYS,
    score_activities,
    total_stress_score,
)
from stridelake.analytics.load.zones import ZONE_SECONDS, zone_totals
from stridelake.analytics.profiles import usable
from stridelake.analytics.selection import started
from stridelake.analytics.volume.weekly import (
    ATHLETE_WEEK_KEYS,
    weekly_volume_by_speed_zone,
)
from stridelake.functions.dates import start_date
from stridelake.operators.lookups import with_athlete_columns
from stridelake.operators.pruning import prune_by_activity_keys
from stridelake.periods import DEFAULT_AS_OF
from stridelake.plans.profile_table import upsert_profiles
from stridelake.schemas import (
    ACTIVITIES,
    ACTIVITY_KEY,
    ATHLETE_KEY,
    PROFILE_EDITS,
    RECORDS,
    ZONE_PROFILES,
)
from stridelake.session import run_concurrently
from stridelake.sources.folders import (
    checkpoint_with_metrics,
    new_scratch_path,
    materialize_parquet,
)
from stridelake.sources.store import Store
from stridelake.sources.versions import KeyedTable, VersionPointer

REPORTS = ("daily_stress", "zone_minutes", "weekly_km")

_ROW_KEY = [*ATHLETE_KEY, "report_date", "zone"]
_ZONE_LISTS = ["hr_edges", "speed_edges_kmh", "weights"]


class ZoneReports:
    """Stores ``REPORTS`` as (athlete_id, report_date, zone, value) tables; stress uses zone 0.

    Snapshots of the zones used for scoring are stored alongside the reports. Rescoring appends its
    snapshot before writing and drops the older ones afterwards, so an interrupted run is detected
    and redone by the next one.
    """

    def __init__(self, store: Store, path: str, as_of: date):
        self.store, self.as_of = store, as_of
        key = [*ATHLETE_KEY, "report_date"]
        folder = f"{path}/{as_of.isoformat()}"
        self.tables = {
            name: KeyedTable(store.spark, f"{folder}/{name}", key) for name in REPORTS
        }
        self._zones_used = VersionPointer(store.spark, f"{folder}/zones")

    def read(self) -> DataFrame:
        """Return the union of all three tables, with a ``report`` column identifying each."""
        report_dfs = [
            table.read().select(
                *ATHLETE_KEY, lit(name).alias("report"), *_ROW_KEY[1:], "value"
            )
            for name, table in self.tables.items()
        ]
        return reduce(DataFrame.union, report_dfs)

    def rescore(self) -> None:
        """Build the reports, or recompute the full history of athletes whose zones have changed."""
        store = self.store.snapshot()
        activities = started(store.activities)
        records = store.records
        zones = store.profiles.select(*ATHLETE_KEY, *map(usable, _ZONE_LISTS))
        zones = zones.dropna("all", subset=_ZONE_LISTS)
        if previous_folders := self._zones_used.read().get("folders", []):
            previous_zones = self._zones_used.scan(
                zones.schema.toDDL(), previous_folders
            ).select(zones.columns)
            snapshot_counts = previous_zones.union(zones).groupBy(zones.columns).count()
            changed_athletes = (
                snapshot_counts.filter(col("count") <= len(previous_folders))
                .groupBy(*ATHLETE_KEY)
                .count()
            )
            changed_athletes, metrics = checkpoint_with_metrics(
                changed_athletes, athletes=count("*")
            )
            if not metrics["athletes"]:
                return
            activities = with_athlete_columns(activities, changed_athletes).dropna(
                subset="count"
            )
            records = prune_by_activity_keys(records, activities)

        folder = self._zones_used.new_folder()
        zones = materialize_parquet(zones, f"{self._zones_used.path}/{folder}")
        if previous_folders:
            self._zones_used.publish(folders=[*previous_folders, folder])
        reports = zip(
            self.tables.values(), _build_reports(activities, records, zones, self.as_of)
        )
        write_jobs = [
            partial(table.upsert, df.toDF(*_ROW_KEY, "value")) for table, df in reports
        ]
        run_concurrently(self.store.spark, *write_jobs)
        self._zones_used.publish(folders=[folder])


def _build_reports(
    activities: DataFrame, records: DataFrame, profiles: DataFrame, as_of: date
) -> list[DataFrame]:
    stress = score_activities(activities, records, profiles=profiles)
    minutes = array(*[F.sum(name) / 60 for name in ZONE_SECONDS]).alias("minutes")
    zone_minutes = (
        activities.join(zone_totals(records, profiles), ACTIVITY_KEY)
        .groupBy(*ATHLETE_KEY, start_date().alias("activity_date"))
        .agg(minutes)
        .select(*ATHLETE_DAY_KEYS, posexplode("minutes"))
    )
    volume = weekly_volume_by_speed_zone(activities, records, as_of, profiles=profiles)
    return [
        stress.groupBy(*ATHLETE_DAY_KEYS).agg(
            lit(0).alias("zone"), total_stress_score()
        ),
        zone_minutes.select(*ATHLETE_DAY_KEYS, col("pos") + 1, "col"),
        volume.select(*ATHLETE_WEEK_KEYS, "zone", "distance_km"),
    ]


def query_rescore_after_zone_edits(
    spark: SparkSession, store_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare stress, time in zones and weekly volume before and after the saved zone edits."""
    source = Store(spark, store_dir)
    branch = source.branch(ACTIVITIES, RECORDS, ZONE_PROFILES)
    reports = ZoneReports(branch, new_scratch_path(spark, "zone-reports"), as_of)
    reports.rescore()
    before = reports.read().withColumnRenamed("value", "value_before")
    upsert_profiles(branch, source.read(PROFILE_EDITS))
    reports.rescore()
    after = reports.read().withColumnRenamed("value", "value_after")
    return before.join(after, before.columns[:-1])

"""Cross-table consistency checks for the store, since Parquet does not enforce constraints."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from stridelake.analytics.recovery.nights import total_sleep_stage_seconds
from stridelake.analytics.selection import started
from stridelake.analytics.volume.steps import distance_by_speed_zone
from stridelake.functions.dates import epoch_second
from stridelake.functions.numbers import safe_divide, sum_or_zero
from stridelake.operators.blocks import with_group_aggregates, lowest, total
from stridelake.operators.intervals import group_connected_intervals
from stridelake.operators.timeline import DAY_SECONDS
from stridelake.schemas import ACTIVITY_KEY, ATHLETE_KEY
from stridelake.sources.folders import checkpoint
from stridelake.sources.store import Store


def store_integrity_audit(
    activities: DataFrame, laps: DataFrame, records: DataFrame, sleep: DataFrame
) -> DataFrame:
    """Count integrity violations per athlete and check, omitting checks with no violations."""
    has_no_start = col("start_time_gmt").isNull()
    dfs = [
        activities.select(
            *ACTIVITY_KEY, "num_laps", has_no_start.alias("has_no_start")
        ),
        laps.select(*ACTIVITY_KEY, "lap_number"),
        records.select(*ACTIVITY_KEY, col("timestamp").isNull().alias("is_untimed")),
    ]
    # Union the three tables and aggregate once to avoid full outer joins.
    per_activity = (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
        .groupBy(*ACTIVITY_KEY)
        .agg(
            F.max("has_no_start").alias("has_no_start"),
            F.max("num_laps").alias("num_laps"),
            count("lap_number").alias("laps"),
            count("is_untimed").alias("records"),
            count_if("is_untimed").alias("untimed"),
        )
    )
    is_orphan = col("has_no_start").isNull()
    activity_checks = {
        "lap_without_activity": when(is_orphan, col("laps")),
        "record_without_activity": when(is_orphan, col("records")),
        "record_without_timestamp": col("untimed"),
        "activity_without_start": col("has_no_start"),
        "activity_without_records": ~is_orphan & (col("records") == 0),
        "lap_count_mismatch": col("num_laps") != col("laps"),
    }
    sleep_checks = {
        "sleep_stage_mismatch": total_sleep_stage_seconds()
        != col("total_sleep_seconds")
    }
    return _count_violations(per_activity, activity_checks).unionByName(
        _count_violations(sleep, sleep_checks)
    )


def summary_reconciliation(
    activities: DataFrame, laps: DataFrame, records: DataFrame
) -> DataFrame:
    """Compare each activity's summary distance with its lap, sample and speed-zone totals.

    Weekly volume only includes distance assigned to a zone, so it can be lower than the totals.
    """
    lap_totals = laps.groupBy(*ACTIVITY_KEY).agg(
        F.sum("distance_m").alias("lap_distance_m")
    )
    is_zoned = col("zone").isNotNull() & col("week_start").isNotNull()
    sample_totals = (
        distance_by_speed_zone(records)
        .groupBy(*ACTIVITY_KEY)
        .agg(
            F.sum("distance_m").alias("record_distance_m"),
            sum_or_zero(when(is_zoned, col("distance_m"))).alias("zoned_distance_m"),
            F.sum("samples").alias("samples"),
        )
    )
    return (
        activities.join(lap_totals, ACTIVITY_KEY, "left")
        .join(sample_totals, ACTIVITY_KEY, "left")
        .select(
            *ACTIVITY_KEY,
            "distance_m",
            "lap_distance_m",
            "record_distance_m",
            "zoned_distance_m",
            safe_divide(col("zoned_distance_m"), col("distance_m")).alias(
                "zoned_share"
            ),
            safe_divide(zeroifnull("samples"), col("total_timer_time_s")).alias(
                "samples_per_second"
            ),
        )
    )


def overlapping_activities(activities: DataFrame) -> DataFrame:
    """Group each athlete's activities that overlap in time, directly or transitively.

    The longest activity in each group is marked as primary, with ties broken by lowest id.
    """
    elapsed = col("total_elapsed_time_s")
    start = epoch_second("start_time_gmt")
    # Start times are whole seconds, so rounding durations up doesn't change which ones overlap.
    intervals = started(activities.filter(elapsed > 0)).select(
        *ACTIVITY_KEY,
        elapsed,
        start.alias("start"),
        (start + ceil(elapsed).cast("double")).alias("end"),
    )
    grouped = with_group_aggregates(
        checkpoint(
            group_connected_intervals(
                intervals, ATHLETE_KEY, "start", "end", DAY_SECONDS
            )
        ),
        [*ATHLETE_KEY, "chain"],
        col("activity_id"),
        overall={
            "group_id": lowest(col("activity_id")),
            "group_size": total(lit(1)),
            "primary": lowest(struct((-elapsed).alias("less"), "activity_id")),
        },
    )
    is_primary = col("activity_id") == col("primary.activity_id")
    return grouped.filter(col("group_size") > 1).select(
        *ACTIVITY_KEY, "group_id", "group_size", is_primary.alias("is_primary")
    )


def _count_violations(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Sum violations per athlete and check. Each check yields a count or a boolean per row."""
    return (
        df.groupBy(*ATHLETE_KEY)
        .agg(
            *[F.sum(check.cast("bigint")).alias(name) for name, check in checks.items()]
        )
        .unpivot(ATHLETE_KEY, list(checks), "check_name", "violations")
        .filter(col("violations") > 0)
    )


def query_store_integrity_audit(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return counts of orphaned and inconsistent rows in the store."""
    store = Store(spark, store_dir).snapshot()
    return store_integrity_audit(
        store.activities, store.laps, store.records, store.sleep
    )


def query_summary_reconciliation(spark: SparkSession, store_dir: str) -> DataFrame:
    """Reconcile each activity's summary totals with its laps and samples."""
    store = Store(spark, store_dir).snapshot()
    return summary_reconciliation(store.activities, store.laps, store.records)


def query_overlapping_activities(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return groups of activities that overlap in time, such as one workout on two devices."""
    return overlapping_activities(Store(spark, store_dir).activities)

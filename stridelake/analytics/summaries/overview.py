"""The dashboard's KPIs and activity list."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, count, struct, unix_date

from stridelake.analytics.selection import filter_by_period
from stridelake.functions.dates import epoch_second, start_date
from stridelake.functions.labels import km_label, minutes_label, period_label
from stridelake.functions.numbers import total_km, total_minutes
from stridelake.operators.blocks import BLOCK, number_rows
from stridelake.periods import (
    DEFAULT_AS_OF,
    DEFAULT_PERIOD,
    Period,
    per_period,
    preset_periods,
    covering_period,
)
from stridelake.schemas import ATHLETE_KEY
from stridelake.sources.store import Store

# Maps activity list columns to their dashboard headers.
DISPLAY_NAMES = {
    "start_time_gmt": "Date",
    "sport": "Sport",
    "distance_m": "Distance (m)",
    "total_timer_time_s": "Durée (s)",
    "total_ascent": "D+ (m)",
    "avg_hr": "FC Moy.",
    "workout_rpe": "RPE",
    "workout_feel": "Ressenti",
}


def explode_by_period(activities: DataFrame, as_of: date) -> DataFrame:
    """Return one row per activity and preset period that contains its start date."""
    periods = preset_periods(as_of)
    return per_period(
        filter_by_period(activities, covering_period(periods)), start_date(), periods
    )


def period_kpis(activities: DataFrame, as_of: date) -> DataFrame:
    """Aggregate distance, sessions and duration across all sports per non-empty preset period."""
    return (
        explode_by_period(activities, as_of)
        .groupBy(*ATHLETE_KEY, "period", "start_date", "end_date")
        .agg(
            total_km().alias("total_km"),
            count("*").alias("sessions"),
            total_minutes().alias("total_minutes"),
        )
        .withColumns(
            {
                "period_label": period_label("start_date", "end_date"),
                "km_label": km_label("total_km", 2),
                "minutes_label": minutes_label("total_minutes"),
            }
        )
    )


def rank_newest_first(activities: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Return the activity list with a 1-based ``list_position`` per ``partition_cols`` group.

    Rows are numbered in daily blocks, so a large account's list is not sorted in a single task.
    """
    with_blocks = activities.withColumn(BLOCK, -unix_date(start_date()))
    newest_first = struct(-epoch_second("start_time_gmt"), bitwise_not("activity_id"))
    ranked = number_rows(with_blocks, partition_cols, newest_first, "list_position")
    return ranked.select(
        *partition_cols, "activity_id", "list_position", *DISPLAY_NAMES
    )


def activity_details(activities: DataFrame, period: Period) -> DataFrame:
    """Return each athlete's activities in ``period``, ranked newest first."""
    return rank_newest_first(filter_by_period(activities, period), ATHLETE_KEY)


def with_display_names(details: DataFrame) -> DataFrame:
    """Rename the activity list columns to their dashboard headers."""
    return details.withColumnsRenamed(DISPLAY_NAMES)


def query_period_kpis(
    spark: SparkSession, store_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return distance, sessions and duration per athlete for the five preset periods."""
    return period_kpis(Store(spark, store_dir).activities, as_of)


def query_activity_details(
    spark: SparkSession, store_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each athlete's activity list for a period, newest first."""
    return activity_details(Store(spark, store_dir).activities, period)

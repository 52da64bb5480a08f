"""Daily and weekly running distance, from the activity totals reported by the watch."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, lag, try_divide

from stridelake.analytics.selection import filter_runs, started
from stridelake.functions.dates import start_date, week_start
from stridelake.functions.numbers import total_km
from stridelake.operators.blocks import so_far
from stridelake.operators.calendar import fill_missing_dates
from stridelake.schemas import ATHLETE_KEY
from stridelake.sources.store import Store


def daily_running_distance(activities: DataFrame) -> DataFrame:
    """Sum kilometres run per athlete and start date; null if all of the day's distances are null."""
    return (
        filter_runs(activities)
        .groupBy(*ATHLETE_KEY, start_date().alias("activity_date"))
        .agg((F.sum("distance_m") / 1000).alias("total_distance_km"))
    )


def daily_running_distance_preview(
    activities: DataFrame, num_rows: int = 5
) -> DataFrame:
    """Return the first ``num_rows`` of ``daily_running_distance``, ordered by athlete and date."""
    daily = daily_running_distance(activities)
    return daily.orderBy(*ATHLETE_KEY, asc_nulls_last("activity_date")).limit(num_rows)


def weekly_distance_ramp(activities: DataFrame) -> DataFrame:
    """Compute the week-over-week distance ratio and cumulative total, including inactive weeks."""
    weekly = (
        filter_runs(started(activities))
        .groupBy(*ATHLETE_KEY, week_start("start_time_gmt").alias("week_start"))
        .agg(total_km().alias("distance_km"))
    )
    week_window = Window.partitionBy(*ATHLETE_KEY).orderBy("week_start")
    return fill_missing_dates(
        weekly, "week_start", "distance_km", step_days=7
    ).withColumns(
        {
            "ramp_ratio": try_divide(
                "distance_km", lag("distance_km").over(week_window)
            ),
            "cumulative_km": F.sum("distance_km").over(so_far(week_window)),
        }
    )


def query_daily_running_distance(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return kilometres run per athlete and day over the full history."""
    return daily_running_distance(Store(spark, store_dir).activities)


def query_daily_running_distance_preview(
    spark: SparkSession, store_dir: str
) -> DataFrame:
    """Return the first five rows of daily running distance, ordered by athlete and date."""
    return daily_running_distance_preview(Store(spark, store_dir).activities)


def query_weekly_distance_ramp(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the week-over-week growth and cumulative total of each athlete's running distance."""
    return weekly_distance_ramp(Store(spark, store_dir).activities)

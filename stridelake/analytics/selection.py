"""Filters for activities and their related rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stridelake.periods import Period
from stridelake.schemas import ACTIVITY_KEY


def filter_runs(activities: DataFrame) -> DataFrame:
    """Return activities whose sport is exactly "running" (case- and whitespace-sensitive)."""
    return activities.filter(col("sport") == "running")


def started(activities: DataFrame) -> DataFrame:
    """Return activities with a non-null start time, which is needed to assign them a date."""
    return activities.filter(col("start_time_gmt").isNotNull())


def filter_by_period(activities: DataFrame, period: Period) -> DataFrame:
    return activities.filter(period.holds("start_time_gmt"))


def filter_by_activities(df: DataFrame, activities: DataFrame) -> DataFrame:
    """Filter ``df`` to the given activities with a semi join on the activity key.

    Call this after aggregating samples per activity, so that the join shuffles only aggregates.
    """
    return df.join(activities.select(*ACTIVITY_KEY), ACTIVITY_KEY, "left_semi")

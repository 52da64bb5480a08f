"""Stream-stream join of workouts to the following night's sleep, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_add

from stridelake.analytics.selection import started
from stridelake.functions.dates import start_date
from stridelake.schemas import ACTIVITIES, ACTIVITY_KEY, NIGHT_KEY, SLEEP
from stridelake.sources.folders import new_scratch_path
from stridelake.sources.store import Store
from stridelake.streaming.runner import AVAILABLE_NOW, LiveTable, Trigger, start

_WORKOUT_COLUMNS = ("sport", "total_timer_time_s", "workout_rpe")
_RECOVERY_COLUMNS = ("overall_score", "avg_overnight_hrv", "resting_heart_rate")


def stream_activity_recovery(
    activities: DataFrame,
    sleep: DataFrame,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> LiveTable:
    """Join each activity to the following night and append the result to a table exactly once.

    Rows are buffered in Spark's join state, which holds only the output columns and is keyed by
    athlete and night. An activity's ID is derived from its start second, so the rows per key are
    bounded by the seconds in a day, however active the account is.
    """
    spark = activities.sparkSession
    table_path = f"{output_dir}/table"
    workouts = started(activities).select(
        *ACTIVITY_KEY, date_add(start_date(), 1).alias("sleep_id"), *_WORKOUT_COLUMNS
    )
    joined = workouts.join(sleep.select(*NIGHT_KEY, *_RECOVERY_COLUMNS), NIGHT_KEY)
    joined = joined.select(*workouts.columns, *_RECOVERY_COLUMNS)
    writer = joined.writeStream.format("parquet").option("path", table_path)
    query = start(spark, writer, output_dir, trigger)
    return LiveTable(
        query, lambda: spark.read.schema(joined.schema).parquet(table_path)
    )


def query_stream_activity_recovery(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stream activities and nights into a table of workouts with the following night's recovery."""
    store = Store(spark, store_dir).snapshot()
    output_dir = new_scratch_path(spark, "activity-recovery")
    activities = store.stream(ACTIVITIES)
    sleep = store.stream(SLEEP)
    return stream_activity_recovery(activities, sleep, output_dir).caught_up()

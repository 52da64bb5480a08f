"""Training totals and streaks over each athlete's full history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, grouping_id, lag, lit, unix_date

from stridelake.analytics.load.zones import with_load
from stridelake.analytics.selection import started
from stridelake.functions.dates import month_start, start_date
from stridelake.functions.numbers import sum_or_zero, total_km, total_minutes
from stridelake.schemas import ATHLETE_KEY
from stridelake.sources.store import Store

# Grain labels, indexed by Spark's grouping_id over month and sport.
_GRAINS = ["month_sport", "month", "sport", "all"]


def training_totals_rollup(activities: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate each athlete's totals by month and sport, by month, by sport, and overall.

    ``grain`` distinguishes a subtotal from the group of activities whose sport is null.
    """
    month_col, sport_col = "month_start", "sport"
    grains = [
        [*ATHLETE_KEY, month_col, sport_col],
        [*ATHLETE_KEY, month_col],
        [*ATHLETE_KEY, sport_col],
        ATHLETE_KEY,
    ]
    aggregates = {
        "sessions": count("*"),
        "total_km": total_km(),
        "total_minutes": total_minutes(),
        "ascent_m": sum_or_zero("total_ascent"),
        "total_load": sum_or_zero("points") / 60,
    }
    return (
        with_load(started(activities), records)
        .withColumn(month_col, month_start("start_time_gmt"))
        .groupingSets(grains, *grains[0])
        .agg(
            lit(_GRAINS)[grouping_id()].alias("grain"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
        .select(*ATHLETE_KEY, "grain", month_col, sport_col, *aggregates)
    )


def training_streaks(activities: DataFrame) -> DataFrame:
    """Find streaks of consecutive training days, with their totals and preceding rest days."""
    daily_totals = (
        started(activities)
        .groupBy(*ATHLETE_KEY, start_date().alias("day"))
        .agg(
            count("*").alias("sessions"),
            sum_or_zero("total_timer_time_s").alias("seconds"),
        )
    )
    # Gaps and islands: date minus row number is constant only across consecutive days.
    row_number = F.row_number().over(Window.partitionBy(*ATHLETE_KEY).orderBy("day"))
    previous_end = lag("last_date").over(
        Window.partitionBy(*ATHLETE_KEY).orderBy("first_date")
    )
    return (
        daily_totals.withColumn("streak", unix_date("day") - row_number)
        .groupBy(*ATHLETE_KEY, "streak")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            count("*").cast("int").alias("streak_days"),
            F.sum("sessions").alias("sessions"),
            (F.sum("seconds") / 60).alias("total_minutes"),
        )
        .withColumn("rest_days_before", datediff("first_date", previous_end) - 1)
        .drop("streak")
    )


def query_training_totals_rollup(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return sessions, distance, time, ascent and load by month and sport, with subtotals."""
    store = Store(spark, store_dir).snapshot()
    return training_totals_rollup(store.activities, store.records)


def query_training_streaks(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each athlete's streaks of consecutive training days and the rest days before each."""
    return training_streaks(Store(spark, store_dir).activities)

"""Daily training readiness score per athlete.

The score has four components, each ranging from 0 to 100:

* HRV and resting heart rate, each relative to the athlete's four-week baseline. A night at the
  baseline scores 70, and each standard deviation better or worse adds or subtracts 15.
* Sleep: the mean of the watch's sleep score and a duration score scaled from four to eight hours.
* Load: reduced by the previous evening's excess of fatigue over fitness, as a fraction of fatigue.
  It is null if the last four weeks had no load, because an unused watch does not imply rest.

The score is the weighted mean of the non-null components. ``coverage`` is their fraction of the
total weight, which distinguishes a score based on load alone from a complete one. Only data
available that morning is used. The weights are a coaching heuristic, not a fitted model.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    lit,
    row_number,
    when,
    zeroifnull,
)

from stridelake.analytics.load.trends import (
    CHRONIC_DAYS,
    FATIGUE_DAYS,
    FITNESS_DAYS,
    fitness_fatigue_form,
)
from stridelake.analytics.recovery.nights import baseline_columns
from stridelake.functions.numbers import clamp, safe_divide
from stridelake.periods import DEFAULT_AS_OF, ONE_DAY
from stridelake.schemas import ATHLETE_KEY
from stridelake.sources.store import Store

# Each component's weight in percent.
COMPONENT_WEIGHTS = {
    "hrv_score": 35,
    "resting_hr_score": 15,
    "sleep_score": 25,
    "load_score": 25,
}
READY_FROM, STEADY_FROM = 70, 50

_USUAL_SCORE, _SCORE_PER_DEVIATION = 70, 15
_SHORT_NIGHT_HOURS, _FULL_NIGHT_HOURS = 4, 8


def daily_readiness_score(
    activities: DataFrame, records: DataFrame, sleep: DataFrame, as_of: date
) -> DataFrame:
    """Compute daily readiness and its components through ``as_of``, omitting all-null days."""
    load_scores = _load_scores(
        fitness_fatigue_form(activities, records, as_of - ONE_DAY)
    )
    night_scores = _night_scores(sleep.filter(col("sleep_id") <= lit(as_of)))
    weights = COMPONENT_WEIGHTS.items()
    available_weight = sum(
        col(name).isNotNull().cast("int") * weight for name, weight in weights
    )
    weighted_sum = sum(zeroifnull(name) * weight for name, weight in weights)
    score = col("readiness_score")
    band = when(score >= READY_FROM, "ready").when(score >= STEADY_FROM, "steady")
    return (
        night_scores.join(load_scores, [*ATHLETE_KEY, "readiness_date"], "full")
        .filter(available_weight > 0)
        .withColumns(
            {
                "coverage": available_weight / 100,
                "readiness_score": weighted_sum / available_weight,
            }
        )
        .withColumn("readiness", band.otherwise("strained"))
    )


def _night_scores(sleep: DataFrame) -> DataFrame:
    def scale_z_score(z_score: Column) -> Column:
        return clamp(_USUAL_SCORE + _SCORE_PER_DEVIATION * z_score, 0, 100)

    # A total of 0 means that the watch was not worn, not a sleepless night.
    hours = when(col("total_sleep_seconds") > 0, col("total_sleep_seconds") / 3600)
    scaled_hours = (hours - _SHORT_NIGHT_HOURS) / (
        _FULL_NIGHT_HOURS - _SHORT_NIGHT_HOURS
    )
    duration_score = clamp(100 * scaled_hours, 0, 100)
    quality_score = clamp(col("overall_score"), 0, 100)
    return sleep.select("*", *baseline_columns()).select(
        *ATHLETE_KEY,
        col("sleep_id").alias("readiness_date"),
        scale_z_score(col("hrv_z")).alias("hrv_score"),
        scale_z_score(-col("rhr_z")).alias("resting_hr_score"),
        coalesce(
            (duration_score + quality_score) / 2, duration_score, quality_score
        ).alias("sleep_score"),
    )


def _load_scores(daily_trends: DataFrame) -> DataFrame:
    date_window = Window.partitionBy(*ATHLETE_KEY).orderBy("load_date")

    def correct_bias(ewma_col: str, time_constant: int) -> Column:
        # Both EWMAs start at 0 and fitness warms up more slowly, so new athletes would look strained.
        return col(ewma_col) / (
            1 - F.pow(1 - 1 / time_constant, row_number().over(date_window))
        )

    fitness_ratio = safe_divide(
        correct_bias("fitness", FITNESS_DAYS), correct_bias("fatigue", FATIGUE_DAYS)
    )
    has_recent_load = (
        F.max("daily_load").over(date_window.rowsBetween(1 - CHRONIC_DAYS, 0)) > 0
    )
    return daily_trends.select(
        *ATHLETE_KEY,
        date_add("load_date", 1).alias("readiness_date"),
        when(has_recent_load, 100 * clamp(fitness_ratio, 0, 1)).alias("load_score"),
    )


def query_daily_readiness_score(
    spark: SparkSession, store_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each athlete's daily readiness score from load, sleep, HRV and resting heart rate."""
    store = Store(spark, store_dir).snapshot()
    return daily_readiness_score(store.activities, store.records, store.sleep, as_of)

"""Training stress: zone-weighted load scaled by perceived exertion (RPE) and feel ratings.

If ``profiles`` is provided, load uses each athlete's custom zones and weights.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stridelake.analytics.load.zones import activity_points
from stridelake.analytics.selection import filter_by_period
from stridelake.functions.dates import start_date
from stridelake.functions.perception import (
    DEFAULT_RATING_RULES,
    RatingRules,
    feel_hundredths,
    rpe_hundredths,
)
from stridelake.operators.pruning import prune_by_activity_bounds
from stridelake.periods import DEFAULT_PERIOD, Period
from stridelake.schemas import ACTIVITY_KEY, ATHLETE_KEY
from stridelake.sources.store import Store

ATHLETE_DAY_KEYS = [*ATHLETE_KEY, "activity_date"]

# Stress is summed in integer units: load points (sixtieths) times a factor in hundredths.
UNITS_PER_SCORE = 60 * 100


def stress_points(records: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """Compute ``activity_points`` for stress scoring, where a heart rate of 0 scores no points."""
    return activity_points(records, include_lowest=False, profiles=profiles)


def score_activities(
    activities: DataFrame,
    records: DataFrame,
    rules: RatingRules = DEFAULT_RATING_RULES,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Return activities with heart-rate data, adding their date, factors and ``stress_units``."""
    return with_stress(
        activities.join(stress_points(records, profiles), ACTIVITY_KEY), rules
    )


def with_stress(
    activities: DataFrame, rules: RatingRules = DEFAULT_RATING_RULES
) -> DataFrame:
    """Add the date, rating factors and ``stress_units`` to activities that have ``points``."""
    with_factors = activities.withColumns(
        {
            "activity_date": start_date(),
            "rpe_factor": rpe_hundredths(col("workout_rpe"), rules),
            "feel_factor": feel_hundredths(col("workout_feel")),
        }
    )
    factor = col("rpe_factor") + col("feel_factor")
    return with_factors.withColumn("stress_units", col("points") * factor)


def total_stress_score() -> Column:
    """Return an aggregate expression for the total stress score of scored activities."""
    return F.sum("stress_units") / UNITS_PER_SCORE


def activity_stress(
    activities: DataFrame,
    records: DataFrame,
    rules: RatingRules = DEFAULT_RATING_RULES,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Compute stress, load, and RPE and feel factors for each activity with heart-rate data."""
    return score_activities(activities, records, rules, profiles).select(
        *ACTIVITY_KEY,
        (col("points") / 60).alias("ztrimp"),
        (col("rpe_factor") / 100).alias("rpe_multiplier"),
        (col("feel_factor") / 100).alias("feel_adjustment"),
        (col("stress_units") / UNITS_PER_SCORE).alias("activity_stress_score"),
    )


def daily_stress(
    activities: DataFrame,
    records: DataFrame,
    period: Period,
    rules: RatingRules = DEFAULT_RATING_RULES,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Sum stress per athlete and start date. Days without heart-rate data are omitted."""
    in_period = filter_by_period(activities, period)
    scored = score_activities(
        in_period, prune_by_activity_bounds(records, in_period), rules, profiles
    )
    return scored.groupBy(*ATHLETE_DAY_KEYS).agg(
        total_stress_score().alias("daily_stress_score")
    )


def query_activity_stress(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each activity's stress, with its load and subjective factors as separate columns."""
    store = Store(spark, store_dir).snapshot()
    return activity_stress(store.activities, store.records)


def query_daily_stress(
    spark: SparkSession, store_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each athlete's daily training stress over a period."""
    store = Store(spark, store_dir).snapshot()
    return daily_stress(store.activities, store.records, period)


def query_daily_stress_by_profile(
    spark: SparkSession, store_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each athlete's daily stress over a period, using their custom zones and weights."""
    store = Store(spark, store_dir).snapshot()
    return daily_stress(
        store.activities, store.records, period, profiles=store.profiles
    )

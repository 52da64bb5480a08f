"""Daily stress corrected for known biases in the standard score.

The standard score counts each sample as one second, double-counts workouts recorded on two devices,
and gives the highest multiplier to ratings from 10 to 100 and to unrated workouts. That makes it
hard to compare athletes who use different devices.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    least,
    signum,
    struct,
    unix_date,
    when,
)

from stridelake.analytics.load.stress import (
    ATHLETE_DAY_KEYS,
    total_stress_score,
    with_stress,
)
from stridelake.analytics.selection import started
from stridelake.functions.dates import epoch_second, start_date
from stridelake.functions.perception import MAX_RPE, RatingRules, ten_point_rpe
from stridelake.functions.zones import load_points
from stridelake.operators.blocks import BLOCK, with_group_aggregates, highest
from stridelake.operators.lookups import with_athlete_columns
from stridelake.operators.timeline import sample_seconds, with_next_sample
from stridelake.schemas import ACTIVITY_KEY, ATHLETE_KEY
from stridelake.sources.folders import checkpoint
from stridelake.sources.store import Store

NEUTRAL_UNRATED_RULES = RatingRules(missing_rpe_multiplier=1.0)

# Allow for clock skew and differences in start/stop times between two devices.
OVERLAP_TOLERANCE_SECONDS = 60


def corrected_daily_stress(activities: DataFrame, records: DataFrame) -> DataFrame:
    """Compute daily stress per athlete, correcting for sample duration, overlaps and RPE scale.

    Each recording is discounted by the fraction of its duration that overlaps earlier recordings
    with heart-rate data. If that is at least half, it counts toward ``double_recordings`` instead
    of ``sessions``. Unrated workouts get a multiplier of 1.
    """
    points = (
        with_next_sample(records)
        .filter(col("heart_rate").isNotNull())
        .groupBy(*ACTIVITY_KEY)
        .agg(
            F.sum(sample_seconds() * load_points(include_lowest=False)).alias("points")
        )
    )
    recordings = checkpoint(
        started(_normalize_rpe_scale(activities)).join(points, ACTIVITY_KEY)
    )
    is_duplicate = col("own_share") <= 0.5
    return (
        with_stress(_with_non_overlapping_fraction(recordings), NEUTRAL_UNRATED_RULES)
        .withColumn("stress_units", col("stress_units") * col("own_share"))
        .groupBy(*ATHLETE_DAY_KEYS)
        .agg(
            count_if(~is_duplicate).alias("sessions"),
            count_if(is_duplicate).alias("double_recordings"),
            total_stress_score().alias("corrected_stress_score"),
        )
    )


def _normalize_rpe_scale(activities: DataFrame) -> DataFrame:
    """Normalize ``workout_rpe`` to the 10-point scale.

    A 10 is ambiguous: it is the hardest rating on the 10-point scale and the easiest on the
    100-point scale. It is interpreted on the scale used by most of the athlete's other ratings.
    """
    rpe = col("workout_rpe")
    scale_votes = activities.groupBy(*ATHLETE_KEY).agg(
        F.sum(signum(rpe - float(MAX_RPE))).alias("lean")
    )
    is_min_rating = (rpe == MAX_RPE) & (col("lean") > 0)
    with_scale = with_athlete_columns(activities, scale_votes.filter(col("lean") > 0))
    return with_scale.withColumn(
        "workout_rpe", when(is_min_rating, 1).otherwise(ten_point_rpe())
    )


def _with_non_overlapping_fraction(recordings: DataFrame) -> DataFrame:
    """Add ``own_share``, the fraction of each recording's duration not covered by earlier ones."""
    start = epoch_second("start_time_gmt")
    duration = col("total_elapsed_time_s")
    by_day = recordings.withColumn(BLOCK, unix_date(start_date()))
    sort_key = struct(start, -duration, "activity_id")
    max_end = highest(start + duration)
    overlap = least(coalesce("earlier_end", start) - start, duration)
    non_overlap = duration - overlap
    fraction = (
        when(~(duration > 0).eqNullSafe(True), 1.0)
        .when((overlap <= OVERLAP_TOLERANCE_SECONDS) & (overlap < non_overlap), 1.0)
        .when(non_overlap <= OVERLAP_TOLERANCE_SECONDS, 0.0)
        .otherwise(non_overlap / duration)
    )
    with_earlier_end = with_group_aggregates(
        by_day, ATHLETE_KEY, sort_key, before={"earlier_end": max_end}
    )
    return with_earlier_end.withColumn("own_share", fraction)


def query_corrected_daily_stress(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return daily stress corrected for sparse sampling, duplicate recordings and rating scales."""
    store = Store(spark, store_dir).snapshot()
    return corrected_daily_stress(store.activities, store.records)

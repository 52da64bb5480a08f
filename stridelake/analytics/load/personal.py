"""Training load using each athlete's custom heart-rate zones and weights.

Profiles are never joined to raw samples. Samples are pre-aggregated by activity and heart rate, and
profiles are joined to activities, so samples from high-volume accounts do not cause data skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from stridelake.analytics.load.zones import profile_zone_columns, heart_rate_histogram
from stridelake.analytics.profiles import accepted_edits, usable
from stridelake.functions.dates import epoch_second, day_from_activity_id
from stridelake.operators.asof import asof_join
from stridelake.operators.lookups import with_athlete_columns
from stridelake.operators.timeline import DAY_SECONDS
from stridelake.schemas import ACTIVITY_KEY, ATHLETE_KEY, PROFILE_EDITS, ZONE_PROFILES
from stridelake.sources.store import Store

# Sentinel epoch seconds that precede any real timestamp. Stored profiles take effect at the first,
# and activities without a start time are offset from the second, so they sort after the profiles.
_PROFILE_SECOND = -(2**52)
_UNDATED_SECOND = -(2**50)


def activity_load_by_profile(
    activities: DataFrame, records: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute each activity's load using its athlete's profile.

    Invalid edges and weights fall back to their defaults independently.
    """
    settings = profiles.select(*ATHLETE_KEY, usable("hr_edges"), usable("weights"))
    with_settings = with_athlete_columns(activities, settings).withColumns(
        {
            "own_edges": col("hr_edges").isNotNull(),
            "own_weights": col("weights").isNotNull(),
        }
    )
    return _compute_load_with_settings(
        with_settings, records, "own_edges", "own_weights"
    )


def load_by_zone_history(
    activities: DataFrame, records: DataFrame, profiles: DataFrame, edits: DataFrame
) -> DataFrame:
    """Compute each activity's load using the zones as of its start time, ignoring later edits.

    ``edit_id`` identifies the accepted edit in effect. It is null for activities that precede the
    first edit or have no start time, which use the stored profile.
    """
    settings = (usable("hr_edges"), usable("weights"))
    edited = accepted_edits(edits).select(
        *ATHLETE_KEY, epoch_second("edited_at").alias("second"), "edit_id", *settings
    )
    original = profiles.select(
        *ATHLETE_KEY, lit(_PROFILE_SECOND).alias("second"), *settings
    )
    versions = edited.distinct().unionByName(original, allowMissingColumns=True)

    # Salt by activity id so that an account's undated activities don't all fall into one block.
    undated_second = (
        _UNDATED_SECOND + day_from_activity_id(col("activity_id")) % 10**8 * DAY_SECONDS
    )
    start_second = coalesce(epoch_second("start_time_gmt"), undated_second)
    activity_starts = activities.select(*ACTIVITY_KEY, start_second.alias("second"))
    with_settings = asof_join(
        activity_starts, versions, ATHLETE_KEY, "second", "edit_id", DAY_SECONDS
    )
    return _compute_load_with_settings(with_settings, records, "edit_id")


def _compute_load_with_settings(
    activities: DataFrame, records: DataFrame, *extra_cols: str
) -> DataFrame:
    """Compute load from each activity's ``hr_edges`` and ``weights``, using defaults if null."""
    weight = profile_zone_columns()["weight"]
    return (
        activities.join(
            heart_rate_histogram(records).hint("merge"), ACTIVITY_KEY, "left"
        )
        .groupBy(*ACTIVITY_KEY, *extra_cols)
        .agg((F.sum(weight * col("samples")) / 60).alias("ztrimp"))
    )


def query_activity_load_by_profile(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each activity's load using the athlete's custom zones and weights."""
    store = Store(spark, store_dir).snapshot()
    return activity_load_by_profile(store.activities, store.records, store.profiles)


def query_load_by_zone_history(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each activity's load using the zones in effect at its start time."""
    store = Store(spark, store_dir).snapshot()
    profiles = store.read(ZONE_PROFILES)
    edits = store.read(PROFILE_EDITS)
    return load_by_zone_history(store.activities, store.records, profiles, edits)

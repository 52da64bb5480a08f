"""Upsert saved edits into athlete profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, struct, when

from stridelake.analytics.profiles import accepted_edits, refused_edits
from stridelake.schemas import (
    ATHLETE_KEY,
    CURRENT_PROFILES,
    PROFILE_EDITS,
    PROFILE_SETTINGS,
    REFUSED_EDITS,
    ZONE_PROFILES,
)
from stridelake.session import run_concurrently
from stridelake.sources.folders import checkpoint_with_metrics
from stridelake.sources.store import Store


def merge_profile_edits(profiles: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply each athlete's latest accepted edit; return profiles with ``edit_id`` and ``action``.

    An edit overwrites the name and all three lists, even with null values.
    """
    latest_edit_expr = max_by(
        struct("edit_id", *PROFILE_SETTINGS), struct("edited_at", "edit_id")
    )
    latest_edits = (
        accepted_edits(edits).groupBy(*ATHLETE_KEY).agg(latest_edit_expr.alias("edit"))
    )
    existing_profiles = profiles.select(
        *ATHLETE_KEY, struct(*PROFILE_SETTINGS).alias("stored")
    )

    is_unedited = col("edit").isNull()
    settings = [
        when(is_unedited, col("stored")[name]).otherwise(col("edit")[name]).alias(name)
        for name in PROFILE_SETTINGS
    ]
    action = (
        when(is_unedited, "kept")
        .when(col("stored").isNull(), "inserted")
        .otherwise("updated")
    )
    return existing_profiles.join(latest_edits, ATHLETE_KEY, "full").select(
        *ATHLETE_KEY, *settings, "edit.edit_id", action.alias("action")
    )


def upsert_profiles(store: Store, edits: DataFrame) -> DataFrame:
    """Upsert edits into the profiles used by reports and return the updated profiles.

    New edits are appended to the edit history, and profiles are rebuilt from the full history.
    This is idempotent, and a late-arriving edit cannot overwrite a newer one. Rejected edits are
    stored with their reasons in ``refused_edits``.
    """
    new_edits = edits.join(store.read(PROFILE_EDITS), "edit_id", "left_anti").distinct()
    new_edits, metrics = checkpoint_with_metrics(new_edits, edits=count("*"))
    if metrics["edits"]:
        store.append(PROFILE_EDITS, new_edits)
    edit_history = store.read(PROFILE_EDITS)
    base_profiles = store.read(ZONE_PROFILES)
    with store.change() as change:
        run_concurrently(
            store.spark,
            lambda: change.replace(REFUSED_EDITS, refused_edits(edit_history)),
            lambda: change.replace(
                CURRENT_PROFILES, merge_profile_edits(base_profiles, edit_history)
            ),
        )
    return store.profiles


def query_upsert_profiles(spark: SparkSession, store_dir: str) -> DataFrame:
    """Upsert saved profile edits into a branch of the store, rejecting those with invalid zones."""
    store = Store(spark, store_dir)
    return upsert_profiles(store.branch(ZONE_PROFILES), store.read(PROFILE_EDITS))

"""Daily pipeline: import landed files, apply zone edits and publish the dashboard."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from stridelake.analytics.selection import filter_by_activities
from stridelake.analytics.summaries.overview import explode_by_period
from stridelake.periods import per_period, preset_periods
from stridelake.plans.dashboard import PAGE_KEY, refresh_dashboard
from stridelake.plans.imports import import_folders
from stridelake.plans.outcomes import IMPORTED, has_status
from stridelake.plans.profile_table import upsert_profiles
from stridelake.schemas import ATHLETE_KEY
from stridelake.session import run_concurrently
from stridelake.sources.landing import ACTIVITY_KIND
from stridelake.sources.store import Store


def import_and_publish(
    store: Store,
    activity_root: str,
    sleep_root: str,
    edits: DataFrame,
    as_of: date,
    output_dir: str,
) -> DataFrame:
    """Run the pipeline; return each page's key figures, ``nights`` and this run's ``new_sessions``.

    Every step is idempotent, so a run interrupted at any point is completed by the next one.
    """
    outcomes, _ = run_concurrently(
        store.spark,
        lambda: import_folders(store.spark, activity_root, sleep_root, store),
        lambda: upsert_profiles(store, edits),
    )
    key_figures = refresh_dashboard(store, as_of, output_dir)

    imported_files = outcomes.filter(
        (col("kind") == ACTIVITY_KIND.name) & has_status(IMPORTED)
    )
    new_keys = imported_files.select(
        *ATHLETE_KEY, col("item").try_cast("bigint").alias("activity_id")
    )
    rows_by_metric = {
        "new_sessions": explode_by_period(
            filter_by_activities(store.activities, new_keys), as_of
        ),
        "nights": per_period(store.sleep, col("sleep_id"), preset_periods(as_of)),
    }
    output_cols = dict.fromkeys(
        [*PAGE_KEY, "sessions", *rows_by_metric, *key_figures.columns]
    )
    for metric, df in rows_by_metric.items():
        key_figures = key_figures.join(
            df.groupBy(*PAGE_KEY).agg(count("*").alias(metric)), PAGE_KEY, "left"
        )
    return key_figures.select(*output_cols).fillna(0, list(rows_by_metric))

"""Streaming ingestion of landing files.

Each micro-batch runs through the batch importer, which deduplicates by keeping the earliest file to
arrive. The stream tracks the files it has seen (see ``discovery``) and the store tracks its
existing keys, so replays are idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from stridelake.plans.arrivals import find_arrivals
from stridelake.plans.imports import (
    import_activity_files,
    import_new_files,
    import_sleep_files,
)
from stridelake.plans.inventory import activity_inventory
from stridelake.plans.outcomes import BY_ARRIVAL, IMPORTED, REJECTED, has_status
from stridelake.schemas import (
    ACTIVITIES,
    ACTIVITY_KEY,
    ACTIVITY_FILES,
    ATHLETE_KEY,
    FILE_KEY,
    IMPORT_LOG,
    NIGHT_KEY,
    SLEEP,
    SLEEP_FILES,
)
from stridelake.sources.landing import (
    ACTIVITY_KIND,
    SLEEP_KIND,
    FileKind,
    LandingStream,
)
from stridelake.sources.store import Store
from stridelake.streaming.discovery import FileDiscoveryTracker
from stridelake.streaming.runner import (
    AVAILABLE_NOW,
    LiveTable,
    Trigger,
    for_each_batch,
)

# A table's Parquet files are not in arrival order, so splitting them across batches could change
# which duplicate is kept.
_UNLIMITED_BATCH_OPTIONS = {"maxBytesPerTrigger": None}


def stream_import_activities(
    files: LandingStream | DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW
) -> LiveTable:
    """Import a stream of activity files. The result table shows what each imported file added."""

    def read() -> DataFrame:
        imported = _get_source_files(store, ACTIVITY_KIND).join(
            store.activities, ACTIVITY_KEY
        )
        output_columns = (
            "file_name",
            "sport",
            "start_time_gmt",
            "distance_m",
            "lap_rows",
            "record_rows",
        )
        return activity_inventory(store, imported).select(
            *ACTIVITY_KEY, *output_columns
        )

    return LiveTable(
        _start(files, store, ACTIVITY_KIND, import_activity_files, trigger), read
    )


def stream_import_sleep(
    files: LandingStream | DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW
) -> LiveTable:
    """Import a stream of sleep documents. The result lists every night and its file, if any."""

    def read() -> DataFrame:
        return store.sleep.join(_get_source_files(store, SLEEP_KIND), NIGHT_KEY, "left")

    return LiveTable(
        _start(files, store, SLEEP_KIND, import_sleep_files, trigger), read
    )


def _start(
    files: LandingStream | DataFrame,
    store: Store,
    kind: FileKind,
    import_files: Callable,
    trigger: Trigger,
) -> StreamingQuery:
    store.create()
    output_dir = f"{store.path}/streams/{kind.name}"
    if isinstance(files, DataFrame):
        return for_each_batch(
            files,
            lambda batch_df, _: import_files(store, batch_df, BY_ARRIVAL),
            output_dir,
            trigger,
        )
    return _start_import_stream(files, store, f"{output_dir}_folders", trigger)


def _start_import_stream(
    files: LandingStream, store: Store, output_dir: str, trigger: Trigger
) -> StreamingQuery:
    folder = files.folder
    tracker = FileDiscoveryTracker(
        folder, f"{output_dir}/memory", files.recheck_seconds
    )

    def process_files(candidate_files: DataFrame) -> DataFrame:
        arrivals = find_arrivals(
            store.snapshot(), folder.kind, candidate_files, is_whole=tracker.is_blank()
        )
        outcomes = import_new_files(
            store, folder, arrivals, BY_ARRIVAL, files.batch_bytes
        )
        # Retry newly rejected files, as they may have been only partially written.
        return arrivals.new.listed.join(
            outcomes.filter(~has_status(REJECTED)), FILE_KEY, "left_anti"
        )

    return for_each_batch(
        files.changes, lambda *_: tracker.offer_news(process_files), output_dir, trigger
    )


def _get_source_files(store: Store, kind: FileKind) -> DataFrame:
    """Return the source ``file_name`` of each imported activity or night."""
    item = col("item").try_cast(kind.table.types[kind.item]).alias(kind.item)
    return (
        store.read(IMPORT_LOG)
        .filter((col("kind") == kind.name) & has_status(IMPORTED))
        .groupBy(*ATHLETE_KEY, item)
        .agg(max_by("file_name", struct(*BY_ARRIVAL)).alias("file_name"))
    )


def query_stream_import_activities(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stream the landed activity files into a branch of the store; return the activities added."""
    source = Store(spark, store_dir).snapshot()
    files = source.stream(ACTIVITY_FILES, **_UNLIMITED_BATCH_OPTIONS)
    return stream_import_activities(files, source.branch(ACTIVITIES)).caught_up()


def query_stream_import_sleep(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stream the landed sleep documents into a branch of the store; return its sleep table."""
    source = Store(spark, store_dir).snapshot()
    files = source.stream(SLEEP_FILES, **_UNLIMITED_BATCH_OPTIONS)
    return stream_import_sleep(files, source.branch(SLEEP)).caught_up()

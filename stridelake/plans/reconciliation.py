"""Import a landing directory tree and reconcile every file in it against the import log.

Archives, backups and misplaced files accumulate around the athletes' folders, and imports silently
ignore them. This job includes them in an audit table so that missing workouts can be traced.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, max_by, struct, when

from stridelake.plans.imports import import_folder, landing_folders
from stridelake.plans.outcomes import IMPORTED, has_status
from stridelake.schemas import IMPORT_LOG, LANDING_AUDIT, RECORDS
from stridelake.session import run_concurrently
from stridelake.sources.landing import (
    UNREADABLE_FOLDER,
    FILE_VERSION,
    LISTING_COLUMNS,
    FileKind,
    LandingFolder,
)
from stridelake.sources.store import Store

MISPLACED = "misplaced"
OTHER_NAME = "other_name"
UNOPENED = "unopened"


def reconcile_landing(
    spark: SparkSession, activity_root: str, sleep_root: str, store: Store | str
) -> DataFrame:
    """Import both roots; write and return the store's ``landing_account``, one row per file.

    A file's status is ``misplaced`` if it is not directly in an athlete's folder under the root,
    ``other_name`` if its name does not match the import pattern, and ``unopened`` if it is missing
    or inaccessible. Other files take their status from the import log, whichever run wrote it.
    ``stored_rows`` counts the activity or sleep records stored for an imported file. A folder that
    cannot be listed is also reported as ``unopened``, under its path with a trailing slash.
    """
    store = store if isinstance(store, Store) else Store(spark, store)
    store.create()
    folders = landing_folders(spark, activity_root, sleep_root)
    audits = run_concurrently(
        spark, *[partial(_import_and_reconcile, store, f) for f in folders]
    )
    with store.change() as change:
        change.replace(LANDING_AUDIT, reduce(DataFrame.union, audits))
    return store.read(LANDING_AUDIT)


def _import_and_reconcile(store: Store, folder: LandingFolder) -> DataFrame:
    """Import and audit from one listing, so a file that lands mid-run is in both or neither."""
    all_files, kind = folder.tree(), folder.kind
    ignored_status = (
        when(col("file_name") == UNREADABLE_FOLDER, UNOPENED)
        .when(isnull("athlete_id"), MISPLACED)
        .when(~kind.has_name(), OTHER_NAME)
    )
    eligible_files = all_files.filter(ignored_status.isNull())
    import_folder(store, folder, eligible_files.select(*LISTING_COLUMNS))

    outcomes = eligible_files.join(
        _read_logged_files(store.snapshot(), kind), FILE_VERSION, "left"
    )
    ignored_files = all_files.filter(ignored_status.isNotNull()).withColumn(
        "status", ignored_status
    )
    audit = outcomes.fillna(UNOPENED, "status").unionByName(
        ignored_files, allowMissingColumns=True
    )
    return audit.withColumn("kind", lit(kind.name)).select(*LANDING_AUDIT.columns)


def _read_logged_files(store: Store, kind: FileKind) -> DataFrame:
    """Return the ``status`` and ``stored_rows`` of each file in the import log."""
    import_log = store.read(IMPORT_LOG).filter(col("kind") == kind.name)
    item = col("item").try_cast(kind.table.types[kind.item]).alias(kind.item)
    outcome = max_by(struct("status", item), has_status(IMPORTED)).alias("outcome")
    files = (
        import_log.groupBy(*FILE_VERSION)
        .agg(outcome)
        .select(*FILE_VERSION, "outcome.*")
    )
    stored_rows = store.read(RECORDS if RECORDS in kind.details else kind.table)
    row_counts = stored_rows.groupBy(*kind.key).agg(count("*").alias("stored_rows"))
    imported_files = files.filter(has_status(IMPORTED)).join(
        row_counts, kind.key, "left"
    )
    skipped_files = files.filter(~has_status(IMPORTED))
    return imported_files.fillna(0, "stored_rows").unionByName(
        skipped_files, allowMissingColumns=True
    )

"""Import landed files into a store, inserting each activity and sleep record once (append-only).

Activities, their laps and records, and their import log entries are written in one atomic commit.
An import that fails before committing changes nothing and is safe to rerun. If a concurrent import
commits first, file outcomes are recomputed against the updated store.
"""

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from stridelake.operators.lookups import broadcast_if_small_by_count
from stridelake.operators.pruning import SPORT, prune_by_activity_keys
from stridelake.plans.activity_rows import (
    extract_file_activities,
    lap_rows,
    record_rows,
    with_lap_ids,
)
from stridelake.plans.arrivals import Arrivals, Lot, find_arrivals
from stridelake.plans.outcomes import (
    BY_NAME,
    BYTES_PER_FILE_ROW,
    DUPLICATE,
    REJECTED,
    ImportDecision,
    decide_file_outcomes,
    has_status,
    build_import_report,
    read_within_bounds,
)
from stridelake.schemas import (
    ACTIVITIES,
    ACTIVITY_KEY,
    ACTIVITY_FILES,
    ACTIVITY_MESSAGES,
    FILE_KEY,
    IMPORT_LOG,
    LAPS,
    RECORDS,
    REJECTED_FILES,
    SLEEP,
    SLEEP_FILES,
    Table,
)
from stridelake.session import run_concurrently
from stridelake.sources.fit_files import to_import_messages, parse_raw_messages
from stridelake.sources.folders import checkpoint_with_metrics, staging_area
from stridelake.sources.landing import (
    ACTIVITY_KIND,
    FILE_VERSION,
    SLEEP_KIND,
    FileKind,
    LandingFolder,
)
from stridelake.sources.messages import Messages, parse_text_messages
from stridelake.sources.sleep_documents import parse_sleep_files
from stridelake.sources.store import Change, Store, empty_table

log = logging.getLogger(__name__)

# Rejected files are stored with their full content, so weight each by a typical file's row count.
_ROWS_PER_REJECTED_FILE = 500
# Estimated size of a key row: athlete ID, activity ID and lap or record number.
_BYTES_PER_ROW_KEY = 32


def import_folders(
    spark: SparkSession, activity_root: str, sleep_root: str, store: Store | str
) -> DataFrame:
    """Import the landing folders into a new or existing store; return every listed file's outcome.

    Activity and sleep files are imported independently, and either root may be empty or missing.
    """
    store = store if isinstance(store, Store) else Store(spark, store)
    store.create()
    folders = landing_folders(spark, activity_root, sleep_root)
    outcomes = run_concurrently(
        spark, *[partial(import_folder, store, folder) for folder in folders]
    )
    return reduce(DataFrame.union, outcomes)


def landing_folders(
    spark: SparkSession, activity_root: str, sleep_root: str
) -> list[LandingFolder]:
    return [
        LandingFolder(spark, activity_root, ACTIVITY_KIND),
        LandingFolder(spark, sleep_root, SLEEP_KIND),
    ]


def import_folder(
    store: Store,
    folder: LandingFolder,
    listing: DataFrame | None = None,
    precedence: tuple[str, ...] = BY_NAME,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Import one landing folder, optionally from a fresh ``listing``; return each file's outcome.

    Previously processed files are reported as skipped without being opened, so a run only lists
    the folder and reads new files. If ``batch_bytes`` is set, new files are committed in batches.
    """
    snapshot, kind = store.snapshot(), folder.kind
    arrivals = find_arrivals(
        snapshot, kind, folder.listing() if listing is None else listing
    )
    outcomes = import_new_files(store, folder, arrivals, precedence, batch_bytes)
    if skipped_count := arrivals.everything.files - arrivals.new.files:
        log.info(
            "%s files: %d skipped, as earlier imports had settled them",
            kind.name,
            skipped_count,
        )
        skipped_files = arrivals.everything.listed.join(
            arrivals.new.listed, FILE_KEY, "left_anti"
        )
        outcomes = outcomes.union(_as_skipped(snapshot, kind, skipped_files))
    return outcomes


def import_new_files(
    store: Store,
    folder: LandingFolder,
    arrivals: Arrivals,
    precedence: tuple[str, ...],
    batch_bytes: int | None,
) -> DataFrame:
    """Import the new files in ``arrivals``; return outcomes for those that could be opened."""
    kind = folder.kind
    batches = arrivals.new.oldest_first(batch_bytes)

    def import_batch(
        change: Change, batch: Lot, outcomes: DataFrame, unread_count: int
    ) -> tuple[DataFrame, int]:
        if unread_count:
            files = folder.dealt(batch.listed, batch.files, batch.size)
            decision = _load_files(change, kind, files, precedence, folder)
            outcomes = outcomes.union(decision.outcomes.select(*IMPORT_LOG.columns))
            unread_count -= decision.files
        if not unread_count:
            arrivals.settle(change)
        elif batch is batches[-1]:
            arrivals.settle(change, open_days=arrivals.days_missing_from(outcomes))
        return outcomes, unread_count

    outcomes, unread_count = empty_table(store.spark, IMPORT_LOG), arrivals.new.files
    for batch in batches:
        outcomes, unread_count = store.transact(
            import_batch, batch, outcomes, unread_count
        )
    if unread_count:
        log.warning(
            "%d %s files could not be opened and are left for later",
            unread_count,
            kind.name,
        )
    _log_import_report(outcomes)
    return outcomes


def import_activity_files(
    store: Store, files: DataFrame, precedence: tuple[str, ...] = BY_NAME
) -> DataFrame:
    """Import a DataFrame of binary activity files, decoding each once; return their outcomes."""
    return _load_and_commit(store, _load_files, ACTIVITY_KIND, files, precedence)


def import_sleep_files(
    store: Store, files: DataFrame, precedence: tuple[str, ...] = BY_NAME
) -> DataFrame:
    """Import a DataFrame of sleep documents; return their outcomes."""
    return _load_and_commit(store, _load_files, SLEEP_KIND, files, precedence)


def import_messages(store: Store, decoded: DataFrame) -> DataFrame:
    """Import already decoded activity files; return their outcomes."""

    def load_messages(change: Change, messages: Messages) -> ImportDecision:
        decision = decide_file_outcomes(
            change, ACTIVITY_KIND, extract_file_activities(messages)
        )
        _write(change, ACTIVITY_KIND, decision, messages)
        return decision

    return _load_and_commit(store, load_messages, parse_text_messages(decoded))


def _load_and_commit(
    store: Store, load_fn: Callable[..., ImportDecision], *args
) -> DataFrame:
    store.create()
    return store.transact(load_fn, *args).outcomes.select(*IMPORT_LOG.columns)


def _load_files(
    change: Change,
    kind: FileKind,
    files: DataFrame,
    precedence: tuple[str, ...],
    folder: LandingFolder | None = None,
) -> ImportDecision:
    """Parse, classify and write ``files``, given as rows with content or a ``folder`` listing."""
    with staging_area(change.spark) as stage:
        messages = None
        if kind == ACTIVITY_KIND:
            messages = to_import_messages(
                stage(parse_raw_messages(files, folder, flat=True))
            )
            parsed_files = extract_file_activities(messages)
        else:
            parsed_files = parse_sleep_files(
                folder.with_content(files) if folder else files
            )
        decision = decide_file_outcomes(change, kind, parsed_files, precedence)
        with_content = (
            folder.with_content
            if folder
            else partial(decision.with_content_from, files)
        )
        _write(change, kind, decision, messages, with_content)
    return decision


def _write(
    change: Change,
    kind: FileKind,
    decision: ImportDecision,
    messages: Messages | None,
    with_content: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Write all outputs of ``decision``, in any order since none is visible before the commit."""
    imported_files = broadcast_if_small_by_count(
        decision.chosen, decision.imported, BYTES_PER_FILE_ROW
    )

    def write_records() -> None:
        change.append(
            RECORDS,
            _exclude_existing_rows(
                change, RECORDS, record_rows(messages, imported_files), decision
            ),
        )

    def write_laps() -> None:
        laps = _exclude_existing_rows(
            change, LAPS, lap_rows(messages, imported_files), decision
        )
        change.append(LAPS, *with_lap_ids(laps, change.reserve_lap_ids))

    write_tasks = [write_records, write_laps] if decision.imported and messages else []
    if decision.imported:
        write_tasks.append(
            partial(change.append, kind.table, decision.chosen, decision.files)
        )
    if decision.news:
        write_tasks.append(
            partial(change.append, IMPORT_LOG, decision.unlogged, decision.files)
        )
    if with_content and (rejected_count := decision.new_rejects[0]):
        rejected_files = with_content(decision.unlogged.filter(has_status(REJECTED)))
        estimated_rows = max(rejected_count * _ROWS_PER_REJECTED_FILE, decision.files)
        write_tasks.append(
            partial(change.append, REJECTED_FILES, rejected_files, estimated_rows)
        )
    if write_tasks:
        change.claim_keys(kind.table)
    run_concurrently(change.spark, *write_tasks)


def _exclude_existing_rows(
    store: Store, table: Table, rows: DataFrame, decision: ImportDecision
) -> DataFrame:
    """Return the laps or records of new activities that are not already in ``table``.

    Existing rows can only be orphans whose activity was lost by another tool. One scan of the
    stored keys finds them. The new rows are shuffled only if the orphans are too many to broadcast.
    """
    if not store.parts(table, decision.span[0]):
        return rows
    existing_rows = read_within_bounds(store, table, decision.span)
    if SPORT in existing_rows.columns:
        # Records with a sport already have an activity; this filter lets the scan skip their files.
        existing_rows = existing_rows.filter(col(SPORT).isNull())
    new_keys = decision.chosen.select(*ACTIVITY_KEY)
    join_keys = [*ACTIVITY_KEY, table.numbered_by]
    orphans = (
        prune_by_activity_keys(existing_rows, new_keys)
        .select(*join_keys)
        .join(new_keys, ACTIVITY_KEY, "left_semi")
    )
    orphans, metrics = checkpoint_with_metrics(orphans, count=count("*"))
    if not metrics["count"]:
        return rows
    orphans = broadcast_if_small_by_count(orphans, metrics["count"], _BYTES_PER_ROW_KEY)
    return rows.join(orphans, join_keys, "left_anti")


def _as_skipped(store: Store, kind: FileKind, skipped_files: DataFrame) -> DataFrame:
    """Return outcomes for processed files: rejected files stay rejected, the rest are duplicates."""
    import_log = store.read(IMPORT_LOG).filter(col("kind") == kind.name)
    status = when(has_status(REJECTED), REJECTED).otherwise(DUPLICATE)
    reason = when(has_status(REJECTED), col("reason")).otherwise(
        "seen by an earlier import"
    )
    log_entries = import_log.join(
        skipped_files, FILE_VERSION, "left_semi"
    ).dropDuplicates(FILE_VERSION)
    return log_entries.withColumns({"status": status, "reason": reason}).select(
        *IMPORT_LOG.columns
    )


def _log_import_report(outcomes: DataFrame) -> None:
    for counts in (
        build_import_report(outcomes).collect()
        if log.isEnabledFor(logging.INFO)
        else []
    ):
        log.info(
            "%(kind)s files: %(processed)d processed, %(imported)d imported, %(skipped)d skipped"
            " (%(duplicate)d duplicate, %(rejected)d rejected)",
            counts.asDict(),
        )


def _dry_run_message_import(
    spark: SparkSession, store_dir: str, table: Table
) -> DataFrame:
    source = Store(spark, store_dir)
    branch = source.branch(ACTIVITIES)
    import_messages(branch, source.read(ACTIVITY_MESSAGES))
    return branch.own_rows(table)


def _dry_run_file_import(spark: SparkSession, store_dir: str) -> DataFrame:
    source = Store(spark, store_dir)
    branch = source.branch(ACTIVITIES, SLEEP)
    run_concurrently(
        spark,
        lambda: import_activity_files(branch, source.read(ACTIVITY_FILES)),
        lambda: import_sleep_files(branch, source.read(SLEEP_FILES)),
    )
    _log_import_report(import_log := branch.read(IMPORT_LOG))
    return import_log


def query_import_activities(spark: SparkSession, store_dir: str) -> DataFrame:
    """Import the landed messages into a branch of the store; return the activities added."""
    return _dry_run_message_import(spark, store_dir, ACTIVITIES).select(
        *ACTIVITIES.columns
    )


def query_import_laps(spark: SparkSession, store_dir: str) -> DataFrame:
    """Import the landed messages into a branch of the store; return the laps added."""
    output_cols = dict.fromkeys([*ACTIVITY_KEY, "lap_number", *LAPS.columns])
    return _dry_run_message_import(spark, store_dir, LAPS).select(*output_cols)


def query_import_records(spark: SparkSession, store_dir: str) -> DataFrame:
    """Import the landed messages into a branch of the store; return the records added."""
    output_cols = dict.fromkeys([*ACTIVITY_KEY, "record_number", *RECORDS.columns])
    return _dry_run_message_import(spark, store_dir, RECORDS).select(*output_cols)


def query_import_sleep(spark: SparkSession, store_dir: str) -> DataFrame:
    """Import the landed sleep documents into a branch of the store; return the rows added."""
    source = Store(spark, store_dir)
    branch = source.branch(SLEEP)
    import_sleep_files(branch, source.read(SLEEP_FILES))
    return branch.own_rows(SLEEP)


def query_import_file_outcomes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Import the landed files into a branch of the store; return its import log."""
    import_log = _dry_run_file_import(spark, store_dir)
    return import_log.select(
        "athlete_id", "kind", "file_name", "item", "status", "reason"
    )


def query_import_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """Import the landed files into a branch of the store; return each athlete's file counts."""
    return build_import_report(_dry_run_file_import(spark, store_dir), "athlete_id")

"""Apply corrections that imports skip as duplicates.

Imports are append-only, so a rescored sleep record or a trimmed and re-uploaded workout is logged
as a duplicate. A revision replaces the entire item with its latest landed version. Only the
affected month partitions are rewritten, and the old rows are archived in the ``replaced_*`` tables
with a reference to the file that replaced them, all in one atomic commit.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from stridelake.operators.lookups import left_join_salted
from stridelake.plans.activity_rows import (
    extract_file_activities,
    lap_rows,
    record_rows,
    with_lap_ids,
)
from stridelake.plans.imports import landing_folders
from stridelake.plans.outcomes import (
    BY_ARRIVAL,
    DUPLICATE,
    IMPORTED,
    has_status,
    partition_bounds,
)
from stridelake.schemas import (
    ACTIVITY_FILES,
    FILE_KEY,
    IMPORT_LOG,
    LAPS,
    RECORDS,
    REPLACED_TABLES,
    REVISIONS,
    SLEEP_FILES,
    TRAINING_TABLES,
    Table,
)
from stridelake.session import run_concurrently
from stridelake.sources.commits import STORED_IN
from stridelake.sources.filing import row_salt
from stridelake.sources.fit_files import to_import_messages, parse_raw_messages
from stridelake.sources.folders import checkpoint_with_metrics, staging_area
from stridelake.sources.landing import (
    ACTIVITY_KIND,
    FILE_VERSION,
    SLEEP_KIND,
    FileKind,
    LandingFolder,
)
from stridelake.sources.sleep_documents import parse_sleep_files
from stridelake.sources.store import Change, Store

# The column that the report compares before and after a revision, by file kind.
_COMPARISON_COLUMNS = {
    ACTIVITY_KIND.name: "distance_m",
    SLEEP_KIND.name: "total_sleep_seconds",
}


def revise_from_folders(
    spark: SparkSession, activity_root: str, sleep_root: str, store: Store | str
) -> DataFrame:
    """Run ``apply_revisions`` on landing folders, reading only files that may be corrections."""
    store = store if isinstance(store, Store) else Store(spark, store)
    folders = landing_folders(spark, activity_root, sleep_root)
    return apply_revisions(
        store, *[_read_candidate_corrections(store, folder) for folder in folders]
    )


def apply_revisions(
    store: Store, activity_files: DataFrame, sleep_files: DataFrame
) -> DataFrame:
    """Replace stored activities and sleep records with the version in their latest valid file.

    Ties on landing time go to the highest file name. Items missing from the store are not inserted,
    and items loaded from the same or a later file are unchanged, so the operation is idempotent.
    Returns one row per replaced item: its file, and its comparison value, lap count and record
    count before and after.
    """
    store.create()
    with store.change() as change, staging_area(store.spark) as stage:
        messages = to_import_messages(
            stage(parse_raw_messages(activity_files, flat=True))
        )

        def build_rows(
            table: Table, latest_versions: DataFrame, _: list[int]
        ) -> DataFrame:
            if table == LAPS:
                return with_lap_ids(
                    lap_rows(messages, latest_versions), change.reserve_lap_ids
                )[0]
            return (
                record_rows(messages, latest_versions)
                if table == RECORDS
                else latest_versions
            )

        activity_revisions, sleep_revisions = run_concurrently(
            store.spark,
            partial(
                revise,
                change,
                ACTIVITY_KIND,
                extract_file_activities(messages),
                build_rows,
            ),
            partial(
                revise, change, SLEEP_KIND, parse_sleep_files(sleep_files), build_rows
            ),
        )
    snapshot = store.snapshot()
    report = _build_revision_report(snapshot, ACTIVITY_KIND, *activity_revisions)
    return report.union(_build_revision_report(snapshot, SLEEP_KIND, *sleep_revisions))


def revise(
    change: Change,
    kind: FileKind,
    versions: DataFrame,
    rows_of: Callable[[Table, DataFrame, list[int]], DataFrame],
) -> tuple[DataFrame, list[int]]:
    """Replace items with their latest ``versions``; return those applied and their partition months.

    Each version has a file, its landing time and the item's key. ``rows_of`` takes a table, the
    selected versions and their months, and must return at least that table's replacement rows.
    """
    latest_versions, count, months = _select_latest_versions(change, kind, versions)
    files = latest_versions.select(*kind.key, *BY_ARRIVAL)
    commits = latest_versions.select(*kind.key, STORED_IN)

    def replace_rows(table: Table) -> None:
        parts = change.parts(table, months)
        salt = row_salt(table)
        existing_rows = change.scan(table, parts, with_commit=True)
        existing_rows = left_join_salted(existing_rows, files, kind.key, salt)
        new_rows = rows_of(table, latest_versions, months).drop(STORED_IN)
        new_rows = left_join_salted(new_rows, commits, kind.key, salt).filter(
            isnotnull(STORED_IN)
        )
        unchanged_rows = existing_rows.filter(isnull("file_name"))
        change.append(
            REPLACED_TABLES[table.name], existing_rows.filter(isnotnull("file_name"))
        )
        change.rewrite(
            table, parts, unchanged_rows.unionByName(new_rows, allowMissingColumns=True)
        )

    if count:
        log_revisions = partial(
            change.append, REVISIONS, _with_kind_and_item(latest_versions, kind), count
        )
        run_concurrently(
            change.spark,
            log_revisions,
            *[partial(replace_rows, t) for t in (kind.table, *kind.details)],
        )
    return latest_versions, months


def get_logged_versions(log_df: DataFrame, kind: FileKind) -> DataFrame:
    """Return one kind's import log or ``revisions`` rows in the schema that ``revise`` expects."""
    item = col("item").try_cast(kind.table.types[kind.item]).alias(kind.item)
    return log_df.filter(col("kind") == kind.name).select(*FILE_VERSION, item)


def _select_latest_versions(
    store: Store, kind: FileKind, versions: DataFrame
) -> tuple[DataFrame, int, list[int]]:
    """Return the versions to apply (with each stored item's commit), their count and months."""
    valid_versions = versions.filter(isnotnull(kind.item))
    valid_versions, input_metrics = checkpoint_with_metrics(
        valid_versions, span=partition_bounds(kind.table)
    )
    existing_rows = store.scan(
        kind.table, store.parts(kind.table, input_metrics["span"][0]), with_commit=True
    )
    logs = [store.read(IMPORT_LOG).filter(has_status(IMPORTED)), store.read(REVISIONS)]
    applied_versions = reduce(
        DataFrame.union, [get_logged_versions(log_df, kind) for log_df in logs]
    )

    def get_latest_per_key(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(*kind.key).agg(F.max(struct(*BY_ARRIVAL)).alias(alias))

    pending_files = (
        get_latest_per_key(valid_versions, "landed")
        .join(
            existing_rows.groupBy(*kind.key).agg(F.min(STORED_IN).alias(STORED_IN)),
            kind.key,
        )
        .join(get_latest_per_key(applied_versions, "applied"), kind.key, "left")
        .filter(isnull("applied") | (col("landed") > col("applied")))
        .select("athlete_id", "landed.file_name", STORED_IN)
    )
    latest_versions, metrics = checkpoint_with_metrics(
        valid_versions.join(pending_files, FILE_KEY),
        count=F.count("*"),
        span=partition_bounds(kind.table),
    )
    return latest_versions, metrics["count"], metrics["span"][0]


def _read_candidate_corrections(store: Store, folder: LandingFolder) -> DataFrame:
    logs = [
        store.read(IMPORT_LOG).filter(~has_status(DUPLICATE)),
        store.read(REVISIONS),
    ]
    processed_versions = reduce(
        DataFrame.union, [get_logged_versions(log_df, folder.kind) for log_df in logs]
    )
    candidates, metrics = checkpoint_with_metrics(
        folder.listing().join(processed_versions, FILE_VERSION, "left_anti"),
        files=F.count("*"),
        size=zeroifnull(F.sum("size_bytes")),
    )
    return folder.read(candidates, **metrics)


def _with_kind_and_item(items: DataFrame, kind: FileKind) -> DataFrame:
    return items.withColumns(
        {"kind": lit(kind.name), "item": col(kind.item).cast("string")}
    )


def _build_revision_report(
    store: Store, kind: FileKind, latest_versions: DataFrame, months: list[int]
) -> DataFrame:
    """Build the before/after report by reading back the replaced and current rows."""
    report = _with_kind_and_item(latest_versions.select(*kind.key, *BY_ARRIVAL), kind)
    aggs_by_phase = {}
    for phase, group_cols in (
        ("before", [*kind.key, *BY_ARRIVAL]),
        ("after", kind.key),
    ):
        table_dfs = []
        for table in (kind.table, *kind.details):
            table_df = store.read(
                REPLACED_TABLES[table.name] if phase == "before" else table, months
            )
            value = (
                col(_COMPARISON_COLUMNS[kind.name])
                if table == kind.table
                else lit(None)
            )
            table_dfs.append(
                table_df.select(
                    *group_cols, lit(table.name).alias("of"), value.alias("value")
                )
            )
        aggs = {f"value_{phase}": F.max("value").cast("double")}
        aggs |= {
            f"{t.name}_{phase}": count_if(col("of") == t.name) for t in (LAPS, RECORDS)
        }
        grouped = reduce(DataFrame.union, table_dfs).groupBy(*group_cols)
        report = report.join(
            grouped.agg(*[expr.alias(name) for name, expr in aggs.items()]), group_cols
        )
        aggs_by_phase[phase] = aggs
    metric_cols = [name for pair in zip(*aggs_by_phase.values()) for name in pair]
    return report.select("athlete_id", "kind", "item", "file_name", *metric_cols)


def query_apply_revisions(spark: SparkSession, store_dir: str) -> DataFrame:
    """Apply the landed corrections to a branch of the store; return the before/after report."""
    source = Store(spark, store_dir).snapshot()
    files = source.read(ACTIVITY_FILES), source.read(SLEEP_FILES)
    return apply_revisions(source.branch(*TRAINING_TABLES), *files)

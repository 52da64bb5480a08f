"""Classify landed files and build their import log entries.

A file is ``rejected`` if it cannot be parsed, ``imported`` if it is the first to contain an
activity or sleep record missing from the store, and a ``duplicate`` otherwise. The log is committed
atomically with the data, so any logged file has been fully processed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from stridelake.operators.lookups import broadcast_if_small_by_count
from stridelake.operators.pruning import bounds, in_bounds
from stridelake.schemas import FILE_KEY, IMPORT_LOG, Table
from stridelake.sources.filing import partition_month
from stridelake.sources.folders import checkpoint_with_metrics
from stridelake.sources.landing import FILE_VERSION, FileKind
from stridelake.sources.store import Store

IMPORTED = "imported"
DUPLICATE = "duplicate"
REJECTED = "rejected"

# Sort orders for deduplicating files with the same activity or sleep record; the first is kept.
BY_NAME = ("file_name",)
BY_ARRIVAL = ("landed_at", "file_name")

# Upper bound on the combined size of a file's name, kind and reason.
BYTES_PER_FILE_ROW = 512
_BUCKET_SQL = "pmod(hash(athlete_id, file_name), 16384)"


@dataclass(frozen=True)
class ImportDecision:
    """Per-file outcomes with the import log's columns, and metrics collected while computing them.

    ``span`` holds the ``partition_bounds`` of the files' keys in the target table. ``news`` counts
    the outcomes not yet logged. ``new_rejects`` holds the count, hash buckets and landing time
    bounds of the rejected files among them.
    """

    outcomes: DataFrame
    span: Sequence
    files: int
    imported: int
    news: int
    new_rejects: Sequence

    @property
    def chosen(self) -> DataFrame:
        return self.outcomes.filter(has_status(IMPORTED))

    @property
    def unlogged(self) -> DataFrame:
        return self.outcomes.filter(_needs_log_entry()).select(*IMPORT_LOG.columns)

    def with_content_from(
        self, files: DataFrame, rejected_files: DataFrame
    ) -> DataFrame:
        """Join newly rejected files to their content, pruning ``files`` to avoid a full rescan."""
        count, buckets, landed_bounds = self.new_rejects
        in_buckets = expr(f"{_BUCKET_SQL} IN ({', '.join(map(str, buckets))})")
        candidates = files.filter(
            in_buckets & in_bounds("landed_at", "timestamp_ntz", landed_bounds)
        )
        contents = candidates.select(
            *FILE_KEY, col("content").cast("binary").alias("content")
        )
        return contents.join(
            broadcast_if_small_by_count(rejected_files, count, BYTES_PER_FILE_ROW),
            FILE_KEY,
        )


def has_status(status: str) -> Column:
    return col("status") == status


def partition_bounds(table: Table) -> Column:
    """Return an aggregate of the partition months and the min and max of ``table.filed_by``."""
    return struct(collect_set(partition_month(table)), bounds(table.filed_by))


def read_within_bounds(store: Store, table: Table, scan_bounds: Sequence) -> DataFrame:
    """Read rows within the given ``partition_bounds``, so cost does not grow with table history."""
    (months, value_bounds), column = scan_bounds, table.filed_by
    predicate = (
        in_bounds(column, table.types[column], value_bounds) | col(column).isNull()
    )
    return store.read(table, months).filter(predicate)


def decide_file_outcomes(
    store: Store,
    kind: FileKind,
    files: DataFrame,
    precedence: tuple[str, ...] = BY_NAME,
) -> ImportDecision:
    """Classify ``files`` (one row per file) without writing to the store.

    Each row has either a value in the key column of ``kind`` or a null key and a ``reason``. Files
    are deduplicated by aggregation, so many copies of one file cost no more than distinct files.
    """
    files, input_metrics = checkpoint_with_metrics(
        files,
        count=F.count("*"),
        keys=partition_bounds(kind.table),
        landed=partition_bounds(IMPORT_LOG),
    )
    files_to_import = (
        files.filter(col(kind.item).isNotNull())
        .groupBy(*kind.key)
        .agg(min_by("file_name", struct(*precedence)).alias("file_name"))
        .join(
            read_within_bounds(store, kind.table, input_metrics["keys"]),
            kind.key,
            "left_anti",
        )
        .select(*FILE_KEY, lit(True).alias("is_chosen"))
    )
    files = files.join(
        broadcast_if_small_by_count(
            files_to_import, input_metrics["count"], BYTES_PER_FILE_ROW
        ),
        FILE_KEY,
        "left",
    )
    status = (
        when(col(kind.item).isNull(), REJECTED)
        .when(col("is_chosen"), IMPORTED)
        .otherwise(DUPLICATE)
    )
    reason = when(status == DUPLICATE, "stored from another file").otherwise(
        col("reason")
    )
    item = col(kind.item).cast("string")
    log_cols = {
        "kind": lit(kind.name),
        "item": item,
        "status": status,
        "reason": reason,
    }
    is_new_reject = _needs_log_entry() & has_status(REJECTED)
    outcomes, outcome_metrics = checkpoint_with_metrics(
        _with_is_logged(store, kind, files, input_metrics["landed"]).withColumns(
            log_cols
        ),
        imported=count_if(has_status(IMPORTED)),
        news=count_if(_needs_log_entry()),
        new_rejects=struct(
            count_if(is_new_reject),
            collect_set(when(is_new_reject, expr(_BUCKET_SQL))),
            bounds(when(is_new_reject, col("landed_at"))),
        ),
    )
    return ImportDecision(
        outcomes, input_metrics["keys"], input_metrics["count"], **outcome_metrics
    )


def build_import_report(outcomes: DataFrame, *group_cols: str) -> DataFrame:
    """Count files by ``group_cols`` and kind; ``skipped`` is duplicate plus rejected."""
    counts = [
        count_if(has_status(status)).alias(status)
        for status in (IMPORTED, DUPLICATE, REJECTED)
    ]
    return (
        outcomes.groupBy(*group_cols, "kind")
        .agg(F.count("*").alias("processed"), *counts)
        .withColumn("skipped", col(DUPLICATE) + col(REJECTED))
    )


def _needs_log_entry() -> Column:
    return col("is_logged").isNull() | has_status(IMPORTED)


def _with_is_logged(
    store: Store, kind: FileKind, files: DataFrame, landed_bounds: Sequence
) -> DataFrame:
    """Add ``is_logged``: true for files already in the import log, null otherwise."""
    # Join on a struct for null-safe equality, since decoded messages have null landing times.
    version = struct(*FILE_VERSION).alias("version")
    logged_versions = (
        read_within_bounds(store, IMPORT_LOG, landed_bounds)
        .filter(col("kind") == kind.name)
        .select(version, lit(True).alias("is_logged"))
        .distinct()
    )
    return (
        files.select("*", version)
        .join(logged_versions, "version", "left")
        .drop("version")
    )

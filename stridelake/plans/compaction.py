"""Compaction of the small files left by imports, to keep reads fast.

Only small parts that share a month are rewritten, so the cost scales with new data rather than the
full history. Readers switch to the merged files atomically, so compaction is safe to interrupt.
Replaced files are retired, not deleted: no report or stream lists or reads them again, and the
storage retention policy can remove them.
"""

import logging
from collections import Counter
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, zeroifnull

from stridelake.operators.pruning import SPORT
from stridelake.schemas import (
    ACTIVITIES,
    IMPORT_LOG,
    RECORDS,
    REJECTED_FILES,
    TRAINING_TABLES,
    Table,
)
from stridelake.session import run_concurrently
from stridelake.sources.commits import PartsByTable, month_of_part, part_path
from stridelake.sources.filing import with_sport
from stridelake.sources.folders import get_size_bytes
from stridelake.sources.store import Store, is_filed

log = logging.getLogger(__name__)

# Parts of at least this size gain no read performance from being merged.
LARGE_PART_BYTES = 16 << 20


@dataclass(frozen=True)
class CompactionResult:
    table_name: str
    files_before: int
    bytes_before: int
    files_after: int
    bytes_after: int
    retired: list[str]


def compact_store(store: Store) -> list[CompactionResult]:
    """Compact the training, import log and rejected files tables, returning a result for each."""
    tables = filter(store.has, (*TRAINING_TABLES, IMPORT_LOG, REJECTED_FILES))
    results = run_concurrently(
        store.spark, *[partial(compact_table, store, table) for table in tables]
    )
    for result in results:
        log.info(
            "%(table_name)s: from %(files_before)d files (%(bytes_before)d bytes)"
            " to %(files_after)d (%(bytes_after)d); retired: %(retired)s",
            vars(result),
        )
    return results


def compact_table(store: Store, table: Table) -> CompactionResult:
    """Merge a table's small parts into one per month. Write nothing if it is already compacted."""
    with store.change() as change:
        parts = change.parts(table)
        before = _count_files_and_bytes(store, parts)
        parts_to_merge = select_parts_to_merge(store, parts)
        if parts_to_merge:
            df = change.scan(table, parts_to_merge, with_commit=True)
            if table == RECORDS and change.has(ACTIVITIES):
                df = _marked(df, change.activities)
            change.rewrite(table, parts_to_merge, df)
    after = (
        _count_files_and_bytes(store, store.parts(table)) if parts_to_merge else before
    )
    return CompactionResult(
        table.name, *before, *after, [part_path(store.path, p) for p in parts_to_merge]
    )


def select_parts_to_merge(store: Store, parts: PartsByTable) -> PartsByTable:
    """Return the small parts that share a month.

    If any part was written by an external tool, return all parts, since it may contain any month.
    """

    def is_small(part: str) -> bool:
        return (
            get_size_bytes(store.spark, part_path(store.path, part)) < LARGE_PART_BYTES
        )

    if not all(map(is_filed, parts)):
        return parts
    small_parts = filter(is_small, _filter_parts_sharing_month(parts))
    return _filter_parts_sharing_month({part: parts[part] for part in small_parts})


def _filter_parts_sharing_month(parts: PartsByTable) -> PartsByTable:
    month_counts = Counter(map(month_of_part, parts))
    return {
        part: commits
        for part, commits in parts.items()
        if month_counts[month_of_part(part)] > 1
    }


def _marked(records: DataFrame, activities: DataFrame) -> DataFrame:
    """Backfill the sport on samples that lack it, so that reports can use it for data skipping."""
    if SPORT not in records.columns:
        return with_sport(records, activities)
    enriched = with_sport(records.withColumnRenamed(SPORT, "known"), activities)
    return enriched.withColumn(SPORT, coalesce("known", SPORT))


def _count_files_and_bytes(store: Store, parts: PartsByTable) -> tuple[int, int]:
    if not parts:
        return 0, 0
    paths = [part_path(store.path, part) for part in parts]
    files = store.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files.agg(count("*"), zeroifnull(F.sum("length"))).first()

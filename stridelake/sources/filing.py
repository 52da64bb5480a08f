"""Physical table layout: rows are partitioned by month and sorted to enable data skipping."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    pmod,
    spark_partition_id,
    when,
    year,
    zeroifnull,
)

from stridelake.functions.dates import month_from_activity_id
from stridelake.operators.pruning import MONTH, SPORT, sport_group
from stridelake.operators.timeline import RECORDS_PER_BLOCK
from stridelake.schemas import ACTIVITY_KEY, RECORDS, Table
from stridelake.sources.commits import STORED_IN
from stridelake.sources.folders import checkpoint

# A single task writes this many rows quickly; repartitioning would only create small files.
FEW_ROWS = 100_000
# Sized so that a task can sort one file's samples in memory.
SAMPLES_PER_FILE = 1_000_000
# Rows with this column are already partitioned for writing, with one output file per task.
FILE_NUMBER = "file_number"
# Scans skip whole Parquet pages, so keep sample pages shorter than most recordings.
_SAMPLES_PER_PAGE = 1_000


def partition_month(table: Table) -> Column:
    """Return a row's yyyyMM partition value, or 0 if it has no activity ID or date."""
    source_col = col(table.filed_by)
    month = (
        month_from_activity_id(source_col)
        if table.by_activity
        else year(source_col) * 100 + F.month(source_col)
    )
    return zeroifnull(month)


def row_salt(table: Table) -> Column:
    """Return a join salt that splits a very long activity's laps or samples to reduce skew."""
    return (
        floor(col(table.numbered_by) / RECORDS_PER_BLOCK)
        if table.numbered_by
        else lit(0)
    )


def with_sport(records: DataFrame, activities: DataFrame) -> DataFrame:
    """Add the activity's sport to samples before writing; null if it is missing or ambiguous."""
    unique_sport = when(
        F.min(sport_group()) == F.max(sport_group()), F.min(sport_group())
    )
    sports = activities.groupBy(*ACTIVITY_KEY).agg(unique_sport.alias(SPORT))
    return repartition_and_left_join(records.drop(SPORT), sports)


def repartition_and_left_join(
    records: DataFrame, activity_attrs: DataFrame
) -> DataFrame:
    """Repartition samples by output file and left join per-activity attributes onto them.

    The join and ``write_partitioned`` share a single shuffle. Each month's file count scales with
    its sample count, and very long recordings are salted across those files. A single preliminary
    scan of the keys determines both the size of each month and the activities in each file.
    """
    month = partition_month(RECORDS)
    salt = row_salt(RECORDS)
    blocks = checkpoint(records.groupBy(*ACTIVITY_KEY, salt.alias("salt")).count())
    month_sizes = sorted(
        blocks.groupBy(month).sum("count").collect(), key=lambda row: -row[1]
    )
    files_per_month = {
        key: -(-num_samples // SAMPLES_PER_FILE) for key, num_samples in month_sizes
    } or {0: 1}
    *file_offsets, total_files = accumulate(files_per_month.values(), initial=0)
    file_offset, num_files = (
        expr(
            f"map({', '.join(f'{key}L, {value}' for key, value in zip(files_per_month, values))})"
        )[month]
        for values in (file_offsets, files_per_month.values())
    )
    samples, blocks = (
        df.withColumn(
            FILE_NUMBER, file_offset + pmod(F.hash(*ACTIVITY_KEY, salt_col), num_files)
        )
        for df, salt_col in ((records, salt), (blocks, "salt"))
    )
    join_keys = [FILE_NUMBER, *ACTIVITY_KEY]
    replicated_attrs = (
        blocks.select(join_keys).distinct().join(activity_attrs, ACTIVITY_KEY)
    )
    samples, replicated_attrs = (
        df.repartitionById(total_files, FILE_NUMBER)
        for df in (samples, replicated_attrs)
    )
    return samples.join(replicated_attrs.hint("shuffle_hash"), join_keys, "left")


def preserve_partitioning(rows: DataFrame) -> DataFrame:
    """Make ``write_partitioned`` skip its shuffle. Use when each task reads one well-sized file."""
    return rows.withColumn(FILE_NUMBER, spark_partition_id())


def write_partitioned(
    table: Table, rows: DataFrame, folder: str, count: int | None = None
) -> None:
    """Write rows to a new folder as evenly sized files. A small ``count`` avoids a shuffle."""
    is_prepartitioned = FILE_NUMBER in rows.columns
    metadata_cols = [SPORT, STORED_IN] if table == RECORDS else [STORED_IN]
    rows = rows.select(
        *table.columns, *[name for name in metadata_cols if name in rows.columns]
    )
    partition_cols = [MONTH if table.by_activity else "month"] if table.filed_by else []
    rows = rows.withColumns({name: partition_month(table) for name in partition_cols})
    is_small = count is not None and count <= FEW_ROWS
    if not is_prepartitioned:
        rows = (
            rows.coalesce(1)
            if is_small
            else rows.hint("rebalance", *map(col, partition_cols))
        )
    sort_cols, options = [table.filed_by, "athlete_id", table.numbered_by], {}
    if table == RECORDS:
        sort_cols = [SPORT, *ACTIVITY_KEY, table.numbered_by]
        options["parquet.page.row.count.limit"] = _SAMPLES_PER_PAGE
    if partition_cols:
        rows = rows.sortWithinPartitions(
            *partition_cols, *[name for name in sort_cols if name in rows.columns]
        )
    rows.write.options(**options).partitionBy(*partition_cols).parquet(folder)

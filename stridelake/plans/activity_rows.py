"""Transformations from decoded messages to rows of the activities, laps and records tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    concat,
    dense_rank,
    expr,
    floor,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from stridelake.functions.dates import activity_id_from_timestamp
from stridelake.operators.blocks import (
    BLOCK,
    with_group_aggregates,
    join_block_summaries,
    block_summary_window,
    preceding_rows,
    total,
    block_window,
)
from stridelake.operators.pruning import SPORT, sport_group
from stridelake.operators.timeline import assign_file_order_blocks
from stridelake.schemas import ACTIVITY_KEY, FILE_KEY, LAPS, RECORDS
from stridelake.sources.fields import SESSION
from stridelake.sources.filing import FEW_ROWS
from stridelake.sources.folders import checkpoint_with_metrics
from stridelake.sources.messages import Messages

LAP_VALUES = [column for column in LAPS.columns if column != "id"]


def extract_file_activities(messages: Messages) -> DataFrame:
    """Return one row per file: its activity, or a null ``activity_id`` and a rejection ``reason``.

    Sessions are merged by taking each field from the last session that has it. The id derives from
    the merged start time, falling back to the first lap's start, in which case ``start_time_gmt``
    stays null.
    """
    lap_starts = messages.laps.select(
        *FILE_KEY,
        col("message_index").alias("lap_index"),
        col("start_time_gmt").alias("lap_start"),
    )
    combined = messages.files.unionByName(messages.sessions, allowMissingColumns=True)
    combined = combined.unionByName(lap_starts, allowMissingColumns=True)

    session_aggs = [
        expr(
            f"max_by({f.column}, if(has_{f.column}, message_index, NULL)) AS {f.column}"
        )
        for f in SESSION.stored_fields
    ]
    is_decoded = col("error").isNull()
    reason = when(~is_decoded, concat(lit("not decoded: "), "error")).when(
        col("started").isNull(), "neither a session nor the first lap has a start time"
    )
    return (
        combined.groupBy(*FILE_KEY)
        .agg(
            F.max("landed_at").alias("landed_at"),
            F.min("error").alias("error"),
            min_by("lap_start", "lap_index").alias("lap_start"),
            *session_aggs,
        )
        .withColumn(
            "started", when(is_decoded, coalesce("start_time_gmt", "lap_start"))
        )
        .withColumns(
            {"activity_id": activity_id_from_timestamp("started"), "reason": reason}
        )
        .drop("error", "lap_start")
    )


def lap_rows(messages: Messages, selected_files: DataFrame) -> DataFrame:
    """Return the laps of the selected files, numbered in file order and without ids.

    ``selected_files`` contains rows from ``extract_file_activities``.
    """
    numbered = _number_in_file_order(
        messages.laps, selected_files.select(*FILE_KEY, "activity_id"), "lap_number"
    )
    return numbered.dropDuplicates([*FILE_KEY, BLOCK, "message_index"]).select(
        *LAP_VALUES
    )


def with_lap_ids(
    laps: DataFrame, reserve_ids: Callable[[int], int]
) -> tuple[DataFrame, int]:
    """Return the laps with sequential ids, and the lap count. ``reserve_ids`` gives the first id.

    Large inputs are numbered in blocks by activity start hour, or by hash if a lap has no activity.
    """
    laps, metrics = checkpoint_with_metrics(
        laps.select(*LAP_VALUES), count=F.count("*")
    )
    count = metrics["count"]
    sort_key = struct("activity_id", "athlete_id", "lap_number")
    if count <= FEW_ROWS:
        sorted_laps = laps.coalesce(1).sortWithinPartitions(sort_key)
        numbered = sorted_laps.withColumn("id", monotonically_increasing_id())
    else:
        hour = coalesce(floor(col("activity_id") / 10**4), F.hash(*LAP_VALUES) % 1024)
        by_hour = laps.withColumn(BLOCK, hour)
        numbered = with_group_aggregates(
            by_hour, [], sort_key, before={"id": total(lit(1))}
        )
    return (
        numbered.withColumn("id", col("id") + reserve_ids(count)).select(*LAPS.columns),
        count,
    )


def record_rows(messages: Messages, selected_files: DataFrame) -> DataFrame:
    """Return the selected files' samples, numbered in file order, then deduplicated by timestamp.

    The first sample per timestamp is kept, so record numbers may have gaps. Samples with a null
    timestamp are all kept. Each is tagged with its activity's sport to enable data skipping.
    """
    files = selected_files.select(*FILE_KEY, "activity_id", sport_group().alias(SPORT))
    null_timestamp_key = when(col("timestamp").isNull(), col("record_number"))
    dedup_window = Window.partitionBy(
        *ACTIVITY_KEY, "timestamp", null_timestamp_key
    ).orderBy("record_number")
    return (
        _number_in_file_order(messages.records, files, "record_number")
        .withColumn("repeat", row_number().over(dedup_window))
        .filter(col("repeat") == 1)
        .select(*RECORDS.columns, SPORT)
    )


def _number_in_file_order(rows: DataFrame, files: DataFrame, number: str) -> DataFrame:
    """Number each file's messages from 1, block by block. Duplicate messages share a number."""
    blocked = assign_file_order_blocks(rows, "message_index")
    # 64-bit words allow hash aggregation. A full bitmap would make Spark sort the messages.
    index_bitmask = expr("bit_or(shiftleft(1L, int(message_index & 63)))")
    block_offset = zeroifnull(
        F.sum("messages").over(preceding_rows(block_summary_window(FILE_KEY)))
    )
    blocks = (
        blocked.groupBy(*FILE_KEY, BLOCK, shiftright("message_index", 6).alias("word"))
        .agg(index_bitmask.alias("places"))
        .groupBy(*FILE_KEY, BLOCK)
        .agg(F.sum(bit_count("places")).alias("messages"))
        .join(files, FILE_KEY)
        .withColumn("earlier", block_offset)
    )
    position = col("earlier") + dense_rank().over(
        block_window(FILE_KEY, "message_index")
    )
    return join_block_summaries(blocked, blocks, FILE_KEY).withColumn(
        number, position.cast("int")
    )

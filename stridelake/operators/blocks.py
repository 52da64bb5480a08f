"""Skew-resistant windows and joins over groups of any size.

A Spark window sends a whole group to one task, which creates a straggler when one account or one
recording holds a large share of the rows. This module splits each group into *blocks*: contiguous
ranges of its sort order, identified by a ``block`` column. Rows are shuffled by group and block,
and cross-block state is propagated through one summary row per block.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    last,
    least,
    lit,
    max_by,
    sequence,
    zeroifnull,
)

from stridelake.operators.sizing import repartition_by_keys

BLOCK = "block"


def block_window(keys: list[str], *order_by: Column | str) -> WindowSpec:
    """Return an ordered window partitioned by ``keys`` and block."""
    return Window.partitionBy(*keys, BLOCK).orderBy(*order_by)


def block_summary_window(keys: list[str]) -> WindowSpec:
    """Return a window over a group's block summaries, ordered by block."""
    return Window.partitionBy(*keys).orderBy(BLOCK)


def preceding_rows(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def so_far(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def split_into_overlapping_blocks(
    df: DataFrame,
    position_col: str,
    width: int,
    *,
    look_back: int = 0,
    look_ahead: int = 0,
) -> DataFrame:
    """Split rows into blocks of ``width`` positions, replicating overlap from neighbouring blocks.

    A window bounded by ``look_back`` and ``look_ahead`` can then be evaluated within one block.
    ``is_own`` is false on the replicated rows, which only serve as context.
    """
    pos = col(position_col)
    target_blocks = sequence(
        floor((pos - look_ahead) / width), floor((pos + look_back) / width)
    )
    replicated_df = df.withColumn(BLOCK, explode(target_blocks))
    return replicated_df.withColumn("is_own", col(BLOCK) == floor(pos / width))


def join_block_summaries(
    df: DataFrame, summaries_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Inner-join blocked rows to a few summary rows per block, leaving them partitioned by block.

    A subsequent block window needs no further shuffle. The hint forces a sort-merge join, which
    can spill, and stops Spark from broadcasting ``df`` based on its inaccurate size estimates for
    both sides. The partition count scales with the input to keep each task's sort bounded.
    """
    return repartition_by_keys(df, *keys, BLOCK).join(
        summaries_df.hint("merge"), [*keys, BLOCK]
    )


@dataclass(frozen=True)
class BlockAggregate:
    """An aggregate that can be computed per block and then merged across blocks."""

    value: Column
    of_block: Callable[[Column, Column], Column]
    of_frame: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> BlockAggregate:
    """Return a sum aggregate whose combine step treats empty input as 0."""
    return BlockAggregate(
        value,
        of_block=lambda column, _: F.sum(column),
        of_frame=F.sum,
        combine=lambda earlier, later: zeroifnull(earlier) + zeroifnull(later),
    )


def lowest(value: Column) -> BlockAggregate:
    return BlockAggregate(
        value, of_block=lambda column, _: F.min(column), of_frame=F.min, combine=least
    )


def highest(value: Column) -> BlockAggregate:
    return BlockAggregate(
        value,
        of_block=lambda column, _: F.max(column),
        of_frame=F.max,
        combine=greatest,
    )


def last_value_aggregate(value: Column) -> BlockAggregate:
    """Return an aggregate for the last row's value. ``value`` must never be null."""
    return BlockAggregate(
        value,
        of_block=max_by,
        of_frame=last,
        combine=lambda earlier, later: coalesce(later, earlier),
    )


def with_group_aggregates(
    df: DataFrame,
    keys: list[str],
    order_by: Column,
    *,
    before: Mapping[str, BlockAggregate] | None = None,
    overall: Mapping[str, BlockAggregate] | None = None,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Add group-wide window aggregates to blocked rows, shuffling the rows only by block.

    ``before`` aggregates cover the group's preceding rows, sorted by block and then ``order_by``,
    which must be unique within a block. ``overall`` aggregates cover the whole group.
    If ``groups`` is given, it is inner-joined on ``keys`` without an extra shuffle of ``df``.
    """
    before, overall = dict(before or {}), dict(overall or {})
    summaries_df = df.groupBy(*keys, BLOCK).agg(
        *[
            agg.of_block(agg.value, order_by).alias(name)
            for name, agg in (before | overall).items()
        ]
    )
    if groups is not None:
        summaries_df = summaries_df.join(groups, keys)

    prior_blocks_window = preceding_rows(block_summary_window(keys))
    group_window = Window.partitionBy(*keys)
    cross_block_df = summaries_df.withColumns(
        {
            name: agg.of_frame(col(name)).over(prior_blocks_window)
            for name, agg in before.items()
        }
        | {
            name: agg.of_frame(col(name)).over(group_window)
            for name, agg in overall.items()
        }
    )

    prior_rows_window = preceding_rows(block_window(keys, order_by))
    return join_block_summaries(df, cross_block_df, keys).withColumns(
        {
            name: agg.combine(
                col(name), agg.of_frame(agg.value).over(prior_rows_window)
            )
            for name, agg in before.items()
        }
    )


def number_rows(
    df: DataFrame,
    keys: list[str],
    order_by: Column,
    output_col: str,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Number each group's blocked rows from 1, like ``row_number`` over the whole group."""
    indexed_df = with_group_aggregates(
        df, keys, order_by, before={output_col: total(lit(1))}, groups=groups
    )
    return indexed_df.withColumn(output_col, (col(output_col) + 1).cast("int"))

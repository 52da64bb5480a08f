"""Find the shortest time in which a non-monotonic series rises by a given amount."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    collect_list,
    explode,
    inline,
    struct,
)

from stridelake.operators.blocks import BLOCK, join_block_summaries
from stridelake.session import register_pickle_by_value

register_pickle_by_value(__name__)


def find_fastest_rises(
    points_df: DataFrame, keys: list[str], amounts: list[int], groups: DataFrame
) -> DataFrame:
    """Return the fastest rise's ``seconds`` and earliest ``start`` per ``groups`` key and amount.

    ``points_df`` holds ``second`` and ``level`` in time blocks. A rise is a pair of points where
    the later is higher by at least the amount. Per-block min/max summaries first identify the
    candidate start and end blocks, so each search reads at most two blocks and the result is exact.
    """
    pairs_udf = _make_list_udf(
        lambda *summary: _candidate_block_pairs(*summary, amounts),
        "from_block",
        "to_block",
    )
    search_udf = _make_list_udf(
        lambda *series: _find_fastest_per_amount(*series, amounts),
        "seconds",
        "start",
        "amount",
    )
    candidates_df = (
        points_df.groupBy(*keys, BLOCK)
        .agg(struct(BLOCK, F.min("level"), F.max("level")).alias("summary"))
        .join(groups, keys, "left_semi")
        .groupBy(*keys)
        .agg(collect_list("summary").alias("summaries"))
        .select(*keys, inline(pairs_udf("summaries")))
        .withColumn(BLOCK, explode(array_distinct(array("from_block", "to_block"))))
    )
    return (
        join_block_summaries(points_df, candidates_df, keys)
        .groupBy(*keys, "from_block", "to_block")
        .agg(collect_list(struct("second", "level")).alias("points"))
        .select(*keys, explode(search_udf("points")).alias("rise"))
        .groupBy(*keys, "rise.amount")
        .agg(F.min("rise").alias("rise"))
        .select(*keys, "amount", "rise.seconds", "rise.start")
    )


def _make_list_udf(
    func: Callable[..., list[tuple]], *field_names: str
) -> Callable[[str], Column]:
    """Build an Arrow UDF mapping a struct array to a struct array with the given bigint fields.

    ``func`` receives one NumPy array per input field, all sorted by the first field.
    """
    fields_ddl = ", ".join(f"{name} bigint" for name in field_names)

    @arrow_udf(f"array<struct<{fields_ddl}>>")
    def apply(batch: pa.Array) -> pa.Array:
        results = []
        for structs in batch:
            fields = [field.to_numpy() for field in structs.values.flatten()]
            order = np.argsort(fields[0], kind="stable")
            results.append(func(*[field[order] for field in fields]))
        return pa.array(
            results, pa.list_(pa.struct([(name, pa.int64()) for name in field_names]))
        )

    return apply


def _candidate_block_pairs(
    blocks: np.ndarray,
    min_levels: np.ndarray,
    max_levels: np.ndarray,
    amounts: list[int],
) -> list[tuple]:
    """Return the block pairs to search: at most two per block and amount, plus all self-pairs.

    If B is the first block after A to exceed A's minimum by at least the amount, the fastest rise
    from A ends in A, B or the block right after B. Any rise ending later is slower than the one to B.
    """
    pairs = set(zip(blocks, blocks))
    existing_blocks = set(blocks)
    for _, starts, ends in _find_first_rises(min_levels, max_levels, amounts):
        for start_block, end_block in zip(blocks[starts], blocks[ends]):
            pairs.update(
                (start_block, block)
                for block in (end_block, end_block + 1)
                if block in existing_blocks
            )
    return sorted(pairs)


def _find_fastest_per_amount(
    seconds: np.ndarray, levels: np.ndarray, amounts: list[int]
) -> list[tuple]:
    """Return (seconds, start, amount) of the fastest rise for each amount that is reached."""
    rises = []
    for amount, starts, ends in _find_first_rises(levels, levels, amounts):
        durations = seconds[ends] - seconds[starts]
        rises.append((durations.min(), seconds[starts[durations.argmin()]], amount))
    return rises


def _find_first_rises(
    min_levels: np.ndarray, max_levels: np.ndarray, amounts: list[int]
):
    """Yield (amount, start indices, end indices) for each amount that is reached.

    Each end is the first later index whose maximum exceeds the start's minimum by at least the
    amount. Vectorised binary lifting over a sparse table of range maxima finds all ends in
    O(log n) steps, regardless of the shape of the series.
    """
    n = len(min_levels)
    max_rise = (max_levels[1:] - np.minimum.accumulate(min_levels)[:-1]).max(initial=0)
    if max_rise < min(amounts):
        return
    range_max = [np.append(max_levels, np.inf)]
    for step in 2 ** np.arange(n.bit_length() - 1):
        shifted = np.append(range_max[-1][step:], np.full(step, np.inf))
        range_max.append(np.maximum(range_max[-1], shifted))
    for amount in (amount for amount in amounts if amount <= max_rise):
        ends = np.arange(1, n + 1)
        for power in reversed(range(len(range_max))):
            ends += (range_max[power][ends] - min_levels < amount) << power
        starts = np.flatnonzero(ends < n)
        yield amount, starts, ends[starts]

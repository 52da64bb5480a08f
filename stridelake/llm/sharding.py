"""Partition ordered, indivisible groups of rows into shards, minimizing the largest shard size.

Binary search finds the smallest feasible capacity, checking each candidate by filling shards
greedily. To avoid collecting the groups to the driver, the search runs on a summary of key ranges
and relaxes the problem so that a range with multiple groups can be split anywhere. Spark then
refines only the ranges that contain a shard boundary. Once every boundary falls between groups,
the relaxed optimum is feasible and therefore optimal for the original problem.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from stridelake.llm.tasks import text_bytes
from stridelake.sources.folders import checkpoint, staging_area

_REFINEMENT_BITS = 10
_BUCKETS_PER_TASK = 16
_MAX_BUCKETS = 1 << 20


class KeyRange(NamedTuple):
    first: int
    last: int
    size: int


@dataclass(frozen=True)
class ShardPlan:
    """The largest shard size (``capacity``) and start keys of shards 1 onwards (``first_keys``)."""

    capacity: int
    first_keys: list[int]

    def shard_of(self, key: Column) -> Column:
        def build_search_expr(low: int, high: int) -> Column:
            if low == high:
                return lit(low)
            middle = (low + high) // 2
            in_lower_half = key < self.first_keys[middle]
            return when(in_lower_half, build_search_expr(low, middle)).otherwise(
                build_search_expr(middle + 1, high)
            )

        return build_search_expr(0, len(self.first_keys))


def text_size(text: Column | str = "text") -> Column:
    """Return the text's UTF-8 byte length (0 if null), plus one byte for a separator."""
    return zeroifnull(octet_length(text)).cast("bigint") + 1


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    group_key: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (row index in the shard), both contiguous from 0, in one shuffle.

    ``group_key`` is a bigint, with null treated as 0. Rows with the same key share a shard, and
    shards follow key order. It defaults to a hash of the text, which co-locates identical texts.
    ``size`` defaults to ``text_size``; nulls and values below 1 count as 1. With fewer groups than
    shards, the trailing shards are empty. Slots are ordered by a hash of the id, which spreads
    duplicate texts across their shard. Duplicate rows and rows with a null id also get slots.
    """
    key = zeroifnull(
        xxhash64(text_bytes("text")) if group_key is None else group_key.cast("bigint")
    )
    size = greatest((text_size() if size is None else size).cast("bigint"), lit(1))
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets_per_shard = -(
        -min(num_partitions * _BUCKETS_PER_TASK, _MAX_BUCKETS) // max(num_shards, 1)
    )

    def compute_sort_hash(key: Column) -> Column:
        """Return the 40-bit hash that orders rows within a shard."""
        return shiftrightunsigned(xxhash64("doc_id", key), 24)

    def get_shard_and_bucket(plan: ShardPlan, key: Column) -> tuple[Column, Column]:
        """Return a row's shard and hash range bucket, so that no task sorts an entire shard."""
        return plan.shard_of(key), shiftright(
            compute_sort_hash(key) * buckets_per_shard, 40
        )

    with staging_area(documents.sparkSession) as stage:
        sizes = stage(documents.select("doc_id", key.alias("key"), size.alias("size")))
        plan = plan_shards(sizes, num_shards)
        shard, bucket = get_shard_and_bucket(plan, col("key"))
        counts = sizes.groupBy(shard.alias("shard"), bucket.alias("slot")).count()
        offset = F.sum("count").over(Window.partitionBy("shard").orderBy("slot")) - col(
            "count"
        )
        bucket_offsets = checkpoint(
            counts.select("shard", "slot", offset.alias("first_slot"))
        )

    # The slot column holds the bucket id until the rows are numbered.
    bucketed = documents.withColumns(
        dict(zip(("shard", "slot"), get_shard_and_bucket(plan, key)))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "slot").orderBy(compute_sort_hash(key), "doc_id")
    )
    sharded = bucketed.join(broadcast(bucket_offsets), ["shard", "slot"])
    sharded = sharded.withColumn("slot", bucket_offsets["first_slot"] + row_number - 1)
    return sharded.drop(bucket_offsets["first_slot"])


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output to a new directory as Parquet, partitioned by ``shard``."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def plan_shards(sizes: DataFrame, num_shards: int) -> ShardPlan:
    """Compute optimal shard boundaries for (key, size) rows with positive sizes and no nulls.

    Each pass collects at most 1,024 key ranges per boundary.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    ranges = _summarise_key_ranges(sizes, lit(64 - _REFINEMENT_BITS))
    while True:
        index = _CumulativeSizeIndex(ranges)
        capacity = index.smallest_capacity(num_shards)
        boundaries = index.even_cuts(num_shards, capacity)
        ranges_to_refine = {
            index.range_at(pos) for pos in boundaries if not index.is_edge(pos)
        }
        if not ranges_to_refine:
            return ShardPlan(
                capacity, [index.range_at(pos).first for pos in boundaries]
            )
        ranges = sorted(
            set(ranges) - ranges_to_refine
            | set(_summarise_key_ranges(sizes, _refinement_shift(ranges_to_refine)))
        )


def _refinement_shift(ranges: set[KeyRange]) -> Column:
    """Return how many low bits the next summary drops for keys in ``ranges``; null otherwise."""
    prefixes = defaultdict(list)
    for first, last, _ in ranges:
        suffix_bits = (first ^ last).bit_length()
        prefixes[suffix_bits].append(first >> suffix_bits)
    return coalesce(
        *[
            when(shiftright("key", bits).isin(values), max(bits - _REFINEMENT_BITS, 0))
            for bits, values in prefixes.items()
        ]
    )


def _summarise_key_ranges(sizes: DataFrame, shift: Column) -> list[KeyRange]:
    filtered = sizes.withColumn("shift", shift).filter(col("shift").isNotNull())
    prefix_groups = filtered.groupBy("shift", expr("shiftright(key, shift)"))
    summary = prefix_groups.agg(F.min("key"), F.max("key"), F.sum("size")).collect()
    return sorted(KeyRange(*row[2:]) for row in summary)


class _CumulativeSizeIndex:
    """Prefix sums of key range sizes. A range can be split unless it contains a single group."""

    def __init__(self, ranges: list[KeyRange]):
        self._ranges = ranges
        self._edges = [0, *accumulate(size for _, _, size in ranges)]
        self._total = self._edges[-1]

    def range_at(self, position: int) -> KeyRange:
        return self._ranges[bisect_right(self._edges, position) - 1]

    def is_edge(self, position: int) -> bool:
        return self._edges[bisect_left(self._edges, position)] == position

    def smallest_capacity(self, num_shards: int) -> int:
        def is_feasible(capacity: int) -> bool:
            position = 0
            for _ in range(num_shards):
                position, _ = self._cuts_around(position + capacity)
            return position == self._total

        return bisect_left(range(self._total), True, key=is_feasible)

    def even_cuts(self, num_shards: int, capacity: int) -> list[int]:
        """Return shard boundaries that split the remaining size as evenly as capacity allows."""
        min_boundaries = [self._total]
        for _ in range(num_shards - 1):
            min_boundaries.append(self._cuts_around(min_boundaries[-1] - capacity)[1])
        boundaries, position = [], 0
        for remaining_shards in range(num_shards - 1, 0, -1):
            target = position + (self._total - position) // (remaining_shards + 1)
            nearest = min(
                self._cuts_around(target), key=lambda boundary: abs(boundary - target)
            )
            lower_bound = max(
                min_boundaries[remaining_shards], self._cuts_around(position + 1)[1]
            )
            position = min(
                max(nearest, lower_bound), self._cuts_around(position + capacity)[0]
            )
            if position < self._total:
                boundaries.append(position)
        return boundaries

    def _cuts_around(self, position: int) -> tuple[int, int]:
        """Return the nearest valid boundaries at or before, and at or after, ``position``."""
        position = min(max(position, 0), self._total)
        upper = bisect_left(self._edges, position)
        if (
            self.is_edge(position)
            or self._ranges[upper - 1].first < self._ranges[upper - 1].last
        ):
            return position, position
        return self._edges[upper - 1], self._edges[upper]

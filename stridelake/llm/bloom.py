"""Bloom filters over string keys, built with Spark, and filter cascades for exact membership."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, bit_or, col

from stridelake.llm.shingles import mix64
from stridelake.llm.tasks import broadcast_model
from stridelake.session import register_pickle_by_value
from stridelake.sources.folders import staging_area

register_pickle_by_value(__name__)

MAX_BYTES = 128 << 20


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray
    probes: int
    seed: int

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Test membership, allowing false positives but no false negatives. Keys must be non-null."""
        encoded = pc.dictionary_encode(keys)
        is_member = np.ones(len(encoded.dictionary), bool)
        for word_indices, bit_masks in self.bits_of(encoded.dictionary):
            is_member &= self.words[word_indices] & bit_masks != 0
        return is_member[encoded.indices.to_numpy()]

    def bits_of(self, keys: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the keys' word indices and bit masks for each hash probe."""
        key_bytes = keys.cast(pa.large_binary()).to_pylist()
        hashes = np.fromiter(
            (xxhash.xxh3_64_intdigest(key, self.seed) for key in key_bytes), np.uint64
        )
        for _ in range(self.probes):
            hashes = mix64(hashes)
            bit_positions = (hashes % np.uint64(64 * len(self.words))).astype(np.int64)
            yield bit_positions >> 6, np.int64(1) << (bit_positions & 63)


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter cascade.

    Level 0 holds the member keys, and each later level holds the previous level's false positives.
    """

    levels: tuple[BloomFilter, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Test membership. Exact for member keys and for the universe the cascade was built for."""
        is_member = np.zeros(len(keys), bool)
        pending_indices = np.arange(len(keys))
        for level in self.levels:
            pending_indices = pending_indices[
                level.contains(keys.take(pending_indices))
            ]
            is_member[pending_indices] ^= True
        return is_member


def estimate_filter_bytes(num_keys: int, error_rate: float) -> int:
    return 8 * math.ceil(max(num_keys, 1) * -math.log2(error_rate) / math.log(2) / 64)


def is_in(
    spark: SparkSession, bloom_filter: BloomFilter | BloomCascade, key: Column
) -> Column:
    """Test a column of non-null strings against a broadcast filter."""
    broadcast_filter = broadcast_model(spark, bloom_filter)

    def in_filter(keys: pa.Array) -> pa.Array:
        return pa.array(broadcast_filter.value.contains(keys))

    return arrow_udf(in_filter, "boolean")(key)


def build_filter(
    keys: DataFrame,
    num_keys: int,
    error_rate: float = 0.01,
    seed: int = 0,
    max_bytes: int = MAX_BYTES,
) -> BloomFilter:
    """Build a Bloom filter from the ``key`` column, sized for about ``num_keys`` strings.

    The size is capped at ``max_bytes``; hitting the cap only increases the false positive rate.
    """
    num_words = min(estimate_filter_bytes(num_keys, error_rate), max_bytes) // 8
    num_probes = min(max(round(64 * num_words / max(num_keys, 1) * math.log(2)), 1), 24)

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_filter = BloomFilter(np.zeros(num_words, np.int64), num_probes, seed)
        for batch in batches:
            for word_indices, bit_masks in partition_filter.bits_of(batch["key"]):
                np.bitwise_or.at(partition_filter.words, word_indices, bit_masks)
        nonzero_indices = np.flatnonzero(partition_filter.words)
        yield pa.record_batch(
            {"word": nonzero_indices, "bits": partition_filter.words[nonzero_indices]}
        )

    empty_filter = BloomFilter(np.zeros(num_words, np.int64), num_probes, seed)
    if not num_keys:
        return empty_filter
    partition_words = keys.select("key").mapInArrow(
        set_bits, "word bigint, bits bigint"
    )
    nonzero_indices, bits = (
        partition_words.groupBy("word").agg(bit_or("bits")).toArrow().columns
    )
    words = empty_filter.words.copy()
    words[nonzero_indices.to_numpy()] = bits.to_numpy()
    return replace(empty_filter, words=words)


def build_cascade(
    members: DataFrame,
    universe: DataFrame,
    first_error_rate: float,
    max_bytes: int = MAX_BYTES,
) -> BloomCascade | None:
    """Build a cascade that separates ``members`` from the rest of ``universe`` by column ``key``.

    The universe is scanned once, and only keys that pass the first level are shuffled. Returns None
    if the levels would need more than ``max_bytes``.
    """
    spark = members.sparkSession
    levels = []
    error_rate = first_error_rate
    with staging_area(spark) as stage:
        included_keys, excluded_keys = members.select("key"), universe.select("key")
        while num_keys := included_keys.count():
            if (
                max_bytes := max_bytes
                - (level_bytes := estimate_filter_bytes(num_keys, error_rate))
            ) < 0:
                return None
            levels.append(
                build_filter(
                    included_keys, num_keys, error_rate, len(levels), level_bytes
                )
            )
            false_positives = excluded_keys.filter(is_in(spark, levels[-1], col("key")))
            if len(levels) == 1:
                false_positives = false_positives.distinct().join(
                    included_keys, "key", "left_anti"
                )
            included_keys, excluded_keys, error_rate = (
                stage(false_positives),
                included_keys,
                1 / 64,
            )
    return BloomCascade(tuple(levels))

"""Utilities for running NumPy kernels over a text column in Spark tasks with bounded memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from stridelake.llm.texts import Texts, lengths_to_offsets
from stridelake.session import register_pickle_by_value
from stridelake.sources.folders import new_scratch_path, materialize_parquet

register_pickle_by_value(__name__)

# Target input size per kernel call. Texts are never split, so a long text can exceed it.
SLICE_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_slices(values: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a binary array on value boundaries into slices of about ``target_bytes`` bytes."""
    slice_ids = (
        lengths_to_offsets(pc.binary_length(values).to_numpy())[:-1] // target_bytes
    )
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    return (slice(*bounds) for bounds in pairwise(boundaries))


def text_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing nulls with empty bytes."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("binary"), lit(b""))


def per_text(
    text: Column | str, kernel: Callable[[Texts], pa.Array], result_type: str
) -> Column:
    """Apply a kernel as an Arrow UDF with one result per text. Only ``text`` is sent to Python."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch):
                yield kernel(Texts(batch[row_slice]))

    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply_kernel, result_type)(text_bytes(text))


def map_slices(
    df: DataFrame, kernel: Callable[[Texts, pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Slice batches by ``text`` size and apply a kernel that returns a dict of output columns."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield pa.record_batch(
                    kernel(Texts(batch["text"][row_slice]), batch[row_slice])
                )

    _limit_arrow_batch_size(df.sparkSession)
    return df.withColumn("text", text_bytes("text")).mapInArrow(apply_kernel, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the batch size unless already set. The JVM and Python each hold several batch copies."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * SLICE_BYTES)


def struct_array(fields: dict) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame in shared scratch storage so that it survives executor loss."""
    return materialize_parquet(df, new_scratch_path(df.sparkSession, purpose))


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definition. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    def __init__(self, model: object):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


class WordCache:
    """Caches results for up to ``capacity`` short words.

    Frequent words tend to appear early, so a full cache evicts the newest quarter of its entries.
    """

    LONGEST_WORD = 64

    def __init__(self, capacity: int = 250_000):
        self._capacity = capacity
        self._known = {}

    def results(
        self, words: list[bytes], compute: Callable[[list[bytes]], Iterable]
    ) -> list:
        """Return the result for each word, calling ``compute`` once with all cache misses."""
        cache = self._known
        results = list(map(cache.get, words))
        miss_indices = [idx for idx, result in enumerate(results) if result is None]
        misses = [words[idx] for idx in miss_indices]
        for idx, word, result in zip(
            miss_indices, misses, compute(misses), strict=True
        ):
            results[idx] = result
            if len(word) <= self.LONGEST_WORD:
                cache[word] = result
        if len(cache) > self._capacity:
            for _ in range(len(cache) - self._capacity * 3 // 4):
                cache.popitem()
        return results

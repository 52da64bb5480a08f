"""A Bloom filter built from one table's keys to prefilter another table before a shuffle.

Spark injects a runtime Bloom filter into a join only if it estimates few keys, and never pushes it
below a window. This filter uses native expressions, so it runs in the scan's generated code.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

MAX_BYTES = 32 << 20

_BITS_PER_KEY = 16
_MAX_PROBES = 4


def bloom_might_contain(
    keys: DataFrame, key_cols: list[str], num_keys: int, max_bytes: int = MAX_BYTES
) -> Column:
    """Return a predicate that is true for every row whose integer ``key_cols`` appear in ``keys``.

    The filter is sized for about ``num_keys`` keys at a false positive rate of roughly 0.5%. It
    never exceeds ``max_bytes``; beyond ``max_bytes / 2`` keys, only the false positive rate grows.
    All bits of a key lie in one 64-bit word.
    """
    num_words = min(num_keys * _BITS_PER_KEY // 64 + 1, max_bytes // 8)
    num_probes = min(
        math.ceil(64 * num_words / max(num_keys, 1) * math.log(2)), _MAX_PROBES
    )
    key_hash = xxhash64(*[col(name).cast("bigint") for name in key_cols])
    word_index = (shiftrightunsigned(key_hash, 6 * _MAX_PROBES) % num_words).cast("int")
    bit_positions = [
        shiftright(key_hash, 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(num_probes)
    ]
    one = lit(1).cast("bigint")
    mask = reduce(
        Column.bitwiseOR,
        [call_function("shiftleft", one, pos) for pos in bit_positions],
    )

    word_indices, set_bits = (
        keys.groupBy(word_index).agg(bit_or(mask)).toArrow().columns
    )
    unset_bits = np.full(num_words, -1, np.int64)
    unset_bits[word_indices.to_numpy()] = ~set_bits.to_numpy()
    filter_table = pa.table(
        {"unset": pa.ListArray.from_arrays([0, num_words], unset_bits)}
    )
    return (
        get(
            keys.sparkSession.createDataFrame(filter_table).scalar(), word_index
        ).bitwiseAND(mask)
        == 0
    )

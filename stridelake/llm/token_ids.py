"""Encode texts as token ids, tokenizing each distinct word only once.

Ids are packed into one binary value per text as little-endian unsigned 32-bit integers. Trainers
read this format directly, and Spark transfers it much faster than an array column.
"""

import os
import string
import struct
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stridelake.llm.tasks import WordCache
from stridelake.llm.texts import (
    WHITESPACE_BYTES,
    Texts,
    to_bytes_list,
    binary_array,
    concat_segments,
)
from stridelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

ID_TYPE = np.dtype("<u4")

# Lookup table for the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_END_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file; ``directory`` defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


def packed_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def encode_by_words(
    texts: Texts, cache: WordCache, encode: Callable[[list[bytes]], Iterable[list[int]]]
) -> pa.Array:
    """Encode texts, calling ``encode`` only for words that are not cached.

    A word includes its leading whitespace but not its trailing punctuation. The byte-level
    pre-tokenizer pattern never matches across the start of either, so these splits preserve ids.
    """
    data = texts.data
    sep_indices = (
        np.flatnonzero(texts.is_in(WHITESPACE_BYTES + string.punctuation.encode())[2:])
        + 2
    )
    prev_bytes = data[sep_indices - 1]
    after_space = (prev_bytes <= 0x20) | (prev_bytes >= 0x80) & _MAY_END_WIDE_SPACE[
        data[sep_indices - 2]
    ]
    ends_word = np.where(
        data[sep_indices] <= 0x20, ~after_space, _IS_LETTER[prev_bytes]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[sep_indices[ends_word]] = is_boundary[texts.offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pc.dictionary_encode(binary_array(word_offsets, data))
    distinct_words = to_bytes_list(words.dictionary)
    ids = cache.results(distinct_words, lambda misses: map(packed_ids, encode(misses)))
    ids_per_word = pa.array(ids, pa.large_binary()).take(words.indices)
    return concat_segments(ids_per_word, np.searchsorted(word_offsets, texts.offsets))

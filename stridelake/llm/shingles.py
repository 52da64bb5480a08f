"""Compute 64-bit word shingle hashes, shingle sets and their MinHash signatures."""

from itertools import pairwise

import numpy as np
import xxhash

from stridelake.llm.texts import Runs, Texts, lengths_to_offsets, expand_ranges
from stridelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
_CACHED_SHINGLES = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64) + _GOLDEN
    values = (values ^ values >> np.uint64(30)) * _MIX_1
    values = (values ^ values >> np.uint64(27)) * _MIX_2
    return values ^ values >> np.uint64(31)


def compute_shingle_hashes(
    words: Runs, word_hashes: np.ndarray, width: int
) -> np.ndarray:
    """Hash the ``width``-word shingle starting at each word, truncated at the end of its text."""
    positions = np.arange(len(word_hashes)) + words.owners * (width - 1)
    num_windows = len(word_hashes) + len(words.per_text) * (width - 1)
    padded = np.zeros(num_windows + width, np.uint64)
    padded[positions] = word_hashes
    hashes = padded[:num_windows].copy()
    for offset in range(1, width):
        hashes *= _MIX_1
        hashes += padded[offset : offset + num_windows]
    return hashes[positions]


class ShingleSets:
    """Sorted, deduplicated hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """

    def __init__(self, texts: Texts, width: int):
        words = texts.lowered().words
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.distinct.to_pylist()), np.uint64
        )
        counts = np.minimum(words.per_text, np.maximum(words.per_text - width + 1, 1))
        hashes = compute_shingle_hashes(words, vocab_hashes[words.codes], width)
        hashes = mix64(hashes[expand_ranges(words.bounds[:-1], counts)])
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = hashes != np.roll(hashes, 1)
        is_first[offsets[:-1][counts > 0]] = True
        self.values = hashes[is_first]
        self.offsets = lengths_to_offsets(is_first)[offsets]
        self.sizes = np.diff(self.offsets)

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit fingerprint of each shingle set."""
        bounds = pairwise(self.offsets.tolist())
        return [xxhash.xxh3_128_digest(self.values[start:end]) for start, end in bounds]

    def signatures(self, num_hashes: int) -> np.ndarray:
        """Return one MinHash signature per set, as a row of ``num_hashes`` keys (at most 256).

        Each key is the set's minimum under one permutation, followed by a byte for the permutation
        index. Two sets share a given key with probability equal to their Jaccard similarity.
        """
        multipliers = mix64(np.arange(num_hashes)) | np.uint64(1)
        min_hashes = np.zeros((num_hashes, len(self.sizes)), np.uint64)
        non_empty = np.flatnonzero(self.sizes)
        batch_bounds = (
            np.flatnonzero(np.diff(self.offsets[non_empty] // _CACHED_SHINGLES)) + 1
        )
        for rows in np.split(non_empty, batch_bounds) if len(non_empty) else []:
            values = self.values[self.offsets[rows[0]] : self.offsets[rows[-1] + 1]]
            starts = self.offsets[rows] - self.offsets[rows[0]]
            min_hashes[:, rows] = [
                np.minimum.reduceat(values * m, starts) for m in multipliers
            ]
        keys = min_hashes.T << np.uint64(8) | np.arange(num_hashes, dtype=np.uint64)
        return keys.astype(np.int64)

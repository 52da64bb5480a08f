"""Signature collision counting and candidate verification within a bounded tile of documents."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from stridelake.llm.texts import lengths_to_offsets, expand_ranges, segmented_sum
from stridelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

_LISTS_PER_SKIP = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false negative bound for near-duplicate detection.

    Texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent``. A pair exactly at the threshold is missed with at most ``miss_probability``.
    """

    percent: int = 75
    shingle_words: int = 5
    signature_length: int = 64
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and self.signature_length <= 256
            and self.min_collisions
        ):
            raise ValueError(
                "percent must be 1 to 100, with a long enough signature of up to 256"
            )

    @property
    def min_collisions(self) -> int:
        """The highest signature collision threshold that stays within ``miss_probability``."""
        n, p = self.signature_length, self.percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_probability for probability in cdf)

    def is_reached(self, overlap, size, other_size):
        """Check an overlap and set sizes against the Jaccard threshold; takes arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def _dense_encode(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a list column's offsets, dense codes for its values, and each code's frequency."""
    column = column.combine_chunks()
    _, codes, counts = np.unique(
        column.flatten(), return_inverse=True, return_counts=True
    )
    return lengths_to_offsets(column.value_lengths().to_numpy()), codes, counts


class PostingLists:
    """Inverted index from coordinate-value keys to rows. Each row's keys come rarest first."""

    def __init__(self, keys: pa.ChunkedArray, min_collisions: int):
        self._rows = len(keys)
        self._needed = min_collisions
        self._offsets, self._lists, self._lengths = _dense_encode(keys)
        row_indices = np.repeat(np.arange(self._rows), np.diff(self._offsets))
        self._postings = np.sort(self._lists << 32 | row_indices)
        self._starts = lengths_to_offsets(self._lengths)

    def matches(self, row: int, eligible: np.ndarray) -> np.ndarray:
        """Return eligible rows sharing ``min_collisions`` or more keys with ``row``, most first.

        Uses prefix filtering: a match must appear in one of the row's posting lists other than the
        longest ``min_collisions - 1``, so only that prefix is merged. The long lists are probed by
        binary search, pruning candidates that can no longer reach the threshold.
        """
        list_ids = self._lists[self._offsets[row] : self._offsets[row + 1]]
        prefix, long_lists = np.split(list_ids, [len(list_ids) - self._needed + 1])
        merged = (
            self._postings[expand_ranges(self._starts[prefix], self._lengths[prefix])]
            & 0xFFFFFFFF
        )
        counts = np.bincount(merged, minlength=self._rows) * eligible
        candidates = np.flatnonzero(counts)
        counts = counts[candidates]
        while len(long_lists) and len(candidates):
            batch, long_lists = np.split(long_lists, [_LISTS_PER_SKIP])
            probe_keys = batch[:, None] << 32 | candidates
            found = self._postings.take(
                np.searchsorted(self._postings, probe_keys), mode="clip"
            )
            counts = counts + (found == probe_keys).sum(axis=0)
            can_reach_threshold = counts + len(long_lists) >= self._needed
            candidates = candidates[can_reach_threshold]
            counts = counts[can_reach_threshold]
        return candidates[np.argsort(-counts, kind="stable")]


class _ShingleSets:
    def __init__(self, shingles: pa.ChunkedArray):
        self._offsets, self._codes, counts = _dense_encode(shingles)
        self._marked = np.zeros(len(counts), bool)
        self.sizes = np.diff(self._offsets)
        # Upper bound on any overlap: how many of a set's shingles occur elsewhere in the tile.
        self.shared = segmented_sum(counts[self._codes] > 1, self._offsets)

    def overlaps(self, row: int, others: np.ndarray) -> np.ndarray:
        row_codes = self._codes[self._offsets[row] : self._offsets[row + 1]]
        self._marked[row_codes] = True
        hits = self._marked[
            self._codes[expand_ranges(self._offsets[others], self.sizes[others])]
        ]
        self._marked[row_codes] = False
        return segmented_sum(hits, lengths_to_offsets(self.sizes[others]))


def find_spanning_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return minimal edges (node, other) connecting all near duplicates across a tile's two sides.

    A tile with a single ``side`` is compared with itself. Rows with the same ``anchor`` are known
    to be connected, and pairs already in the same component are skipped.
    """
    nodes = tile["node"].to_numpy()
    side = tile["side"].to_numpy()
    components = tile["anchor"].to_numpy().copy()
    index = PostingLists(tile["keys"], config.min_collisions)
    sets = _ShingleSets(tile["shingles"])
    pending = config.is_reached(sets.shared, sets.sizes, sets.shared)
    probe_mask = pending
    if side.any() != side.all():
        smaller_side = side if 2 * side.sum() < len(side) else ~side
        probe_mask = pending & smaller_side
        pending = pending & ~smaller_side
    edges = []
    for row in np.flatnonzero(probe_mask):
        pending[row] = False
        max_overlaps = np.minimum(sets.shared, sets.shared[row])
        eligible = pending & (components != components[row])
        eligible &= config.is_reached(max_overlaps, sets.sizes[row], sets.sizes)
        if not eligible.any():
            continue
        # Verify the best match first, as it often connects the row to all the others at once.
        for matches in np.split(index.matches(row, eligible), [1]):
            matches = matches[components[matches] != components[row]]
            overlaps = sets.overlaps(row, matches)
            matches = matches[
                config.is_reached(overlaps, sets.sizes[row], sets.sizes[matches])
            ]
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            components[np.isin(components, matched_components)] = components[row]
            edges += [(nodes[row], other) for other in nodes[matches[first_indices]]]
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"node": endpoints[:, 0], "other": endpoints[:, 1]})

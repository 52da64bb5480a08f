"""Segmentation lattice for words over a fixed vocabulary of subword pieces."""

import numpy as np
import pandas as pd

from stridelake.llm.texts import lengths_to_offsets, expand_ranges
from stridelake.session import register_pickle_by_value

register_pickle_by_value(__name__)


class PieceTable:
    """Byte strings, every single byte among them, as a trie that NumPy can walk.

    A leading space marks a piece that starts a word. No longer piece holds a blank elsewhere.
    """

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        prefixes = sorted(
            {piece[: end + 1] for piece in pieces for end in range(len(piece))}
        )
        nodes = {b"": -1} | {prefix: node for node, prefix in enumerate(prefixes)}
        self._edges = pd.Index(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes]
        )
        self._piece_at = np.array([piece_to_id.get(prefix, -1) for prefix in prefixes])
        self.lengths = np.array(list(map(len, pieces)))
        suffixes = [
            [piece_to_id[p[i:]] for i in range(len(p)) if p[i:] in piece_to_id]
            for p in pieces
        ]
        self._ending_counts = np.array(list(map(len, suffixes)))
        self._first_ending = lengths_to_offsets(self._ending_counts)
        self._endings = np.concatenate(suffixes)

    def endings(self, piece_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of in-vocabulary suffixes of each piece, and their flattened ids.

        A piece counts as its own suffix.
        """
        counts = self._ending_counts[piece_ids]
        return (
            counts,
            self._endings[expand_ranges(self._first_ending[piece_ids], counts)],
        )

    def longest_endings(self, data: np.ndarray) -> np.ndarray:
        """Return the id of the longest piece ending at each byte position."""
        longest = np.empty(len(data), np.int64)
        positions = np.arange(len(data))
        nodes = np.full(len(data), -1)
        while len(positions):
            nodes = self._edges.get_indexer(nodes << 8 | data[positions])
            active = np.flatnonzero(nodes >= 0)
            positions = positions[active]
            nodes = nodes[active]
            piece_ids = self._piece_at[nodes]
            matches = np.flatnonzero(piece_ids >= 0)
            longest[positions[matches]] = piece_ids[matches]
            n_remaining = np.searchsorted(positions, len(data) - 1)
            positions = positions[:n_remaining] + 1
            nodes = nodes[:n_remaining]
        return longest


class Lattice:
    """All segmentations of a batch of words, weighted by piece log-probabilities.

    Every path passes through the cut nodes (those that no piece crosses), so the spans between them
    are independent. The forward algorithm runs in log space, one byte position at a time and
    vectorized across spans, so even very long words rarely need many iterations.
    """

    def __init__(self, table: PieceTable, log_weights: np.ndarray, words: list[bytes]):
        self._table, self._weights = table, log_weights
        self._longest = table.longest_endings(
            np.frombuffer(b" ".join([b"", *words]), np.uint8)
        )
        nodes = np.arange(len(self._longest) + 1)
        earliest_sources = np.append(
            nodes[1:] - table.lengths[self._longest], nodes[-1]
        )
        self._is_inner = np.minimum.accumulate(earliest_sources[::-1])[::-1] < nodes
        cut_nodes = nodes[~self._is_inner]
        self._ends = cut_nodes[1:]
        span_lengths = np.diff(cut_nodes)
        word_offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
        self._first_stretches = np.searchsorted(cut_nodes, word_offsets)
        self._starts_by_length = cut_nodes[np.argsort(-span_lengths, kind="stable")]
        self._stretches_reaching = np.cumsum(np.bincount(span_lengths)[::-1])[::-1]
        self._forward = np.zeros(len(nodes))
        for position in range(1, len(self._stretches_reaching)):
            nodes, in_degrees, _, _, log_probs = self._arriving(position)
            self._forward[nodes] = np.logaddexp.reduceat(
                log_probs, lengths_to_offsets(in_degrees)[:-1]
            )

    @property
    def log_probabilities(self) -> np.ndarray:
        """Natural-log probability of each word, marginalized over all its segmentations."""
        return np.add.reduceat(self._forward[self._ends], self._first_stretches[:-1])

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the frequency of each word."""
        flow = np.zeros(len(self._forward))
        piece_counts = np.zeros(len(self._weights))
        flow[self._ends] = word_counts.repeat(np.diff(self._first_stretches))
        for position in range(len(self._stretches_reaching) - 1, 0, -1):
            nodes, in_degrees, piece_ids, sources, log_probs = self._arriving(position)
            targets = nodes.repeat(in_degrees)
            arc_flow = np.exp(log_probs - self._forward[targets]) * flow[targets]
            flow[sources] += arc_flow * self._is_inner[sources]
            np.add.at(piece_counts, piece_ids, arc_flow)
        return piece_counts

    def _arriving(self, position: int) -> tuple[np.ndarray, ...]:
        """Return the nodes at a span position, their in-degrees, and their incoming arcs.

        Arcs are given as arrays of piece ids, source nodes and forward log-probabilities.
        """
        nodes = self._starts_by_length[: self._stretches_reaching[position]] + position
        in_degrees, piece_ids = self._table.endings(self._longest[nodes - 1])
        sources = nodes.repeat(in_degrees) - self._table.lengths[piece_ids]
        log_probs = (
            self._forward[sources] * self._is_inner[sources] + self._weights[piece_ids]
        )
        return nodes, in_degrees, piece_ids, sources, log_probs

"""Score a block of candidates against many anchors, pruning along a spanning tree of the anchors.

If an anchor is at distance d from its parent, their scores for a candidate x differ by at most
d * |x|. These bounds widen as the traversal descends the tree. A candidate is rescored only when
its bounds overlap one of an anchor's score windows, which also tightens them for the descendants.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from stridelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Added to each edge length, relative to the anchor norms, so that rounding never tightens a bound.
_BOUND_TOLERANCE = 1e-9

ScoreWindow = tuple[int, int]


def to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert columns of integer vectors to equal-width matrices, zero-padding shorter vectors."""
    arrays = [column.combine_chunks() for column in columns]
    lengths = [array.value_lengths().to_numpy() for array in arrays]
    width = max(row_lengths.max(initial=0) for row_lengths in lengths)
    matrices = [np.zeros((len(array), width)) for array in arrays]
    for matrix, array, row_lengths in zip(matrices, arrays, lengths):
        matrix[np.arange(width) < row_lengths[:, None]] = array.flatten().to_numpy()
    return matrices


def cast_to_exact_dtype(
    anchors: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both matrices to the fastest dtype in which their inner products are exact."""
    score_bound = np.prod(
        [_norms(matrix).max(initial=1) for matrix in (anchors, candidates)]
    )
    if score_bound >= 2.0**63 * (1 - _BOUND_TOLERANCE):
        raise ValueError(
            "vectors this long have scores beyond 64 bits; choose a smaller scale"
        )
    dtype = (
        np.float32
        if score_bound < 2.0**23
        else np.float64 if score_bound < 2.0**52 else np.int64
    )
    return anchors.astype(dtype, copy=False), candidates.astype(dtype, copy=False)


def build_spanning_tree(anchors: np.ndarray) -> np.ndarray:
    """Return each anchor's parent in a minimum spanning tree (Prim's algorithm); -1 for the root."""
    squared_norms = _norms(anchors) ** 2
    parents = np.full(len(anchors), -1)
    min_sq_distances = np.full(len(anchors), np.inf)
    is_unvisited = np.ones(len(anchors), bool)
    current = 0
    for _ in range(len(anchors) - 1):
        is_unvisited[current], min_sq_distances[current] = False, np.inf
        sq_distances = (
            squared_norms + squared_norms[current] - 2 * (anchors @ anchors[current])
        )
        is_closer = is_unvisited & (sq_distances < min_sq_distances)
        min_sq_distances[is_closer], parents[is_closer] = (
            sq_distances[is_closer],
            current,
        )
        current = min_sq_distances.argmin()
    return parents


def score_candidates_along_tree(
    anchors: np.ndarray,
    parents: np.ndarray,
    windows: Sequence[Sequence[ScoreWindow]],
    candidates: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(anchor, indices, scores)`` for candidates whose bounds overlap an anchor's windows.

    This includes every candidate that scores within a window, both endpoints inclusive. The
    anchors may form a forest, in which each root has parent -1.
    """
    candidate_norms = _norms(candidates)
    anchor_norms = _norms(anchors)
    children = _children_largest_first(parents)
    # Treat the origin as each root's parent; its score is 0 for every candidate.
    origin = np.zeros(anchors.shape[1])
    zeros = np.zeros(len(candidates))
    stack = [(root, origin, zeros, zeros) for root in _roots(parents)]
    while stack:
        anchor, parent_vector, centres, radii = stack.pop()
        edge_length = np.linalg.norm(anchors[anchor] - parent_vector)
        radii = (
            radii
            + (edge_length + _BOUND_TOLERANCE * (edge_length + anchor_norms[anchor]))
            * candidate_norms
        )
        lower_bounds = centres - radii
        upper_bounds = centres + radii
        overlaps = np.zeros(len(candidates), bool)
        for low, high in _merged(windows[anchor]):
            overlaps |= (upper_bounds >= low) & (lower_bounds <= high)
        indices = np.flatnonzero(overlaps)
        scores = (
            candidates if overlaps.all() else candidates.take(indices, 0)
        ) @ anchors[anchor]
        yield anchor, indices, scores
        if children[anchor]:
            centres = centres.copy()
            centres[indices], radii[indices] = scores, 0
            anchor_vector = anchors[anchor].astype(float)
            stack += [
                (child, anchor_vector, centres, radii) for child in children[anchor]
            ]


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores, highest first, breaking ties by lowest index."""
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    indices = np.flatnonzero(scores >= threshold)
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]


def _norms(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.norm(matrix.astype(float, copy=False), axis=1)


def _roots(parents: np.ndarray) -> list[int]:
    return np.flatnonzero(parents < 0).tolist()


def _children_largest_first(parents: np.ndarray) -> list[list[int]]:
    """Return each anchor's children in descending order of subtree size.

    A stack then pops the largest subtree last, so few ancestors' bounds stay in memory.
    """
    children = [[] for _ in parents]
    for child, parent in enumerate(parents.tolist()):
        if parent >= 0:
            children[parent].append(child)
    bfs_order = _roots(parents)
    subtree_sizes = [1] * len(parents)
    for anchor in bfs_order:
        bfs_order += children[anchor]
    for anchor in reversed(bfs_order):
        subtree_sizes[anchor] += sum(subtree_sizes[child] for child in children[anchor])
    return [
        sorted(siblings, key=lambda child: -subtree_sizes[child])
        for siblings in children
    ]


def _merged(windows: Sequence[ScoreWindow]) -> list[ScoreWindow]:
    merged = []
    for low, high in sorted(window for window in windows if window[0] <= window[1]):
        if merged and low <= merged[-1][1]:
            low = merged[-1][0]
            high = max(high, merged.pop()[1])
        merged.append((low, high))
    return merged

"""Polyline simplification within a vertical error tolerance.

The NumPy steps process concatenated traces in batches of bounded size. Each trace's first and last
points are always kept, so no segment crosses from one trace into the next.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    collect_list,
    flatten,
    sort_array,
    struct,
)

from stridelake.operators.blocks import BLOCK
from stridelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Each pass removes more of the points that cannot be on the convex hull. Any that remain cost a
# little time later but never change the result.
_HULL_PASSES = 6
# Limits memory use: the NumPy steps hold about twenty values per point.
_POINTS_AT_ONCE = 100_000


def simplify_traces(points: DataFrame, keys: list[str], tolerance: float) -> DataFrame:
    """Simplify each key's trace, returning the input count ``points`` and ordered ``kept_ids``.

    The input has double columns ``x`` and ``y`` and an int ``id``, in blocks along ``x``. Every
    dropped point is within the tolerance of the line between its kept neighbours, and no kept
    interior point is redundant.

    Each block is simplified independently. It emits its kept points, plus the convex hulls of the
    segments that a block boundary can affect. That is enough to remove the redundant points at the
    boundaries when the blocks are merged.
    """

    @arrow_udf(
        "array<struct<x double, y double, id int, kept boolean, settled boolean>>"
    )
    @_in_batches
    def simplify_block(traces: pa.Array) -> pa.Array:
        flat, x, y, is_endpoint, offsets = _end_to_end(traces)
        keep_mask = _douglas_peucker(x, y, is_endpoint, tolerance)
        hull_mask = _hull_candidates_mask(x, y, keep_mask) | _hull_candidates_mask(
            x, -y, keep_mask
        )
        keep_mask[hull_mask] = _prune(
            x[hull_mask],
            y[hull_mask],
            keep_mask[hull_mask],
            is_endpoint[hull_mask],
            tolerance,
        )
        is_stable = _stable_points_mask(
            x, y, keep_mask, is_endpoint, offsets, tolerance
        )
        field_names = ["x", "y", "id", "kept", "settled"]
        flagged = pa.StructArray.from_arrays(
            [*flat.flatten(), keep_mask, is_stable], field_names
        )
        return _filter_list_values(
            flagged, offsets, keep_mask | (hull_mask & ~is_stable)
        )

    @arrow_udf("array<int>")
    @_in_batches
    def merge_blocks(traces: pa.Array) -> pa.Array:
        flat, x, y, is_endpoint, offsets = _end_to_end(traces)
        keep_mask, is_stable = (
            np.asarray(flat.field(name)) for name in ("kept", "settled")
        )
        return _filter_list_values(
            flat.field("id"),
            offsets,
            _prune(x, y, keep_mask, is_endpoint | is_stable, tolerance),
        )

    ordered_trace = flatten(sort_array(collect_list(struct(BLOCK, "trace")))["trace"])
    return (
        points.groupBy(*keys, BLOCK)
        .agg(sort_array(collect_list(struct("x", "y", "id"))).alias("trace"))
        .withColumns({"points": array_size("trace"), "trace": simplify_block("trace")})
        .groupBy(*keys)
        .agg(F.sum("points").alias("points"), ordered_trace.alias("trace"))
        .select(*keys, "points", merge_blocks("trace").alias("kept_ids"))
    )


def _in_batches(step: Callable[[pa.Array], pa.Array]) -> Callable:
    """Wrap ``step`` to run on chunks of whole traces totalling about ``_POINTS_AT_ONCE`` points."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for traces in batches:
            chunk_ids = np.cumsum(traces.value_lengths().to_numpy()) // _POINTS_AT_ONCE
            chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
            for start, end in pairwise([*chunk_starts, len(traces)]):
                yield step(traces[start:end])

    return apply_in_chunks


def _end_to_end(traces: pa.Array):
    """Flatten the traces and return their points, x, y, an endpoint mask and the trace offsets."""
    flat = traces.flatten()
    offsets = np.append(0, np.cumsum(traces.value_lengths().to_numpy()))
    is_endpoint = np.zeros(len(flat), dtype=bool)
    is_endpoint[offsets[:-1]] = is_endpoint[offsets[1:] - 1] = True
    return (
        flat,
        flat.field("x").to_numpy(),
        flat.field("y").to_numpy(),
        is_endpoint,
        offsets,
    )


def _filter_list_values(
    values: pa.Array, offsets: np.ndarray, mask: np.ndarray
) -> pa.Array:
    filtered_offsets = np.append(0, np.cumsum(mask))[offsets].astype(np.int32)
    return pa.ListArray.from_arrays(filtered_offsets, values.filter(mask))


def _deviations(x: np.ndarray, y: np.ndarray, keep_mask: np.ndarray):
    """Return each point's segment index, fractional position in the segment and vertical error.

    A segment runs from one kept point up to the next.
    """
    vertices = np.flatnonzero(keep_mask)
    segment = np.cumsum(keep_mask) - 1
    left = vertices[segment]
    right = np.append(vertices[1:], vertices[-1])[segment]
    width = x[right] - x[left]
    fraction = np.divide(x - x[left], width, out=np.zeros(len(x)), where=width > 0)
    return segment, fraction, np.abs(y - y[left] - (y[right] - y[left]) * fraction)


def _span_maxima(values: np.ndarray, keep_mask: np.ndarray) -> np.ndarray:
    return np.maximum.reduceat(values, np.flatnonzero(keep_mask))


def _douglas_peucker(
    x: np.ndarray, y: np.ndarray, is_endpoint: np.ndarray, tolerance: float
) -> np.ndarray:
    """Split segments until all are within the tolerance (Douglas and Peucker, 1973).

    Split points near a segment's middle are favoured, so that a regular zigzag takes few passes.
    """
    keep_mask = is_endpoint.copy()
    active = np.arange(len(x))
    while len(active):
        is_vertex = keep_mask[active]
        segment, fraction, error = _deviations(x[active], y[active], is_vertex)
        score = np.where(
            error > tolerance, error * (0.1 + fraction * (1 - fraction)), 0
        )
        max_score = _span_maxima(score, is_vertex)[segment]
        candidates = np.flatnonzero((score == max_score) & (max_score > 0))
        keep_mask[
            active[candidates[np.unique(segment[candidates], return_index=True)[1]]]
        ] = True
        active = active[(max_score > 0) | np.append(False, max_score[:-1] > 0)]
    return keep_mask


def _evaluate_removals(
    x: np.ndarray,
    y: np.ndarray,
    keep_mask: np.ndarray,
    is_fixed: np.ndarray,
    parity: int,
):
    """Evaluate removing alternate kept points, excluding fixed ones.

    Return the mask of removal candidates and, per point, its segment's maximum error without them.
    """
    is_candidate = keep_mask & ~is_fixed & (np.cumsum(keep_mask) % 2 == parity)
    remaining_mask = keep_mask & ~is_candidate
    segment, _, error = _deviations(x, y, remaining_mask)
    return is_candidate, _span_maxima(error, remaining_mask)[segment]


def _prune(
    x: np.ndarray,
    y: np.ndarray,
    keep_mask: np.ndarray,
    is_fixed: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Remove redundant kept points until none remain, testing alternate points on each pass."""
    parity, unchanged_passes = 0, 0
    while unchanged_passes < 2:
        is_candidate, error = _evaluate_removals(x, y, keep_mask, is_fixed, parity)
        is_redundant = is_candidate & (error <= tolerance)
        keep_mask = keep_mask & ~is_redundant
        parity = 1 - parity
        unchanged_passes = 0 if is_redundant.any() else unchanged_passes + 1
    return keep_mask


def _stable_points_mask(
    x: np.ndarray,
    y: np.ndarray,
    keep_mask: np.ndarray,
    is_endpoint: np.ndarray,
    offsets: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Flag the points from a trace's first sharp vertex to its last, which merging cannot affect.

    A vertex is sharp if the line between its neighbours has an error above twice the tolerance.
    No single line can fit there, so the vertex is kept whichever points are dropped around it.
    """
    is_sharp = np.zeros(len(x), dtype=bool)
    for parity in (0, 1):
        is_candidate, error = _evaluate_removals(x, y, keep_mask, is_endpoint, parity)
        is_sharp |= is_candidate & (error > 2 * tolerance)
    sharp_counts = np.append(0, np.cumsum(is_sharp))
    lengths = np.diff(offsets)
    start_count = sharp_counts[offsets[:-1]].repeat(lengths)
    end_count = sharp_counts[offsets[1:]].repeat(lengths)
    return (sharp_counts[1:] > start_count) & (sharp_counts[:-1] < end_count)


def _hull_candidates_mask(
    x: np.ndarray, y: np.ndarray, keep_mask: np.ndarray
) -> np.ndarray:
    """Return a mask covering at least the kept points and each segment's upper convex hull."""
    remaining = np.arange(len(x))
    for _ in range(_HULL_PASSES):
        dx = np.diff(x[remaining])
        dy = np.diff(y[remaining])
        is_candidate = keep_mask[remaining]
        is_candidate[1:-1] |= dy[:-1] * dx[1:] > dy[1:] * dx[:-1]
        remaining = remaining[is_candidate]
    hull_mask = np.zeros(len(x), dtype=bool)
    hull_mask[remaining] = True
    return hull_mask

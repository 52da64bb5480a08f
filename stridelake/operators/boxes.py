"""Data skipping for the samples of activities whose time ranges differ between athletes.

A single id range cannot isolate, say, every athlete's latest workouts, since some athletes have
long been inactive. Instead, each month's activities are covered by a few *bounding boxes*, each an
athlete range by an activity id range. Samples in month partitions are sorted by athlete, so Parquet
skips the pages outside all boxes.
"""

from collections import defaultdict
from functools import reduce
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stridelake.functions.dates import month_from_activity_id
from stridelake.operators.pruning import MONTH
from stridelake.operators.ranges import even_cuts, bucketize

_ATHLETE_RANGES = 1024
_MAX_SEPARATE_SCANS = 6
# Each box adds a clause to the predicate evaluated on every scanned row.
_BOXES_PER_SCAN = 32
# Boxes covering more than this fraction of their overall bounding box aren't worth evaluating.
_PRUNING_SHARE_THRESHOLD = 0.9


def athlete_range_boundaries() -> Column:
    """Return an aggregate of the athlete id bucket boundaries for ``prune_by_bounding_boxes``."""
    return even_cuts("athlete_id", _ATHLETE_RANGES)


def prune_by_bounding_boxes(
    records: DataFrame, activities: DataFrame, boundaries: list[int] | None
) -> DataFrame:
    """Filter month-partitioned samples, dropping most that do not belong to ``activities``.

    At most 1,024 small rows per month are collected to the driver, regardless of activity count.
    """
    group_cols = month_from_activity_id(col("activity_id")), bucketize(
        "athlete_id", boundaries or []
    )
    bound_exprs = [
        agg_fn(name)
        for name in ("activity_id", "athlete_id")
        for agg_fn in (F.min, F.max)
    ]
    boxes_by_month = defaultdict(list)
    for month, bucket, *box in (
        activities.groupBy(*group_cols).agg(*bound_exprs).collect()
    ):
        boxes_by_month[month].append([bucket, bucket, *box])

    # Scan the months with the most athlete buckets separately; batch the rest 12 or more at a time.
    ranked_months = sorted(
        boxes_by_month, key=lambda month: -len(boxes_by_month[month])
    )
    scans = []
    dense = ranked_months[:_MAX_SEPARATE_SCANS]
    sparse = sorted(ranked_months[_MAX_SEPARATE_SCANS:])
    for months in (
        *batched(dense, 1),
        *batched(sparse, max(len(sparse) // _MAX_SEPARATE_SCANS + 1, 12)),
    ):
        boxes = merge_boxes(
            np.array([box for month in months for box in boxes_by_month[month]]),
            _BOXES_PER_SCAN,
        )
        scans.append(records.filter(col(MONTH).isin(*months)).filter(_inside(boxes)))
    return reduce(DataFrame.union, scans) if scans else records.limit(0)


def merge_boxes(boxes: np.ndarray, max_boxes: int) -> np.ndarray:
    """Reduce to at most ``max_boxes`` by greedily merging the neighbours that add the least area.

    Each box is a row of three (min, max) pairs: athlete bucket, activity id and athlete id.
    """
    boxes = boxes[np.lexsort(boxes.T[::-1])]
    while len(boxes) > max_boxes:
        merged = _bounding_box(np.stack([boxes[:-1], boxes[1:]]))
        best_idx = np.argmin(_area(merged) - _area(boxes[:-1]) - _area(boxes[1:]))
        boxes = np.concatenate(
            [boxes[:best_idx], merged[best_idx : best_idx + 1], boxes[best_idx + 2 :]]
        )
    envelope = _bounding_box(boxes[:, None])
    return (
        boxes
        if _area(boxes).sum() <= _PRUNING_SHARE_THRESHOLD * _area(envelope).sum()
        else envelope
    )


def _bounding_box(stacked_boxes: np.ndarray) -> np.ndarray:
    return np.where(
        [True, False] * 3, stacked_boxes.min(axis=0), stacked_boxes.max(axis=0)
    )


def _area(boxes: np.ndarray) -> np.ndarray:
    return (boxes[:, [1, 3]].astype(float) - boxes[:, [0, 2]] + 1).prod(axis=1)


def _inside(boxes: np.ndarray) -> str:
    template = "activity_id >= {} AND activity_id <= {} AND athlete_id >= {} AND athlete_id <= {}"
    return " OR ".join(template.format(*bounds) for bounds in boxes[:, 2:].tolist())

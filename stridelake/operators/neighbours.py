"""Exact k-nearest-neighbour search on low-dimensional vectors, within groups of any size.

A group too large for one task is recursively split at the quartiles of its widest dimension into a
tree of bounding boxes. Each point first searches its own leaf, then traverses the tree, visiting
only boxes closer than its current k-th neighbour. Each search involves at most two leaves.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_size,
    arrow_udf,
    col,
    collect_list,
    count,
    floor,
    greatest,
    inline,
    lit,
    percentile_approx,
    pmod,
    row_number,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stridelake.session import register_pickle_by_value
from stridelake.sources.folders import checkpoint

register_pickle_by_value(__name__)

LEAF_SIZE = 1024

# The root is node 0, and the children of node n are 4n + 1 to 4n + 4.
_FAN_OUT = 4


def find_nearest_neighbours(
    points: DataFrame,
    keys: list[str],
    dimensions: int,
    k: int,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours among the points with the same key.

    ``points`` must have a bigint ``id``, unique per key, and an integer-valued ``vector``. The
    result has the keys, ``id``, ``neighbour``, ``distance`` and ``rank``.
    """
    node_keys = [*keys, "node"]
    leaf_points, levels = _build_tree(points, keys, dimensions, leaf_size)
    sorted_points = sort_array(collect_list(struct("id", "vector")))
    leaves = leaf_points.groupBy(*node_keys).agg(sorted_points.alias("members"))
    matches = _search_leaves(leaves.withColumn("seekers", col("members")), keys, k)

    if len(levels) > 1:
        matches = checkpoint(matches)
        radius = when(count("*") == k, F.max("distance")).alias("radius")
        query_points = leaf_points.filter(col("node") > 0).join(
            matches.groupBy(*keys, "id").agg(radius), [*keys, "id"], "left"
        )
        candidates = _find_candidate_leaves(query_points, levels[1:], keys, leaf_size)
        query_groups = candidates.groupBy(*node_keys, "home").agg(
            sorted_points.alias("seekers")
        )
        matches = matches.unionByName(
            _search_leaves(query_groups.join(leaves, node_keys), keys, k)
        )

    by_distance = Window.partitionBy(*keys, "id").orderBy("distance", "neighbour")
    return matches.withColumn("rank", row_number().over(by_distance)).filter(
        col("rank") <= k
    )


def _build_tree(
    points: DataFrame, keys: list[str], dimensions: int, leaf_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their leaf ``node``, and node sizes and bounding boxes per level."""
    node_keys = [*keys, "node"]
    coordinates = [col("vector")[axis] for axis in range(dimensions)]
    pending = checkpoint(points.selectExpr(*keys, "0L AS node", "id", "vector"))
    leaf_point_dfs, levels = [], []
    while True:
        nodes = pending.groupBy(*node_keys).agg(
            count("*").alias("size"),
            array(*map(F.min, coordinates)).alias("low"),
            array(*map(F.max, coordinates)).alias("high"),
        )
        levels.append(checkpoint(nodes))
        oversized = levels[-1].filter(col("size") > leaf_size)
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, leaf_point_dfs, pending), levels
        leaf_point_dfs.append(pending.join(oversized, node_keys, "left_anti"))
        pending = checkpoint(_split_oversized_nodes(pending, oversized, node_keys))


def _split_oversized_nodes(
    points: DataFrame, oversized: DataFrame, node_keys: list[str]
) -> DataFrame:
    """Reassign the points of oversized nodes to child nodes of roughly equal size."""
    widths = zip_with("high", "low", lambda high, low: high - low)
    axes = oversized.select(
        *node_keys, (array_position(widths, array_max(widths)) - 1).alias("axis")
    )
    # Hash-based jitter breaks ties, so that even a node of identical points can be split.
    jitter = pmod(xxhash64("id", "node"), 2**20) / 2**20
    projected = points.join(axes, node_keys).withColumn(
        "at", col("vector")[col("axis")] + jitter
    )
    quantiles = [i / _FAN_OUT for i in range(1, _FAN_OUT)]
    splits = projected.groupBy(*node_keys).agg(
        percentile_approx("at", quantiles, 100).alias("cuts")
    )
    child = array_size(F.filter("cuts", lambda split: split < col("at")))
    reassigned = projected.join(splits, node_keys).withColumn(
        "node", col("node") * _FAN_OUT + 1 + child
    )
    return reassigned.select(*points.columns)


def _find_candidate_leaves(
    query_points: DataFrame, levels: list[DataFrame], keys: list[str], leaf_size: int
) -> DataFrame:
    """Pair each query point with every other leaf whose box is closer than its ``radius``."""
    frontier = query_points.withColumnRenamed("node", "home").withColumn(
        "parent", lit(0)
    )
    within_radius = col("radius").isNull() | (_distance_to_box() < col("radius"))
    candidate_dfs = []
    for nodes in levels:
        children = nodes.withColumn("parent", floor((col("node") - 1) / _FAN_OUT))
        visited = checkpoint(
            frontier.join(children, [*keys, "parent"])
            .filter(within_radius & (col("node") != col("home")))
            .drop("parent", "low", "high")
        )
        is_leaf = col("size") <= leaf_size
        candidate_dfs.append(visited.filter(is_leaf))
        frontier = (
            visited.filter(~is_leaf).drop("size").withColumnRenamed("node", "parent")
        )
    return reduce(DataFrame.unionByName, candidate_dfs)


def _distance_to_box() -> Column:
    def squared_axis_distance(value: Column, axis: Column) -> Column:
        return (
            greatest(col("low")[axis] - value, value - col("high")[axis], lit(0)) ** 2
        )

    squares = transform("vector", squared_axis_distance)
    return sqrt(aggregate(squares, lit(0.0), lambda acc, x: acc + x))


def _search_leaves(leaf_pairs: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Find the ``k`` nearest ``members`` for each point in ``seekers``, excluding self-matches."""
    match_type = pa.struct(
        [("id", pa.int64()), ("neighbour", pa.int64()), ("distance", pa.float64())]
    )

    @arrow_udf("array<struct<id bigint, neighbour bigint, distance double>>")
    def find_nearest(queries: pa.Array, candidates: pa.Array) -> pa.Array:
        matches = [
            _find_k_nearest(a.values, b.values, k) for a, b in zip(queries, candidates)
        ]
        return pa.array(matches, pa.list_(match_type))

    return leaf_pairs.select(*keys, inline(find_nearest("seekers", "members")))


def _find_k_nearest(
    queries: pa.StructArray, candidates: pa.StructArray, k: int
) -> list[tuple]:
    (ids, vectors), (candidate_ids, candidate_vectors) = _unpack_points(
        queries
    ), _unpack_points(candidates)
    distances = np.sqrt(
        sum(
            np.subtract.outer(a, b) ** 2 for a, b in zip(vectors.T, candidate_vectors.T)
        )
    )
    distances[np.equal.outer(ids, candidate_ids)] = np.inf
    rows, matches = np.arange(len(ids)), []
    for _ in range(k):
        closest = distances.argmin(axis=1)
        matches += zip(
            ids.tolist(),
            candidate_ids[closest].tolist(),
            distances[rows, closest].tolist(),
        )
        distances[rows, closest] = np.inf
    return [match for match in matches if match[2] < np.inf]


def _unpack_points(points: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    vectors = points.field("vector").flatten().to_numpy().reshape(len(points), -1)
    return points.field("id").to_numpy(), vectors.astype(float)

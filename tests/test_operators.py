"""Test operators against brute force, using small blocks so most rows are near a boundary."""

import math
import random
from collections import defaultdict
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from stridelake.analytics.load.zones import query_time_in_hr_zones
from stridelake.analytics.workouts.altitude import query_simplify_altitude_profile
from stridelake.models.workout_types import query_similar_workouts
from stridelake.operators import polyline
from stridelake.operators.asof import asof_join
from stridelake.operators.blocks import (
    BLOCK,
    with_group_aggregates,
    highest,
    last_value_aggregate,
    lowest,
    total,
)
from stridelake.operators.fastest_rise import find_fastest_rises
from stridelake.operators.intervals import group_connected_intervals
from stridelake.operators.neighbours import find_nearest_neighbours
from stridelake.operators.polyline import simplify_traces
from stridelake.operators.timeline import time_block
from tests.support.compare import assert_same_rows, open_duckdb, collect_sorted_tuples


@pytest.fixture
def rng():
    return random.Random(7)


def table(spark, columns: str, rows: list[tuple]):
    return spark.createDataFrame(pa.table(dict(zip(columns.split(), zip(*rows)))))


def test_group_aggregates_match_window_functions(spark, rng):
    positions = rng.sample(range(-200, 200), 150)
    rows = [(rng.randrange(3), position, rng.randint(-9, 9)) for position in positions]
    df = table(spark, "key at value", rows)
    value = col("value")
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    aggregated_df = with_group_aggregates(
        df.withColumn(BLOCK, time_block("at", 10)),
        ["key"],
        col("at"),
        before={
            "sum": total(value),
            "low": lowest(value),
            "last": last_value_aggregate(value),
        },
        overall={"high": highest(value)},
        groups=table(spark, "key", [(0,), (2,), (5,)]),
    )
    expected_df = df.filter("key != 1").select(
        "at",
        zeroifnull(F.sum(value).over(preceding_window)),
        F.min(value).over(preceding_window),
        F.last(value).over(preceding_window),
        F.max(value).over(key_window),
    )
    assert_same_rows(
        aggregated_df.select("at", "sum", "low", "last", "high"), expected_df
    )


def test_asof_join_picks_latest_version_and_breaks_ties_by_highest_value(spark, rng):
    rows = [(rng.randrange(4), rng.randrange(-50, 100)) for _ in range(300)]
    numbers = rng.sample(range(99), 25)
    versions = [
        (rng.randrange(3), rng.randrange(-30, 80, 15), number) for number in numbers
    ]

    def get_version_as_of(key, ts):
        candidates = [
            (start, number) for k, start, number in versions if k == key and start <= ts
        ]
        return max(candidates, default=(None, None))[1]

    left_df = table(spark, "key at", rows)
    right_df = table(spark, "key at number", versions)
    joined_df = asof_join(left_df, right_df, ["key"], "at", "number", width=10)
    assert_same_rows(joined_df, [(*row, get_version_as_of(*row)) for row in rows])


def test_groups_transitively_overlapping_intervals(spark, rng):
    starts = [(rng.randrange(3), rng.randrange(600)) for _ in range(250)]
    rows = [
        (key, start, start + rng.choice([1, 2, 3, 5, 8, 45])) for key, start in starts
    ]

    def find_group_start(key, start):
        while overlapping_starts := [
            s for k, s, end in rows if k == key and s < start < end
        ]:
            start = min(overlapping_starts)
        return start

    grouped_df = group_connected_intervals(
        table(spark, "key start end", rows), ["key"], "start", "end", 10
    )
    expected = [(*row, find_group_start(*row[:2])) for row in rows]
    assert_same_rows(grouped_df.select("key", "start", "end", "chain"), expected)


def test_fastest_rises_match_brute_force(spark, rng):
    amounts = [1, 9, 40, 120, 5000]
    rows = []
    expected = []
    for key in range(300):
        seconds = list(
            accumulate(rng.choices([1, 1, 2, 5, 33], k=rng.choice([1, 2, 31, 32, 90])))
        )
        deltas = rng.choices(
            [-60.0, -3.0, 0.0, 2.0, 5.0, 30.0], [1, 4, 4, 9, 9, 1], k=90
        )
        series = list(zip(seconds, accumulate(deltas)))
        rows += [(key, *point) for point in series]
        for amount in amounts:
            rises = [
                (u - t, t)
                for (t, a), (u, b) in combinations(series, 2)
                if b - a >= amount
            ]
            expected += [(key, amount, *min(rises))] if rises else []

    points_df = table(spark, "key second level", rows).withColumn(
        BLOCK, time_block(width=16)
    )
    keys_df = points_df.select("key").distinct()
    assert_same_rows(find_fastest_rises(points_df, ["key"], amounts, keys_df), expected)


def assert_nearest(vectors: dict[tuple, list], actual: list[tuple], k: int = 3) -> None:
    """Assert that ``actual`` contains the exact k nearest neighbours of each vector.

    ``vectors`` is keyed by (key, id); ``actual`` rows are (key, id, rank, neighbour, distance).
    """
    matches = defaultdict(dict)
    for key, point, rank, neighbour, distance in actual:
        assert neighbour != point
        assert distance == pytest.approx(
            math.dist(vectors[key, point], vectors[key, neighbour])
        )
        matches[key, point][neighbour] = (rank, distance)
    assert len(actual) == sum(map(len, matches.values()))
    for (key, point), vector in vectors.items():
        others = [
            v
            for (group, other), v in vectors.items()
            if group == key and other != point
        ]
        nearest_distances = sorted(math.dist(vector, other) for other in others)[:k]
        assert sorted(matches[key, point].values()) == [
            (rank, pytest.approx(distance))
            for rank, distance in enumerate(nearest_distances, 1)
        ]


def test_neighbours_are_exact_in_deep_tree_with_duplicates_and_outliers(spark, rng):
    dataset = [[rng.randrange(scale) for scale in (500, 40, 3)] for _ in range(300)]
    dataset += [[250, 20, 1]] * 150 + [[10**6, 0, 0]]
    groups = {1: dataset, 2: dataset[:1], 3: dataset[:3], 4: dataset[:13]}
    vectors = {
        (key, n): vector for key in groups for n, vector in enumerate(groups[key])
    }
    points_df = table(
        spark, "key id vector", [(*key, vector) for key, vector in vectors.items()]
    )
    actual_df = find_nearest_neighbours(
        points_df, ["key"], dimensions=3, k=3, leaf_size=12
    )
    assert_nearest(
        vectors,
        collect_sorted_tuples(actual_df, "key", "id", "rank", "neighbour", "distance"),
    )


def test_similar_workouts_are_nearest_neighbours_by_zone_minutes(spark, store_dir):
    zone_minutes = collect_sorted_tuples(query_time_in_hr_zones(spark, store_dir))
    vectors = {row[:2]: row[2:] for row in zone_minutes if any(row[2:])}
    assert_nearest(
        vectors, collect_sorted_tuples(query_similar_workouts(spark, store_dir))
    )


def assert_trace_simplified(
    trace: list[tuple], kept_ids: list[int], tolerance: float = 2
) -> None:
    """Assert that the kept points fit the (x, y, id) trace within tolerance, with none redundant."""
    x, y, ids = map(np.array, zip(*sorted(trace)))
    index_by_id = {point_id: index for index, point_id in enumerate(ids)}
    kept_indices = [index_by_id[point_id] for point_id in kept_ids]

    def max_error(first: int, last: int) -> float:
        span = slice(first, last + 1)
        endpoints = [first, last]
        return np.abs(y[span] - np.interp(x[span], x[endpoints], y[endpoints])).max()

    assert (kept_indices[0], kept_indices[-1]) == (0, len(trace) - 1)
    assert all(
        a < b and max_error(a, b) <= tolerance + 1e-9 for a, b in pairwise(kept_indices)
    )
    assert all(
        max_error(a, b) > tolerance - 1e-9
        for a, b in zip(kept_indices, kept_indices[2:])
    )


def test_simplifies_traces_across_block_boundaries(spark, rng):
    shapes = {
        "point": [5.0],
        "flat with noise": [rng.uniform(-0.9, 0.9) for _ in range(500)],
        "zigzag": [5.0 * (n % 2) for n in range(200)],
        "gentle arch": [3 * math.sin(math.pi * n / 600) for n in range(600)],
        "hills": list(accumulate(rng.gauss(0, 0.7) for _ in range(1500))),
    }
    traces = {
        key: [(1.5 * n, y, n) for n, y in enumerate(ys)] for key, ys in shapes.items()
    }
    points_df = table(
        spark, "key x y id", [(key, *p) for key in traces for p in traces[key]]
    )
    points_df = points_df.withColumns(
        {BLOCK: time_block("x", 50), "id": col("id").cast("int")}
    )
    simplified = {
        key: rest
        for key, *rest in collect_sorted_tuples(simplify_traces(points_df, ["key"], 2))
    }
    for key, trace in traces.items():
        assert simplified[key][0] == len(trace)
        assert_trace_simplified(trace, simplified[key][1])
    assert simplified["flat with noise"][1] == [0, 499]


def test_simplifies_boundaries_next_to_finalized_block_interiors(spark, rng):
    def make_mixed_variance_walk() -> list[float]:
        steps = [
            rng.gauss(0, s)
            for s in rng.choices([0.05, 0.5, 3], k=30)
            for _ in range(20)
        ]
        return list(accumulate(steps))

    traces = {
        key: [(float(n), y, n) for n, y in enumerate(make_mixed_variance_walk())]
        for key in range(60)
    }
    points_df = table(
        spark, "key x y id", [(key, *p) for key in traces for p in traces[key]]
    )
    points_df = points_df.withColumns(
        {BLOCK: time_block("x", 70), "id": col("id").cast("int")}
    )
    simplified = dict(
        collect_sorted_tuples(simplify_traces(points_df, ["key"], 2), "key", "kept_ids")
    )
    for key, trace in traces.items():
        assert_trace_simplified(trace, simplified[key])


def test_altitude_profiles_stay_within_two_metres(spark, store_dir):
    with open_duckdb(store_dir) as connection:
        traces = connection.sql("""
            SELECT (athlete_id, activity_id), list((epoch(timestamp), altitude, record_number))
            FROM records WHERE timestamp IS NOT NULL AND altitude IS NOT NULL GROUP BY ALL
        """)
        traces = dict(traces.fetchall())
    profiles = collect_sorted_tuples(query_simplify_altitude_profile(spark, store_dir))
    assert sorted(row[:2] for row in profiles) == sorted(traces)
    for *key, point_count, kept_count, kept_records in profiles:
        assert (point_count, kept_count) == (len(traces[tuple(key)]), len(kept_records))
        assert_trace_simplified(traces[tuple(key)], kept_records)


def test_simplifies_traces_in_bounded_batches(spark, rng, monkeypatch):
    original_end_to_end = polyline._end_to_end

    def end_to_end_with_limit(traces):
        if len(traces.flatten()) > 600:
            raise MemoryError("too many points at once")
        return original_end_to_end(traces)

    monkeypatch.setattr(polyline, "_POINTS_AT_ONCE", 500)
    monkeypatch.setattr(polyline, "_end_to_end", end_to_end_with_limit)
    traces = {
        key: [(float(n), rng.gauss(0, 3), n) for n in range(100)] for key in range(100)
    }
    points_df = table(
        spark, "key x y id", [(key, *p) for key in traces for p in traces[key]]
    )
    points_df = points_df.withColumns(
        {BLOCK: time_block("x", 70), "id": col("id").cast("int")}
    )
    simplified = dict(
        collect_sorted_tuples(simplify_traces(points_df, ["key"], 2), "key", "kept_ids")
    )
    for key, trace in traces.items():
        assert_trace_simplified(trace, simplified[key])

"""Test that approximate results stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from stridelake.analytics.load.trends import (
    query_approx_weekly_load_percentile,
    query_weekly_monotony_strain,
)
from stridelake.analytics.summaries.sketches import (
    query_approx_active_athletes,
    query_approx_sample_quantiles,
)
from stridelake.schemas import ACTIVITIES, RECORDS
from tests.support.compare import assert_same_rows, open_duckdb, collect_sorted_tuples
from tests.support.tables import activity, samples, write_table


@pytest.fixture(scope="module")
def crowded_store(spark, tmp_path_factory) -> str:
    """Create a store with enough athletes to force sketch approximation; a third tie on load."""
    rng = random.Random(3)
    folder = tmp_path_factory.mktemp("crowded")
    workouts = [
        activity(datetime(2024, 3, 4) + timedelta(days=rng.randrange(9)), athlete_id)
        for athlete_id in range(20_000)
    ]
    records = []
    for i, workout in enumerate(workouts):
        heart_rates = (
            rng.choices(range(140, 210), k=rng.randrange(15)) if i % 3 else [160] * 3
        )
        records += samples(workout, heart_rate=heart_rates)
    write_table(folder, ACTIVITIES, workouts)
    write_table(folder, RECORDS, records)
    return str(folder)


@pytest.fixture(params=["sample_store", "awkward_store", "crowded_store"])
def any_store(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_athlete_counts_are_within_five_percent(spark, any_store):
    with open_duckdb(any_store) as connection:
        exact = connection.sql("""
            SELECT (day, days), (count(*), count(DISTINCT athlete_id))
            FROM (SELECT DISTINCT start_time_gmt::DATE AS day FROM activities),
                (VALUES (1), (7), (28)) AS windows(days), activities
            WHERE start_time_gmt::DATE BETWEEN day - days + 1 AND day
            GROUP BY day, days
        """)
        exact = dict(exact.fetchall())
    estimates = collect_sorted_tuples(query_approx_active_athletes(spark, any_store))
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    for day, window_days, session_count, athlete_count in estimates:
        assert session_count == exact[day, window_days][0]
        assert athlete_count == pytest.approx(exact[day, window_days][1], rel=0.05)


def test_sample_quantile_rank_error_is_within_one_percent(spark, store_dir):
    with open_duckdb(store_dir) as connection:
        groups = connection.sql("""
            SELECT (athlete_id, sport, measure), list(value ORDER BY value)
            FROM (SELECT * FROM records JOIN activities USING (athlete_id, activity_id))
            UNPIVOT (value FOR measure IN (heart_rate, speed, power, cadence))
            WHERE sport IS NOT NULL AND value > 0
            GROUP BY athlete_id, sport, measure
        """)
        groups = dict(groups.fetchall())
    estimates = defaultdict(dict)
    for *group, pct, count, estimate in collect_sorted_tuples(
        query_approx_sample_quantiles(spark, store_dir)
    ):
        values = groups[tuple(group)]
        lower_rank = bisect_left(values, estimate)
        upper_rank = bisect_right(values, estimate)
        assert count == len(values) and lower_rank < upper_rank
        assert lower_rank / count - 0.01 <= pct / 100 <= upper_rank / count + 0.01
        estimates[tuple(group)][pct] = estimate
    for group in groups:
        quantiles = [estimates[group][pct] for pct in (5, 25, 50, 75, 95)]
        assert quantiles == sorted(quantiles)


def test_weekly_percentiles_are_within_tolerance_and_monotonic_in_load(
    spark, any_store
):
    approx_df = query_approx_weekly_load_percentile(spark, any_store)
    exact_loads_df = query_weekly_monotony_strain(spark, any_store).select(
        *approx_df.columns[:3]
    )
    assert_same_rows(approx_df.drop("load_percentile"), exact_loads_df)
    rows_by_week = defaultdict(list)
    for _, week, load, percentile in collect_sorted_tuples(approx_df):
        rows_by_week[week].append((load, percentile))
    for week_rows in rows_by_week.values():
        loads, percentiles = zip(*sorted(week_rows))
        assert list(percentiles) == sorted(percentiles)
        assert len(set(week_rows)) == len(set(loads))
        for load, percentile in set(week_rows):
            assert percentile == pytest.approx(
                bisect_right(loads, load) / len(loads), abs=0.011
            )

"""Tests that check estimates against hand-calculated cases."""

from datetime import date, datetime, timedelta

import pytest

from stridelake.analytics.load.corrected import corrected_daily_stress
from stridelake.models import workout_types
from stridelake.models.critical_speed import fit_critical_speed
from stridelake.schemas import ACTIVITIES, LAB_TESTS, RECORDS
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.tables import activity, make_df, samples

START = datetime(2024, 3, 4, 7)


def collect_corrected_estimates(spark, *workouts: dict) -> list[tuple]:
    """Collect corrected daily stress with every workout in zone 1 (a load of 1 per minute)."""
    durations = [int(workout["total_elapsed_time_s"]) for workout in workouts]
    rows = [
        row
        for w, n in zip(workouts, durations)
        for row in samples(w, heart_rate=[120] * n)
    ]
    input_dfs = make_df(spark, ACTIVITIES, list(workouts)), make_df(
        spark, RECORDS, rows
    )
    return [
        row[2:] for row in collect_sorted_tuples(corrected_daily_stress(*input_dfs))
    ]


def test_rpe_of_ten_uses_per_athlete_scale(spark):
    ratings = [(1, 10), (1, 20), (1, 100), (2, 10), (2, 2), (2, 5)]
    workouts = [
        activity(
            START + timedelta(days=day),
            athlete_id,
            workout_rpe=rpe,
            total_elapsed_time_s=60,
        )
        for day, (athlete_id, rpe) in enumerate(ratings)
    ]
    assert [score for *_, score in collect_corrected_estimates(spark, *workouts)] == [
        0.9,
        0.9,
        1.3,
        1.3,
        0.9,
        1.0,
    ]


@pytest.mark.parametrize(
    ("after_seconds", "lasting", "expected"),
    [
        (3599, 1800, (2, 0, 90)),
        (5, 3600, (1, 1, 60)),
        (3000, 1800, (2, 0, 80)),
        (9, 30, (1, 1, 60)),
    ],
    ids=["a run right after", "a second device", "ten shared minutes", "a false start"],
)
def test_overlapping_activities_are_not_double_counted(
    spark, after_seconds, lasting, expected
):
    ride = activity(START, sport="cycling", total_elapsed_time_s=3600)
    run = activity(
        START + timedelta(seconds=after_seconds), total_elapsed_time_s=lasting
    )
    assert collect_corrected_estimates(spark, ride, run) == [pytest.approx(expected)]


def test_critical_speed_ignores_distance_jumps(spark):
    jumps = [(0, 0), (3000, 9000), (1500, 60), (1500, -300)]
    runs = [activity(START.replace(minute=40), n) for n in range(len(jumps))]
    records = []
    for run, (jump_second, metres) in zip(runs, jumps):
        records += samples(
            run, distance=[4 * s + metres * (s >= jump_second) for s in range(3001)]
        )
    result_df = fit_critical_speed(
        make_df(spark, ACTIVITIES, runs), make_df(spark, RECORDS, records)
    )
    assert_same_rows(
        result_df.select("distances", "critical_speed_kmh"), [(4, 14.4)] * len(jumps)
    )


def test_workout_clustering_raises_on_non_convergence(
    spark, awkward_store, monkeypatch
):
    monkeypatch.setattr(workout_types, "_MAX_ITERATIONS", 0)
    with pytest.raises(RuntimeError, match="did not settle"):
        workout_types.query_cluster_workout_types(spark, awkward_store)

"""Tests for analytics on one athlete's four workouts, with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from stridelake.analytics.load.stress import activity_stress, daily_stress
from stridelake.analytics.load.zones import recent_load_report, time_in_hr_zones
from stridelake.analytics.summaries.overview import (
    activity_details,
    period_kpis,
    with_display_names,
)
from stridelake.analytics.volume.totals import daily_running_distance
from stridelake.analytics.volume.weekly import (
    running_samples,
    weekly_totals,
    weekly_volume_by_speed_zone,
)
from stridelake.periods import Period, month_of
from stridelake.schemas import ACTIVITIES, RECORDS
from tests.support.compare import assert_same_rows
from tests.support.tables import activity, make_df, samples

AS_OF = date(2024, 3, 13)
SUNDAY = date(2024, 3, 10)
THIS_WEEK = date(2024, 3, 11)
LAST_WEEK = date(2024, 3, 4)


def workout(start, sport, distance_m, duration_s, rpe, feel):
    totals = {"distance_m": distance_m, "total_timer_time_s": duration_s}
    return activity(start, sport=sport, workout_rpe=rpe, workout_feel=feel, **totals)


WORKOUTS = (
    workout(datetime(2024, 3, 10, 23, 59, 57), "running", 5000, 1500, 7, 25),
    workout(datetime(2024, 3, 10, 8), "cycling", 20_000, 3600, None, None),
    workout(datetime(2024, 3, 12, 7), "running", None, 600, 4, 70),
    workout(datetime(2024, 3, 13, 7), "training", None, 900, 5, 50),
)
RUN, RIDE, UNRECORDED, GYM = (row["activity_id"] for row in WORKOUTS)


@pytest.fixture(scope="module")
def activities(spark):
    return make_df(spark, ACTIVITIES, list(WORKOUTS))


@pytest.fixture(scope="module")
def records(spark):
    run_rows = samples(
        WORKOUTS[0],
        seconds=[0, 1, 2, 3, 4, 5, 6, 12, 13],
        heart_rate=[153, 154, 173, 188, 195, 204, 205, 0, None],
        speed=[3, 4, 5, 5.5, 6, 6, 9, 3, 3],
        distance=[2, 6, 11, 17, None, 29, 38, 56, 55],
    )
    ride_rows = samples(
        WORKOUTS[1], heart_rate=[160] * 3, speed=[8] * 3, distance=[0, 8, 16]
    )
    return make_df(
        spark, RECORDS, run_rows + ride_rows + samples(WORKOUTS[3], heart_rate=[210])
    )


def test_time_in_zones(records):
    zone_seconds = {RUN: (2, 2, 1, 1, 1), RIDE: (0, 3, 0, 0, 0), GYM: (0, 0, 0, 0, 0)}
    expected = [
        (1, key, *(s / 60 for s in zones)) for key, zones in zone_seconds.items()
    ]
    assert_same_rows(time_in_hr_zones(records), expected)


def test_load_is_null_without_heart_rate_and_zero_outside_the_zones(
    activities, records
):
    report_df = recent_load_report(activities, records).select(
        "recency_rank", "activity_id", "ztrimp"
    )
    assert_same_rows(
        report_df, [(1, GYM, 0.0), (2, UNRECORDED, None), (3, RUN, 0.3), (4, RIDE, 0.1)]
    )


def test_stress_ignores_zero_heart_rate(activities, records):
    expected = [
        (1, RUN, 17 / 60, 1.15, 0.1, 17 / 60 * 1.25),
        (1, RIDE, 6 / 60, 1.3, 0.0, 6 / 60 * 1.3),
        (1, GYM, 0.0, 1.0, 0.0, 0.0),
    ]
    assert_same_rows(activity_stress(activities, records), expected)


def test_daily_stress_groups_by_start_date_and_filters_by_period(activities, records):
    sunday = (1, SUNDAY, 2905 / 6000)
    wednesday = (1, AS_OF, 0.0)
    assert_same_rows(
        daily_stress(activities, records, month_of(AS_OF)), [sunday, wednesday]
    )
    assert_same_rows(
        daily_stress(activities, records, Period(SUNDAY, SUNDAY)), [sunday]
    )
    assert_same_rows(
        daily_stress(activities, records, Period(THIS_WEEK, AS_OF)), [wednesday]
    )


def test_null_distance_zeroes_adjacent_deltas_and_negative_delta_is_kept(
    activities, records
):
    deltas_df = running_samples(activities, records, AS_OF).select(
        "record_number", "delta_m"
    )
    assert_same_rows(
        deltas_df, list(enumerate(map(float, [0, 4, 5, 6, 0, 0, 9, 18, -1]), 1))
    )


def test_run_spanning_sunday_midnight_is_split_between_weeks(activities, records):
    volume_df = weekly_volume_by_speed_zone(activities, records, AS_OF)
    metres = {LAST_WEEK: (0, 4, 5, 0, 0), THIS_WEEK: (17, 0, 0, 6, 0)}
    assert_same_rows(
        volume_df.select("week_start", "zone", "distance_m"),
        [
            (week, zone, float(m))
            for week in metres
            for zone, m in enumerate(metres[week], 1)
        ],
    )
    expected_totals = [(1, LAST_WEEK, 0.009, "0.0 km"), (1, THIS_WEEK, 0.023, "0.0 km")]
    assert_same_rows(weekly_totals(volume_df), expected_totals)


def test_volume_uses_70_day_lookback(activities, records):
    assert (
        weekly_volume_by_speed_zone(activities, records, date(2024, 5, 19)).count()
        == 10
    )
    assert (
        weekly_volume_by_speed_zone(activities, records, date(2024, 5, 20)).count() == 0
    )


def test_daily_distance_is_null_when_all_distances_are_null(activities):
    expected = [(1, SUNDAY, 5.0), (1, date(2024, 3, 12), None)]
    assert_same_rows(daily_running_distance(activities), expected)


def test_period_kpis_and_labels(activities):
    weekly_df = period_kpis(activities, AS_OF).filter("period LIKE '%week'")
    assert_same_rows(
        weekly_df.select(
            "period", "sessions", "period_label", "km_label", "minutes_label"
        ),
        [
            ("this_week", 2, "11/03/2024 au 17/03/2024", "0.00 km", "25 min"),
            ("last_week", 2, "04/03/2024 au 10/03/2024", "25.00 km", "85 min"),
        ],
    )


def test_activity_details_with_display_names(activities):
    details_df = with_display_names(activity_details(activities, month_of(AS_OF)))
    latest = details_df.filter("list_position = 1").first()
    assert (latest["Sport"], latest["Durée (s)"], latest["FC Moy."]) == (
        "training",
        900,
        None,
    )

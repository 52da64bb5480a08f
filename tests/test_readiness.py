from datetime import date, datetime, timedelta

import pytest

from stridelake.analytics.recovery.readiness import (
    daily_readiness_score,
    query_daily_readiness_score,
)
from stridelake.schemas import ACTIVITIES, RECORDS, SLEEP
from tests.support.compare import assert_same_rows, rows_of
from tests.support.tables import activity, make_df, samples

MORNING = date(2024, 3, 13)

# Synthetic athletes whose histories differ only in the latest sleep record or workout.
USUAL, LOW_HRV, HIGH_RESTING_RATE, SHORT_NIGHT, NO_WATCH, HARD_DAY = range(6)
LAST_NIGHT = {
    LOW_HRV: {"avg_overnight_hrv": 45},
    HIGH_RESTING_RATE: {"resting_heart_rate": 58},
    SHORT_NIGHT: {"total_sleep_seconds": 4 * 3600},
}


@pytest.fixture(scope="module")
def mornings(spark) -> dict[int, dict]:
    workouts, records, nights = [], [], []
    for athlete in range(6):
        for days_ago in range(120):
            day = MORNING - timedelta(days=days_ago)
            offset = (0, 1, 0, -1)[days_ago % 4]
            night = {"total_sleep_seconds": 8 * 3600, "overall_score": 80}
            night |= {
                "avg_overnight_hrv": 60 + 4 * offset,
                "resting_heart_rate": 50 + 2 * offset,
            }
            if days_ago == 0:
                night = (
                    {} if athlete == NO_WATCH else night | LAST_NIGHT.get(athlete, {})
                )
            nights.append({"athlete_id": athlete, "sleep_id": day} | night)
            workouts.append(
                activity(datetime(day.year, day.month, day.day, 9), athlete)
            )
            heart_rates = (
                [200] * 50 if (athlete, days_ago) == (HARD_DAY, 1) else [140] * 10
            )
            records += samples(workouts[-1], heart_rate=heart_rates)
    tables = make_df(spark, ACTIVITIES, workouts), make_df(spark, RECORDS, records)
    scores_df = daily_readiness_score(*tables, make_df(spark, SLEEP, nights), MORNING)
    return {
        row["athlete_id"]: row
        for row in rows_of(scores_df)
        if row["readiness_date"] == MORNING
    }


def test_baseline_athlete_is_ready(mornings):
    baseline = mornings[USUAL]
    assert (baseline["readiness"], baseline["coverage"]) == ("ready", 1)
    assert (baseline["hrv_score"], baseline["sleep_score"]) == pytest.approx((70, 90))


@pytest.mark.parametrize("athlete", [LOW_HRV, HIGH_RESTING_RATE, SHORT_NIGHT, HARD_DAY])
def test_each_warning_sign_lowers_the_score(mornings, athlete):
    assert (
        mornings[athlete]["readiness_score"] < mornings[USUAL]["readiness_score"] - 10
    )


def test_missing_metrics_lower_coverage_instead_of_score(mornings):
    no_watch_row = mornings[NO_WATCH]
    assert (no_watch_row["coverage"], no_watch_row["readiness_score"]) == pytest.approx(
        (0.25, mornings[USUAL]["load_score"])
    )


def test_scores_are_in_range_and_unaffected_by_later_data(spark, store_dir):
    scores_df = query_daily_readiness_score(spark, store_dir)
    assert scores_df.filter("(readiness_score BETWEEN 0 AND 100) IS NOT TRUE").isEmpty()
    assert (
        scores_df.groupBy("athlete_id", "readiness_date")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    historical_df = query_daily_readiness_score(
        spark, store_dir, as_of=date(2024, 2, 1)
    )
    assert_same_rows(scores_df.filter("readiness_date <= '2024-02-01'"), historical_df)

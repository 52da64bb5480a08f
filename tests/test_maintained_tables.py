"""Tests for upserts and refreshes of keyed, dashboard, stress and profile tables."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from stridelake.analytics.load.stress import activity_stress, query_daily_stress
from stridelake.analytics.load.zones import recent_load_report, time_in_hr_zones
from stridelake.analytics.summaries.overview import (
    query_activity_details,
    query_period_kpis,
)
from stridelake.analytics.volume.weekly import query_weekly_volume_by_speed_zone
from stridelake.periods import DEFAULT_AS_OF
from stridelake.plans.dashboard import TABLES, read_dashboard, refresh_dashboard
from stridelake.plans.profile_table import upsert_profiles
from stridelake.plans.stress_table import DailyStressTable
from stridelake.plans.zone_reports import ZoneReports
from stridelake.schemas import ACTIVITIES, PROFILE_EDITS, RECORDS, REFUSED_EDITS
from stridelake.sources import versions
from stridelake.sources.folders import new_scratch_path
from stridelake.sources.store import Store
from stridelake.sources.versions import KeyedTable
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.tables import activity, make_df, samples, write_table


def pairs(spark, *rows):
    return spark.sql(f"VALUES {', '.join(map(str, rows))} AS pairs(activity_id, value)")


def test_upsert_replaces_all_rows_for_matching_keys_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["activity_id"], compact_after=2)
    table.upsert(pairs(spark, (1, "a"), (1, "b"), (2, "c")))
    table.upsert(pairs(spark, (1, "d"), (3, "e")))
    table.upsert(pairs(spark, (3, "f"), (3, "g")))
    assert collect_sorted_tuples(table.read()) == [
        (1, "d"),
        (2, "c"),
        (3, "f"),
        (3, "g"),
    ]
    table.upsert(pairs(spark, (2, "h")))
    assert len(table.read().inputFiles()) == 1
    assert collect_sorted_tuples(table.read()) == [
        (1, "d"),
        (2, "h"),
        (3, "f"),
        (3, "g"),
    ]


def test_uncommitted_and_replayed_writes_are_ignored(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["activity_id"])
    table.upsert(pairs(spark, (1, "first")), number=0)
    table.upsert(pairs(spark, (1, "replayed")), number=0)
    uncommitted_path = f"{tmp_path}/{table.pointer.new_folder()}/month=0"
    pairs(spark, (1, "unfinished")).write.parquet(uncommitted_path)
    assert collect_sorted_tuples(table.read()) == [(1, "first")]


def test_upsert_cost_does_not_grow_with_batch_count(spark, tmp_path, monkeypatch):
    listing_sizes = []
    original_child_names = versions.child_names

    def spy_child_names(*args):
        listing_sizes.append(len(names := original_child_names(*args)))
        return names

    monkeypatch.setattr(versions, "child_names", spy_child_names)
    table = KeyedTable(spark, tmp_path, ["activity_id"], compact_after=8)
    for batch_id in range(100):
        table.upsert(
            pairs(spark, (batch_id // 10 * 10**8 + batch_id, "ten to a month")),
            batch_id,
        )
    row_counts = [
        pq.read_table(folder).num_rows for folder in sorted(tmp_path.glob("version=*"))
    ]
    assert row_counts == ([1] * 10 + [10]) * 10
    assert max(listing_sizes) == max(listing_sizes[:11])
    assert len(table.rows_of(pairs(spark, (3, "any"))).inputFiles()) == 1
    assert KeyedTable(spark, tmp_path, ["activity_id"]).read().count() == 100


def test_scratch_path_uses_session_checkpoint_dir(spark):
    assert new_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_dashboard_tables_match_reports_and_are_overwritten_on_rerun(
    spark, awkward_store, empty_store, tmp_path
):
    def read_table(name):
        return read_dashboard(spark, tmp_path, DEFAULT_AS_OF, name)

    refresh_dashboard(
        Store(spark, awkward_store), DEFAULT_AS_OF, tmp_path, personal_zones=False
    )
    for table_df, query in (
        (read_table("key_figures"), query_period_kpis),
        (read_table("weekly_volume"), query_weekly_volume_by_speed_zone),
        (
            read_table("daily_stress").filter("period = 'year_to_date'"),
            query_daily_stress,
        ),
        (
            read_table("activity_list").filter("period = 'year_to_date'"),
            query_activity_details,
        ),
    ):
        report_df = query(spark, awkward_store)
        assert_same_rows(table_df.select(*report_df.columns), report_df)

    refresh_dashboard(Store(spark, empty_store), DEFAULT_AS_OF, tmp_path)
    assert all(read_table(name).isEmpty() for name in TABLES)
    with pytest.raises(FileNotFoundError):
        read_dashboard(spark, tmp_path, date(2024, 3, 14), "headlines")


def make_unit_stress_workouts(spark, *start_times):
    """Build activities and records DataFrames for workouts with a stress score of exactly 1 each."""
    workouts = [activity(start_time, workout_rpe=5) for start_time in start_times]
    records = [
        row for workout in workouts for row in samples(workout, heart_rate=[120] * 60)
    ]
    return make_df(spark, ACTIVITIES, workouts), make_df(spark, RECORDS, records)


def test_merge_writes_only_affected_days_and_is_idempotent(spark, tmp_path):
    table = DailyStressTable(spark, tmp_path)
    table.merge(
        *make_unit_stress_workouts(
            spark, datetime(2024, 3, 1, 7), datetime(2024, 3, 2, 7)
        )
    )
    late_batch = make_unit_stress_workouts(
        spark, datetime(2024, 3, 1, 18), datetime(2022, 5, 5, 7)
    )

    assert collect_sorted_tuples(table.merge(*late_batch)) == [
        (1, date(2022, 5, 5), 1, 1.0, "inserted"),
        (1, date(2024, 3, 1), 2, 2.0, "updated"),
        (1, date(2024, 3, 2), 1, 1.0, "kept"),
    ]
    assert table.days.last_written().count() == 2
    rerun_rows = collect_sorted_tuples(
        table.merge(*late_batch), "daily_stress_score", "action"
    )
    assert rerun_rows == [(1.0, "kept"), (1.0, "kept"), (2.0, "kept")]


def test_merge_recovers_from_failure_between_writes(spark, tmp_path, monkeypatch):
    def failing_upsert(_):
        raise InterruptedError

    table = DailyStressTable(spark, tmp_path)
    table.merge(*make_unit_stress_workouts(spark, datetime(2024, 3, 1, 7)))
    late_batch = make_unit_stress_workouts(spark, datetime(2024, 3, 1, 18))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table.days, "upsert", failing_upsert)
        table.merge(*late_batch)
    assert collect_sorted_tuples(table.merge(*late_batch)) == [
        (1, date(2024, 3, 1), 2, 2.0, "updated")
    ]


def test_profile_upsert_quarantines_invalid_edits_and_is_idempotent(spark, tmp_path):
    # The athlete names are fictional.
    valid_edit = {
        "edit_id": 1,
        "athlete_id": 1,
        "edited_at": datetime(2024, 1, 1),
        "full_name": " Zoé ",
    }
    invalid_edit = valid_edit | {
        "edit_id": 2,
        "full_name": "Refusée",
        "hr_edges": [1, 2],
        "weights": [None] * 5,
    }
    stale_edit = valid_edit | {
        "edit_id": 3,
        "edited_at": datetime(2023, 1, 1),
        "full_name": "Ancienne",
    }
    store = Store(spark, tmp_path)

    for edits in (
        [valid_edit, invalid_edit, invalid_edit],
        [valid_edit, invalid_edit],
        [stale_edit],
    ):
        upsert_profiles(store, make_df(spark, PROFILE_EDITS, edits))
        assert collect_sorted_tuples(store.profiles) == [
            (1, " Zoé ", None, None, None, 1, "inserted")
        ]
    assert collect_sorted_tuples(store.read(REFUSED_EDITS), "edit_id", "reason") == [
        (
            2,
            "hr_edges must be six strictly ascending values; weights must be five values",
        )
    ]


@pytest.fixture
def two_runners(spark, tmp_path) -> Store:
    """Store a one-minute run at 120 bpm and 10.8 km/h (stress 1, 177 m) for each of two athletes."""
    runs = [
        activity(datetime(2024, 3, 12, 7), athlete_id, workout_rpe=5)
        for athlete_id in (1, 2)
    ]
    readings = {
        "heart_rate": [120] * 60,
        "speed": [3] * 60,
        "distance": range(0, 180, 3),
    }
    write_table(tmp_path, ACTIVITIES, runs)
    write_table(
        tmp_path, RECORDS, [row for run in runs for row in samples(run, **readings)]
    )
    return Store(spark, tmp_path)


def edit_zones(store: Store, edit_id: int, **zones) -> None:
    edit = {
        "edit_id": edit_id,
        "athlete_id": 1,
        "edited_at": datetime(2024, 3, edit_id),
    }
    upsert_profiles(store, make_df(store.spark, PROFILE_EDITS, [edit | zones]))


LOWER_ZONES = {
    "hr_edges": [0, 90, 110, 130, 150, 170],
    "speed_edges_kmh": [0, 8, 11, 13, 15, 20],
}


def test_zone_edit_changes_only_edited_athletes_dashboard(spark, two_runners, tmp_path):
    edit_zones(two_runners, 1, **LOWER_ZONES)
    headlines_df = refresh_dashboard(two_runners, DEFAULT_AS_OF, tmp_path / "pages")
    assert set(collect_sorted_tuples(headlines_df, "athlete_id", "total_stress")) == {
        (1, 3.0),
        (2, 1.0),
    }
    volume_df = read_dashboard(
        spark, tmp_path / "pages", DEFAULT_AS_OF, "weekly_volume"
    )
    assert collect_sorted_tuples(
        volume_df.filter("distance_m = 177"), "athlete_id", "zone"
    ) == [(1, 2), (2, 1)]


def test_zone_edit_propagates_to_activity_stress_and_load_reports(two_runners):
    edit_zones(two_runners, 1, weights=[1, 1, 7, 1, 1], **LOWER_ZONES)
    activities_df = two_runners.activities
    records_df = two_runners.records
    profiles_df = two_runners.profiles
    for report_df, column, expected in (
        (
            activity_stress(activities_df, records_df, profiles=profiles_df),
            "activity_stress_score",
            (7, 1),
        ),
        (
            recent_load_report(activities_df, records_df, profiles=profiles_df),
            "ztrimp",
            (7, 1),
        ),
        (time_in_hr_zones(records_df, profiles_df), "z3_min", (1, 0)),
    ):
        assert collect_sorted_tuples(report_df, "athlete_id", column) == list(
            enumerate(expected, 1)
        )


def test_rescore_writes_only_edited_athlete_and_is_idempotent(two_runners, tmp_path):
    reports = ZoneReports(two_runners, tmp_path / "reports", DEFAULT_AS_OF)
    reports.rescore()
    for _ in range(2):
        edit_zones(two_runners, 1, **LOWER_ZONES)
        reports.rescore()
    for table in reports.tables.values():
        assert set(collect_sorted_tuples(table.last_written(), "athlete_id")) == {(1,)}
        assert table.pointer.edition() == 2
    assert collect_sorted_tuples(
        reports.read().filter("value > 0").drop("report_date")
    ) == [
        (1, "daily_stress", 0, 3.0),
        (1, "weekly_km", 2, 0.177),
        (1, "zone_minutes", 3, 1.0),
        (2, "daily_stress", 0, 1.0),
        (2, "weekly_km", 1, 0.177),
        (2, "zone_minutes", 1, 1.0),
    ]


def test_reverting_edit_restores_reports_after_failed_rescore(
    two_runners, tmp_path, monkeypatch
):
    reports = ZoneReports(two_runners, tmp_path / "reports", DEFAULT_AS_OF)
    reports.rescore()
    original_rows = collect_sorted_tuples(reports.read())
    edit_zones(two_runners, 1, **LOWER_ZONES)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(reports.tables["weekly_km"], "_write", None)
        reports.rescore()
    edit_zones(two_runners, 2)
    reports.rescore()
    assert collect_sorted_tuples(reports.read()) == original_rows

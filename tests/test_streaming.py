"""Tests that streams match batch results for any arrival order, across restarts and replays."""

import os
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from stridelake.plans.imports import import_folders
from stridelake.schemas import ACTIVITIES, IMPORT_LOG, RECORDS, REJECTED_FILES, SLEEP
from stridelake.sources.landing import ACTIVITY_KIND, SLEEP_KIND, LandingFolder
from stridelake.sources.store import Store
from stridelake.streaming.imports import (
    query_stream_import_activities,
    stream_import_activities,
    stream_import_sleep,
)
from stridelake.streaming.runner import Trigger
from stridelake.streaming.totals import stream_daily_stress, stream_weekly_kpis
from stridelake.streaming.volume import stream_weekly_volume
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.fit import make_workout_file
from tests.support.landing import make_sleep_document
from tests.support.plain_import import read_landed_files, run_import, read_stored_keys
from tests.support.stores import drop_last_checkpoint_commit
from tests.support.tables import activity, make_df, samples

START = datetime(2024, 3, 20, 7)
A_YEAR_BEFORE = datetime(2023, 3, 20, 7)


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (stream_daily_stress, "daily_stress_score", 1.0),
        (stream_weekly_volume, "distance_m", 177.0),
    ],
)
def test_samples_are_joined_to_late_arriving_activity(
    spark, tmp_path, job, column, expected
):
    store = Store(spark, tmp_path / "store")
    workout = activity(START, workout_rpe=5)
    store.create()

    def run_stream():
        return job(store.stream(RECORDS), store, str(tmp_path / "output")).caught_up()

    readings = {
        "heart_rate": [120] * 60,
        "speed": [3] * 60,
        "distance": range(0, 180, 3),
    }
    store.append(RECORDS, make_df(spark, RECORDS, samples(workout, **readings)))
    assert run_stream().isEmpty()
    store.append(ACTIVITIES, make_df(spark, ACTIVITIES, [workout]))
    assert collect_sorted_tuples(run_stream(), column) == [(expected,)]


def test_stream_uses_configured_state_partition_count(spark, awkward_store, tmp_path):
    activities = Store(spark, awkward_store).stream(ACTIVITIES)
    stream = stream_weekly_kpis(activities, str(tmp_path), Trigger(partitions=3))
    stream.caught_up()
    assert stream.query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_streaming_and_batch_imports_match_on_files_spark_ignores(
    spark, landing, tmp_path
):
    stream_store = Store(spark, tmp_path / "watched")
    batch_store = Store(spark, landing.store)

    def run_streams():
        for start_stream, root, kind in (
            (stream_import_activities, landing.activities, ACTIVITY_KIND),
            (stream_import_sleep, landing.sleep, SLEEP_KIND),
        ):
            start_stream(
                LandingFolder(spark, root, kind).stream(), stream_store
            ).query.awaitTermination()

    names = ["_a.fit", ".b.fit", "_x=1.fit", "_metadata.fit", "c+d 07:00 [1].fit"]
    for hour, name in enumerate(names):
        landing.add(
            landing.activities, name, make_workout_file(START.replace(hour=hour), [150])
        )
    landing.add(landing.activities, "empty.fit", b"")
    landing.add(landing.sleep, "sleep_empty.json", b"")
    run_streams()
    landing.add(
        landing.activities, "_alone.fit", make_workout_file(A_YEAR_BEFORE, [140])
    )
    run_streams()

    import_folders(spark, landing.activities, landing.sleep, batch_store)
    assert (stream_store.activities.count(), stream_store.read(IMPORT_LOG).count()) == (
        6,
        8,
    )
    for table in (ACTIVITIES, RECORDS, IMPORT_LOG, REJECTED_FILES):
        assert_same_rows(stream_store.read(table), batch_store.read(table))


def test_streaming_import_matches_reference_import_in_arrival_order(spark, store_dir):
    expected = [
        (file.athlete_id, file.item, file.file_name)
        + tuple(map(file.session.get, ("sport", "start_time", "total_distance")))
        + (len(file.laps), len(file.records))
        for file, status in run_import(
            read_landed_files(store_dir), read_stored_keys(store_dir), True
        )
        if (file.kind, status) == ("activity", "imported")
    ]
    assert_same_rows(query_stream_import_activities(spark, store_dir), expected)


def test_activity_stream_handles_duplicate_truncated_and_backfilled_files(
    spark, landing
):
    store = Store(spark, landing.store)

    def run_stream():
        files = LandingFolder(spark, landing.activities, ACTIVITY_KIND).stream()
        return stream_import_activities(files, store).caught_up()

    landing.add(landing.activities, "z 100%.fit", make_workout_file(START, [150] * 3))
    landing.add(landing.activities, "b.fit", make_workout_file(START, [170] * 5))
    landing.add(landing.activities, "cut.fit", make_workout_file(START, [170])[:-1])
    run_stream()
    drop_last_checkpoint_commit(f"{landing.store}/streams/activity_folders")
    landing.add(landing.activities, "a.fit", make_workout_file(START, [180] * 7))
    backfill_path = landing.add(
        landing.activities, "old.fit", make_workout_file(A_YEAR_BEFORE, [140] * 2)
    )
    os.utime(backfill_path, (1_600_000_000, 1_600_000_000))

    imported_rows = collect_sorted_tuples(
        run_stream(), "file_name", "lap_rows", "record_rows"
    )
    assert imported_rows == [("old.fit", 1, 2), ("z 100%.fit", 1, 3)]
    skipped_df = store.read(IMPORT_LOG).filter("status != 'imported'")
    assert collect_sorted_tuples(skipped_df, "file_name", "status") == [
        ("a.fit", "duplicate"),
        ("b.fit", "duplicate"),
        ("cut.fit", "rejected"),
    ]


def test_sleep_stream_deduplicates_across_restart_and_replay(spark, landing):
    store = Store(spark, landing.store)

    def run_stream():
        files = LandingFolder(spark, landing.sleep, SLEEP_KIND).stream(batch_bytes=1)
        return stream_import_sleep(files, store).caught_up()

    landing.add(landing.sleep, "sleep_z.json", make_sleep_document("2024-03-21", 46))
    run_stream()
    drop_last_checkpoint_commit(f"{landing.store}/streams/sleep_folders")
    landing.add(landing.sleep, "sleep_a.json", make_sleep_document("2024-03-21", 60))

    sleep_rows = collect_sorted_tuples(
        run_stream(), "sleep_id", "resting_heart_rate", "file_name"
    )
    assert sleep_rows == [(date(2024, 3, 21), 46, "sleep_z.json")]
    assert collect_sorted_tuples(store.read(IMPORT_LOG), "status") == [
        ("duplicate",),
        ("imported",),
    ]

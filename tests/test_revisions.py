"""Tests for replacing stored data from corrected files. Workout and sleep data are synthetic."""

from collections import Counter
from datetime import datetime

import pytest

from stridelake.plans.imports import import_folders
from stridelake.plans.revisions import query_apply_revisions, revise_from_folders
from stridelake.schemas import RECORDS, REPLACED_TABLES, SLEEP_FILES
from stridelake.sources.sleep_documents import parse_sleep_files
from stridelake.sources.store import Store
from stridelake.streaming.replica import replicate
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.fit import make_workout_file
from tests.support.landing import make_sleep_document
from tests.support.plain_import import read_landed_files, read_table_rows
from tests.support.stores import CrashingStore, SimulatedCrash, collect_training_tables
from tests.support.tables import to_activity_id

MARCH = datetime(2024, 3, 20, 7)
APRIL = datetime(2024, 4, 20, 7)


def test_revision_report_matches_python_reference(spark, store_dir):
    stored_rows = read_table_rows(
        store_dir, "activities", "athlete_id", "activity_id", "distance_m"
    )
    stored_rows += read_table_rows(
        store_dir, "sleep", "athlete_id", "sleep_id", "total_sleep_seconds"
    )
    old_values = {
        (athlete_id, item_id): value for athlete_id, item_id, value in stored_rows
    }
    lap_counts, record_counts = (
        Counter(read_table_rows(store_dir, name, "athlete_id", "activity_id"))
        for name in ("laps", "records")
    )
    nights = parse_sleep_files(Store(spark, store_dir).read(SLEEP_FILES)).collect()
    sleep_seconds = {
        (night.athlete_id, night.file_name): night.total_sleep_seconds
        for night in nights
    }
    sorted_files = sorted(
        read_landed_files(store_dir), key=lambda f: (f.landed_at, f.file_name.encode())
    )
    expected = []
    for key, file in {
        (file.athlete_id, file.item): file for file in sorted_files
    }.items():
        if key in old_values:
            new_value = sleep_seconds.get(
                (file.athlete_id, file.file_name), file.session.get("total_distance")
            )
            identifiers = file.athlete_id, file.kind, str(file.item), file.file_name
            counts = (
                lap_counts[key],
                len(file.laps),
                record_counts[key],
                len(file.records),
            )
            expected.append((*identifiers, old_values[key], new_value, *counts))
    assert expected
    assert_same_rows(query_apply_revisions(spark, store_dir), expected)


def test_revision_is_atomic_idempotent_and_replicated(spark, landing, tmp_path):
    store = Store(spark, landing.store)
    replica = Store(spark, tmp_path / "replica")
    landing_dirs = landing.activities, landing.sleep
    landing.add(landing.activities, "z early.fit", make_workout_file(APRIL, [90]))
    landing.add(landing.activities, "april.fit", make_workout_file(APRIL, [140]))
    landing.add(
        landing.activities, "march.fit", make_workout_file(MARCH, [150] * 3, 1000)
    )
    landing.add(
        landing.activities, "march.fit", make_workout_file(MARCH, [130]), athlete_id=2
    )
    import_folders(spark, *landing_dirs, store)
    replicate(store, replica)
    original_tables = collect_training_tables(store)
    april_parts = store.parts(RECORDS, [202404])

    landing.add(
        landing.activities, "z first try.fit", make_workout_file(MARCH, [160] * 5, 1500)
    )
    landing.add(
        landing.activities, "trimmed.fit", make_workout_file(MARCH, [170] * 2, 2000)
    )
    landing.add(landing.activities, "cut.fit", make_workout_file(MARCH, [180])[:-1])
    landing.add(landing.sleep, "sleep_unseen.json", make_sleep_document("2024-03-21"))
    with pytest.raises(SimulatedCrash):
        revise_from_folders(spark, *landing_dirs, CrashingStore(spark, store.path))
    assert collect_training_tables(store) == original_tables

    report = collect_sorted_tuples(revise_from_folders(spark, *landing_dirs, store))
    assert report == [
        (
            1,
            "activity",
            str(to_activity_id(MARCH)),
            "trimmed.fit",
            1000,
            2000,
            1,
            1,
            3,
            2,
        )
    ]
    assert collect_sorted_tuples(store.records, "heart_rate") == [
        (130,),
        (140,),
        (170,),
        (170,),
    ]
    assert store.parts(RECORDS, [202404]) == april_parts and store.sleep.isEmpty()
    assert store.laps.select("id").distinct().count() == 3
    replaced_df = store.read(REPLACED_TABLES[RECORDS.name])
    assert (
        collect_sorted_tuples(replaced_df, "heart_rate", "file_name")
        == [(150, "trimmed.fit")] * 3
    )

    commit = store.commit
    assert (
        revise_from_folders(spark, *landing_dirs, store).isEmpty()
        and store.commit == commit
    )
    replicate(store, replica)
    assert collect_training_tables(replica) == collect_training_tables(store)

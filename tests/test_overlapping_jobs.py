"""Tests for concurrent writes to the same store. All input files are synthetic."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from threading import Barrier

import pytest

from stridelake.plans.compaction import compact_table
from stridelake.plans.imports import import_folder
from stridelake.schemas import IMPORT_LOG, REJECTED_FILES, SLEEP
from stridelake.sources.commits import CommitConflictError
from stridelake.sources.folders import create_file_atomically, read_bytes
from stridelake.sources.landing import ACTIVITY_KIND, SLEEP_KIND, LandingFolder
from stridelake.sources.store import Change, Store
from tests.support.compare import collect_sorted_tuples
from tests.support.fit import make_workout_file
from tests.support.landing import make_sleep_document
from tests.support.stores import ConcurrentWriteStore


@pytest.fixture
def store(spark, landing) -> Store:
    (new_store := Store(spark, landing.store)).create()
    return new_store


def test_conflicting_import_does_not_duplicate_rows_or_log_entries(
    spark, landing, store
):
    for name, day in (("a.fit", 1), ("b.fit", 2)):
        landing.add(
            landing.activities, name, make_workout_file(datetime(2024, 3, day), [day])
        )
    landing.add(landing.activities, "cut.fit", b"")
    folder = LandingFolder(spark, landing.activities, ACTIVITY_KIND)

    def run_concurrent_import() -> None:
        import_folder(store, folder, folder.listing().filter("file_name != 'b.fit'"))

    outcomes_df = import_folder(
        ConcurrentWriteStore(store, run_concurrent_import), folder
    )
    expected_statuses = {
        "a.fit": "duplicate",
        "b.fit": "imported",
        "cut.fit": "rejected",
    }
    assert collect_sorted_tuples(outcomes_df, "file_name", "status") == [
        *expected_statuses.items()
    ]
    expected_log = expected_statuses | {"a.fit": "imported"}
    assert collect_sorted_tuples(store.read(IMPORT_LOG), "file_name", "status") == [
        *expected_log.items()
    ]
    assert collect_sorted_tuples(store.records, "heart_rate") == [(1,), (2,)]
    assert (store.activities.count(), store.read(REJECTED_FILES).count()) == (2, 1)
    lap_ids = collect_sorted_tuples(store.laps, "id")
    assert len(lap_ids) == len(set(lap_ids))


def test_concurrent_compaction_does_not_trigger_import_retry(
    spark, landing, store, tmp_path
):
    folder = LandingFolder(spark, landing.sleep, SLEEP_KIND)
    compacting_store = ConcurrentWriteStore(store, lambda: compact_table(store, SLEEP))
    for day, target in enumerate([store, store, compacting_store], 21):
        landing.add(
            landing.sleep, f"sleep_{day}.json", make_sleep_document(f"2024-03-{day}")
        )
        import_folder(target, folder)
    assert [
        night.day for (night,) in collect_sorted_tuples(store.sleep, "sleep_id")
    ] == [21, 22, 23]
    assert len(list(tmp_path.glob("store/sleep.parts/batch=*"))) == 4


def test_transaction_fails_without_committing_after_repeated_conflicts(store):
    def stage_changes(change: Change) -> None:
        change.claim_keys(SLEEP)
        change.add(SLEEP, ["never committed"])

    contended_store = ConcurrentWriteStore(
        store, lambda: store.transact(Change.claim_keys, SLEEP), times=100
    )
    with pytest.raises(CommitConflictError):
        contended_store.transact(stage_changes)
    assert store.parts(SLEEP) == {}


def test_concurrent_file_creation_succeeds_for_exactly_one_writer(spark, tmp_path):
    writers, barrier = range(8), Barrier(8)

    def try_create_file(path: str, writer: int) -> bool:
        barrier.wait(60)
        try:
            create_file_atomically(spark, path, bytes([writer]))
        except FileExistsError:
            return False
        return True

    with ThreadPoolExecutor(len(writers)) as pool:
        for path in (f"{tmp_path}/{number}.json" for number in range(40)):
            succeeded = list(pool.map(try_create_file, [path] * len(writers), writers))
            assert bytes(w for w in writers if succeeded[w]) == read_bytes(spark, path)
    assert len(os.listdir(tmp_path)) == 40


def test_file_creation_works_without_hard_link_support(spark, tmp_path, monkeypatch):
    def raise_permission_error(*_) -> None:
        raise PermissionError

    monkeypatch.setattr(os, "link", raise_permission_error)
    create_file_atomically(spark, path := f"{tmp_path}/1.json", b"first")
    with pytest.raises(FileExistsError):
        create_file_atomically(spark, path, b"second")
    assert read_bytes(spark, path) == b"first"

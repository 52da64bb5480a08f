"""Tests for incremental file discovery as landing folders change. All files are synthetic."""

import os
import time
from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.sources.landing import SLEEP_KIND, LandingFolder
from stridelake.sources.store import Store
from stridelake.streaming.discovery import FileDiscoveryTracker
from stridelake.streaming.imports import stream_import_sleep
from tests.support.compare import collect_sorted_tuples
from tests.support.landing import (
    Landing,
    inject_listing_failure,
    write_landed_file,
    make_sleep_document,
)
from tests.support.stores import SimulatedCrash


def land_sleep_file(
    landing: Landing, athlete_id: int, month: int, size: int | None = None
) -> None:
    content = make_sleep_document(f"2024-0{month}-10")
    path = f"athlete_id={athlete_id}/sleep_{month}.json"
    write_landed_file(
        landing.sleep,
        path,
        content[:size],
        datetime(2024, month, 10, 12, 0 if size else 1),
    )


def discover_files(tracker: FileDiscoveryTracker, again: str = "false") -> list[tuple]:
    """Return (athlete_id, month) per discovered file, requeuing files that match ``again``."""
    discovered = []

    def process_batch(new_files_df: DataFrame) -> DataFrame:
        discovered.extend(
            collect_sorted_tuples(
                new_files_df.select("athlete_id", F.month("landed_at"))
            )
        )
        return new_files_df.filter(again)

    tracker.offer_news(process_batch)
    return discovered


@pytest.fixture
def memory(spark, landing, tmp_path) -> FileDiscoveryTracker:
    for athlete_id, month in ((1, 2), (1, 3), (2, 2)):
        land_sleep_file(landing, athlete_id, month)
    return FileDiscoveryTracker(
        LandingFolder(spark, landing.sleep, SLEEP_KIND), f"{tmp_path}/memory"
    )


@pytest.mark.parametrize("broadcasts", ["10m", "-1"])
def test_only_changed_folders_are_listed(
    memory, landing, monkeypatch, configure, broadcasts
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcasts})
    assert discover_files(memory) == [(1, 2), (1, 3), (2, 2)]
    inject_listing_failure(monkeypatch, "athlete_id=2", AssertionError)
    land_sleep_file(landing, 1, 4)
    write_landed_file(landing.sleep, "athlete_id=1/notes.txt", b"")
    assert discover_files(memory) == [(1, 4)]


def test_discovers_files_and_folders_with_backdated_mtimes(memory, landing):
    discover_files(memory)
    for athlete_id in (2, 3):
        land_sleep_file(landing, athlete_id, 1)
        os.utime(f"{landing.sleep}/athlete_id={athlete_id}", (1_000, 1_000))
    assert discover_files(memory) == [(2, 1), (2, 2), (3, 1)]


def test_relists_folder_that_may_change_within_same_mtime_second(memory, landing):
    folder = f"{landing.sleep}/athlete_id=2"
    mtime = int(time.time()) + 1
    os.utime(folder, (mtime, mtime))
    discover_files(memory)
    land_sleep_file(landing, 2, 4)
    os.utime(folder, (mtime, mtime))
    assert discover_files(memory) == [(2, 4)]


def test_retries_failed_requeued_and_inaccessible_files(memory, monkeypatch):
    def fail_batch(_: DataFrame) -> DataFrame:
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        memory.offer_news(fail_batch)
    with monkeypatch.context() as patch:
        inject_listing_failure(patch, "athlete_id=2", PermissionError)
        assert discover_files(memory, again="month(landed_at) = 2") == [(1, 2), (1, 3)]
    assert discover_files(memory) == [(1, 2), (2, 2)]
    assert discover_files(memory) == []


def test_rescan_detects_file_overwritten_in_place(memory, landing):
    discover_files(memory)
    write_landed_file(
        landing.sleep, "athlete_id=2/sleep_2.json", b"{}", datetime(2024, 5, 10)
    )
    assert discover_files(
        FileDiscoveryTracker(memory.folder, memory.pointer.path, 3_600)
    ) == [(2, 5)]


def test_stream_retries_partial_file_without_scanning_older_months(
    spark, landing, monkeypatch
):
    store = Store(spark, landing.store)
    folder = LandingFolder(spark, landing.sleep, SLEEP_KIND)
    land_sleep_file(landing, 1, 1)
    land_sleep_file(landing, 2, 3, size=20)
    assert stream_import_sleep(folder.stream(), store).caught_up().count() == 1
    settled_days = store.commit.notes["settled_sleep_days"]

    land_sleep_file(landing, 2, 3)
    land_sleep_file(landing, 1, 3)
    scanned, original_scan = set(), Store.scan
    monkeypatch.setattr(
        Store, "scan", lambda *args: scanned.update(args[-1]) or original_scan(*args)
    )
    stream_import_sleep(folder.stream(), store).query.awaitTermination()
    assert {partition[-6:] for partition in scanned} == {"202403"}
    assert collect_sorted_tuples(store.sleep, "athlete_id") == [(1,), (1,), (2,)]
    assert store.commit.notes["settled_sleep_days"] == settled_days

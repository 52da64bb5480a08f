"""Tests for landing folder file discovery and its cost. All files are synthetic."""

import os
import time
from datetime import datetime

import pytest

from stridelake.cli import main
from stridelake.plans import imports
from stridelake.plans.arrivals import find_arrivals
from stridelake.plans.imports import import_folder, import_folders
from stridelake.plans.outcomes import BY_ARRIVAL
from stridelake.plans.reconciliation import reconcile_landing
from stridelake.schemas import IMPORT_LOG, LANDING_AUDIT, SLEEP
from stridelake.sources.file_systems import get_file_system
from stridelake.sources.folders import checkpoint
from stridelake.sources.landing import (
    ACTIVITY_KIND,
    SLEEP_KIND,
    AthleteFolders,
    LandingFolder,
)
from stridelake.sources.store import Store
from stridelake.streaming.imports import stream_import_sleep
from stridelake.streaming.runner import AVAILABLE_NOW, Trigger, for_each_batch
from tests.support.compare import collect_sorted_tuples
from tests.support.fit import make_workout_file
from tests.support.landing import (
    inject_listing_failure,
    write_landed_file,
    make_sleep_document,
)
from tests.support.work import jobs_started

MISPLACED_FOLDERS = [
    "old/athlete_id=1",
    "athlete_id=1/backup/athlete_id=2",
    "athlete_id=1/nested",
    "athlete_id=01",
    "athlete_id=99999999999999999999",
    "",
]


@pytest.fixture
def untidy(landing):
    """Write one correctly placed workout and sleep file, plus misplaced files of the same names."""
    for day, folder in enumerate(["athlete_id=1", *MISPLACED_FOLDERS], 1):
        write_landed_file(
            landing.activities,
            f"{folder}/a.fit",
            make_workout_file(datetime(2024, 3, day), [day] * 3),
        )
        write_landed_file(
            landing.sleep,
            f"{folder}/sleep_a.json",
            make_sleep_document(f"2024-03-0{day}"),
        )
    return landing


@pytest.mark.parametrize("command", ["import", "watch"])
def test_misplaced_files_are_not_imported(spark, untidy, command):
    root_args = ["--activities", untidy.activities, "--sleep", untidy.sleep]
    main([command, *root_args, "--store", untidy.store])
    store = Store(spark, untidy.store)
    assert (
        collect_sorted_tuples(store.records, "athlete_id", "heart_rate") == [(1, 1)] * 3
    )
    assert (store.activities.count(), store.sleep.count()) == (1, 1)
    assert store.read(IMPORT_LOG).count() == 2


def test_audit_lists_every_file_regardless_of_import_run(spark, untidy):
    write_landed_file(
        untidy.activities,
        "athlete_id=1/côte 100%.fit",
        make_workout_file(datetime(2024, 3, 1), [9]),
    )
    write_landed_file(
        untidy.activities,
        "athlete_id=1/b.fit",
        make_workout_file(datetime(2024, 4, 1), []),
    )
    write_landed_file(untidy.activities, "athlete_id=1/.empty.fit", b"")
    write_landed_file(untidy.activities, "athlete_id=1/b.FIT", b"abc")
    expected = {
        f"{folder}/a.fit".lstrip("/"): (None, "misplaced", None)
        for folder in MISPLACED_FOLDERS
    }
    expected |= {
        "athlete_id=1/a.fit": (1, "imported", 3),
        "athlete_id=1/b.fit": (1, "imported", 0),
        "athlete_id=1/côte 100%.fit": (1, "duplicate", None),
        "athlete_id=1/.empty.fit": (1, "rejected", None),
        "athlete_id=1/b.FIT": (1, "other_name", None),
    }
    for _ in range(2):
        reconcile_landing(
            spark, untidy.activities, f"{untidy.sleep}/absent", untidy.store
        )
        rows = Store(spark, untidy.store).read(LANDING_AUDIT).collect()
        assert {
            r.path: (r.athlete_id, r.status, r.stored_rows) for r in rows
        } == expected
        sizes = [os.path.getsize(f"{untidy.activities}/{path}") for path in expected]
        assert sorted(row.size_bytes for row in rows) == sorted(sizes)


def test_listing_tolerates_unreadable_subfolders_and_symlink_cycles(
    spark, landing, monkeypatch
):
    for athlete_id in (1, 2):
        landing.add(
            landing.sleep, "sleep_a.json", make_sleep_document("2024-03-21"), athlete_id
        )
    for name, target in (("up", ".."), ("here", "."), ("itself", "itself")):
        os.symlink(target, f"{landing.sleep}/athlete_id=1/{name}")
    inject_listing_failure(monkeypatch, "athlete_id=2", PermissionError)
    audit_df = reconcile_landing(
        spark, landing.activities, landing.sleep, landing.store
    )
    expected = [
        ("athlete_id=1/sleep_a.json", 1, "imported"),
        ("athlete_id=2/", 2, "unopened"),
    ]
    assert collect_sorted_tuples(audit_df, "path", "athlete_id", "status") == expected
    assert collect_sorted_tuples(
        AthleteFolders(spark, landing.sleep).listing(), "athlete_id"
    ) == [(1,)]

    inject_listing_failure(monkeypatch, "sleep", PermissionError)
    with pytest.raises(Exception, match="PermissionError"):
        AthleteFolders(spark, landing.sleep).listing().count()


def test_file_names_and_contents_are_not_collected_to_driver(spark, landing):
    files = {
        "_a.fit": b"one",
        ".b.fit": b"two",
        "c: [1]*.fit": b"three",
        "empty.fit": b"",
    }
    for name, content in files.items():
        landing.add(landing.activities, name, content)
    jobs_before = jobs_started(spark)
    folder = LandingFolder(spark, landing.activities, ACTIVITY_KIND)
    files_df = folder.read(folder.listing(), files=4, size=11)
    assert jobs_started(spark) == jobs_before
    assert (
        "LocalRelation" not in files_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert dict(collect_sorted_tuples(files_df, "file_name", "content")) == files


def test_file_deleted_after_listing_is_imported_once_restored(spark, landing):
    store = Store(spark, landing.store)
    folder = LandingFolder(spark, landing.sleep, SLEEP_KIND)
    file_args = (
        landing.sleep,
        "athlete_id=1/sleep_a.json",
        make_sleep_document("2024-03-21"),
    )
    store.create()
    write_landed_file(*file_args, landed=datetime(2024, 3, 22))
    listing_df = checkpoint(folder.listing())
    os.remove("/".join(file_args[:2]))
    assert import_folder(store, folder, listing_df).isEmpty()
    write_landed_file(*file_args, landed=datetime(2024, 3, 22))
    assert collect_sorted_tuples(import_folder(store, folder), "status") == [
        ("imported",)
    ]


def test_import_scans_only_month_partitions_of_new_files(spark, landing, monkeypatch):
    def land_files(month: int, day: int) -> None:
        timestamp = datetime(2024, month, day, 12)
        workout = make_workout_file(timestamp, [150])
        sleep_doc = make_sleep_document(str(timestamp.date()))
        write_landed_file(
            landing.activities, f"athlete_id=1/{month}-{day}.fit", workout, timestamp
        )
        write_landed_file(
            landing.sleep,
            f"athlete_id=1/sleep_{month}-{day}.json",
            sleep_doc,
            timestamp,
        )

    def import_and_get_scanned_partitions() -> set[str]:
        scanned, original_scan = set(), Store.scan
        with monkeypatch.context() as patch:
            patch.setattr(
                Store,
                "scan",
                lambda *args: scanned.update(args[-1]) or original_scan(*args),
            )
            # The skipped files' outcomes are looked up only if the caller reads them.
            patch.setattr(
                imports, "_as_skipped", lambda store, *_: store.read(IMPORT_LOG, [])
            )
            import_folders(spark, landing.activities, landing.sleep, landing.store)
        return scanned

    for month in (1, 2, 3):
        land_files(month, 10)
    assert import_and_get_scanned_partitions() == set()
    land_files(3, 20)
    assert {partition[-6:] for partition in import_and_get_scanned_partitions()} == {
        "202403"
    }
    assert import_and_get_scanned_partitions() == set()
    assert Store(spark, landing.store).read(IMPORT_LOG).count() == 8


def test_unreadable_file_leaves_only_its_arrival_day_pending(
    spark, landing, monkeypatch
):
    # The last file name is not valid UTF-8, so the file is listed but cannot be opened.
    for month, name in ((1, "a"), (2, "b"), (3, "c"), (3, os.fsdecode(b"\xe9"))):
        sleep_doc = make_sleep_document(f"2024-0{month}-10")
        landed_at = datetime(2024, month, 10, 12)
        write_landed_file(
            landing.sleep, f"athlete_id=1/sleep_{name}.json", sleep_doc, landed_at
        )
    store = Store(spark, landing.store)
    folder = LandingFolder(spark, landing.sleep, SLEEP_KIND)
    store.create()
    assert import_folder(store, folder).count() == 3

    scanned, original_scan = set(), Store.scan
    monkeypatch.setattr(
        Store, "scan", lambda *args: scanned.update(args[-1]) or original_scan(*args)
    )
    assert find_arrivals(store, SLEEP_KIND, folder.listing()).new.files == 1
    assert {partition[-6:] for partition in scanned} == {"202403"}


def test_backfill_commits_batches_in_arrival_order(spark, landing):
    for name, day, resting_hr in (
        ("z", 21, 40),
        ("y", 22, 41),
        ("a", 21, 42),
        ("b", 23, 43),
    ):
        sleep_doc = make_sleep_document(f"2024-03-{day}", resting_hr)
        file = landing.add(landing.sleep, f"sleep_{name}.json", sleep_doc)
    store = Store(spark, landing.store)
    folder = LandingFolder(spark, landing.sleep, SLEEP_KIND)
    store.create()
    import_folder(
        store, folder, precedence=BY_ARRIVAL, batch_bytes=2 * file.stat().st_size
    )
    assert store.commit.number == 3
    assert collect_sorted_tuples(store.sleep, "resting_heart_rate") == [
        (40,),
        (41,),
        (43,),
    ]


def test_stream_on_missing_root_starts_no_jobs_until_file_arrives(spark, landing):
    root = f"{landing.sleep}/later"
    store = Store(spark, landing.store)
    file_stream = LandingFolder(spark, root, SLEEP_KIND).stream()
    query = stream_import_sleep(file_stream, store, Trigger("100 milliseconds")).query
    try:
        for expected_nights in (0, 1):
            query.processAllAvailable()
            query.processAllAvailable()
            assert store.sleep.count() == expected_nights
            jobs_before = jobs_started(spark)
            time.sleep(1)
            assert jobs_started(spark) == jobs_before
            if not expected_nights:
                write_landed_file(
                    landing.sleep,
                    "draft/athlete_id=1/sleep_a.json",
                    make_sleep_document("2024-03-21"),
                )
                os.rename(f"{landing.sleep}/draft", root)
    finally:
        query.stop()


def test_recheck_imports_partial_file_completed_in_place(spark, landing):
    def stream_and_count_nights(recheck_seconds: float | None) -> int:
        file_stream = LandingFolder(spark, landing.sleep, SLEEP_KIND).stream(
            1 << 20, recheck_seconds
        )
        return (
            stream_import_sleep(file_stream, Store(spark, landing.store))
            .caught_up()
            .count()
        )

    sleep_doc = make_sleep_document("2024-03-21")
    landing.add(landing.sleep, "sleep_a.json", sleep_doc[:20])
    assert stream_and_count_nights(None) == 0
    landing.add(landing.sleep, "sleep_a.json", sleep_doc)
    assert stream_and_count_nights(None) == 0
    assert stream_and_count_nights(60) == 1


def test_import_and_streaming_support_viewfs_mounts(spark, landing, tmp_path):
    spark.conf.set("fs.viewfs.mounttable.club.link./data", tmp_path.as_uri())
    store = Store(spark, "viewfs://club/data/store")
    folder = LandingFolder(spark, "viewfs://club/data/sleep/later", SLEEP_KIND)
    write_landed_file(
        landing.sleep,
        "later/athlete_id=7/sleep_a.json",
        make_sleep_document("2024-03-21"),
    )
    store.create()
    import_folder(store, folder)

    streamed_rows = []

    def collect_batch(batch_df, _) -> None:
        streamed_rows.extend(collect_sorted_tuples(batch_df, "athlete_id"))

    for_each_batch(
        store.stream(SLEEP), collect_batch, f"{tmp_path}/out", AVAILABLE_NOW
    ).awaitTermination()
    assert streamed_rows == collect_sorted_tuples(store.sleep, "athlete_id") == [(7,)]


def test_local_path_preserves_special_characters():
    assert get_file_system("file:/data/100% d'été")[1] == "/data/100% d'été"

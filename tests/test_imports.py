"""Tests for file imports. All workouts, sleep records and corrupt files are synthetic."""

import os
import shutil
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest

from stridelake.plans import activity_rows
from stridelake.plans.imports import (
    import_activity_files,
    import_folders,
    import_messages,
    query_import_file_outcomes,
    query_import_report,
)
from stridelake.plans.outcomes import build_import_report
from stridelake.plans.routine import import_and_publish
from stridelake.schemas import (
    ACTIVITIES,
    ACTIVITY_KEY,
    ACTIVITY_FILES,
    ACTIVITY_MESSAGES,
    IMPORT_LOG,
    LAPS,
    PROFILE_EDITS,
    RECORDS,
    REJECTED_FILES,
    SLEEP,
    TRAINING_TABLES,
)
from stridelake.sources.fields import LAP, RECORD, SESSION
from stridelake.sources.store import Change, Store
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.fit import make_workout_file
from tests.support.landing import make_sleep_document
from tests.support.plain_import import read_landed_files, run_import, read_stored_keys
from tests.support.stores import CrashingStore, SimulatedCrash
from tests.support.tables import activity, make_df, to_activity_id, samples, write_table

START = datetime(2024, 3, 20, 7)
A_YEAR_BEFORE = datetime(2023, 3, 20, 7)


def run(spark, landing, store=None):
    return import_folders(
        spark, landing.activities, landing.sleep, store or landing.store
    )


def status_by_file(outcomes_df) -> dict[str, str]:
    return dict(collect_sorted_tuples(outcomes_df, "file_name", "status"))


def list_parquet_files(folder) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def stored_values(message, values: dict):
    """Yield a message's values in stored field order, with None for integers that overflow."""
    for field in message.stored_fields:
        value = values.get(field.name)
        is_integer = message.table.types[field.column] == "int"
        yield None if is_integer and value and value >= 2**31 else value


def test_outcomes_match_reference_import(spark, store_dir):
    expected = run_import(read_landed_files(store_dir), read_stored_keys(store_dir))
    outcomes_df = query_import_file_outcomes(spark, store_dir)
    assert_same_rows(
        outcomes_df.drop("reason"),
        [
            (f.athlete_id, f.kind, f.file_name, f.item and str(f.item), s)
            for f, s in expected
        ],
    )
    for status, reason in collect_sorted_tuples(outcomes_df, "status", "reason"):
        assert reason is None if status == "imported" else reason

    counts = Counter((file.kind, status) for file, status in expected)
    for row in build_import_report(outcomes_df).collect():
        assert (
            row.imported == counts[row.kind, "imported"] == row.processed - row.skipped
        )
        assert (
            row.rejected == counts[row.kind, "rejected"] == row.skipped - row.duplicate
        )


def test_rows_from_binary_files_match_reference_import(spark, store_dir):
    source = Store(spark, store_dir)
    store = source.branch()
    import_activity_files(store, source.read(ACTIVITY_FILES))
    outcomes = run_import(read_landed_files(store_dir), set())
    imported = [
        f for f, status in outcomes if (f.kind, status) == ("activity", "imported")
    ]

    for message, get_rows in (
        (SESSION, lambda file: [((), file.session)]),
        (LAP, lambda file: [((n,), values) for n, values in file.laps.items()]),
        (RECORD, lambda file: [((n,), values) for n, values in file.records.items()]),
    ):
        table, fields = message.table, message.stored_fields
        columns = filter(
            None, [*ACTIVITY_KEY, table.numbered_by, *[f.column for f in fields]]
        )
        expected = [
            (file.athlete_id, file.item, *number, *stored_values(message, values))
            for file in imported
            for number, values in get_rows(file)
        ]
        assert_same_rows(store.read(table).select(*columns), expected)


def test_import_messages_is_idempotent(spark, awkward_store):
    source = Store(spark, awkward_store)
    store = source.branch(ACTIVITIES)
    import_messages(store, source.read(ACTIVITY_MESSAGES))
    files_before = list_parquet_files(store.path)
    rerun_df = import_messages(store, source.read(ACTIVITY_MESSAGES))
    assert "imported" not in status_by_file(rerun_df).values()
    assert list_parquet_files(store.path) == files_before


def test_sleep_only_import_creates_all_tables(spark, landing):
    landing.add(landing.sleep, "sleep_a.json", make_sleep_document("2024-03-21"))
    import_folders(spark, f"{landing.activities}/absent", landing.sleep, landing.store)
    for table in TRAINING_TABLES:
        table_df = Store(spark, landing.store).sql(f"TABLE {table.name}")
        assert table_df.dtypes[: len(table.types)] == list(table.types.items())
        assert table_df.count() == (table == SLEEP)


def test_processed_files_are_not_reread(spark, landing):
    file = landing.add(landing.activities, "a.fit", make_workout_file(START, [150]))
    run(spark, landing)
    mtime = file.stat().st_mtime
    file.write_bytes(b"this would be rejected if it were read")
    os.utime(file, (mtime, mtime))
    assert status_by_file(run(spark, landing)) == {"a.fit": "duplicate"}


@pytest.mark.parametrize(
    "fatal",
    [REJECTED_FILES, IMPORT_LOG, RECORDS, LAPS, ACTIVITIES],
    ids=lambda table: table.name,
)
def test_import_recovers_from_crash_during_any_table_write(
    spark, landing, monkeypatch, fatal
):
    landing.add(landing.activities, "a.fit", make_workout_file(START, [150, 151, 152]))
    landing.add(
        landing.activities, "b.fit", make_workout_file(A_YEAR_BEFORE, [140, 141, 142])
    )
    landing.add(landing.activities, "empty.fit", b"")
    store = Store(spark, landing.store)
    original_append = Change.append

    def crashing_append(change, table, rows, count=None):
        original_append(change, table, rows.limit(1) if table == fatal else rows, count)
        if table == fatal:
            raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Change, "append", crashing_append)
        run(spark, landing)
    assert all(store.read(table).isEmpty() for table in (*TRAINING_TABLES, IMPORT_LOG))

    run(spark, landing)
    ids = [(to_activity_id(A_YEAR_BEFORE),), (to_activity_id(START),)]
    assert (
        collect_sorted_tuples(store.activities, "activity_id")
        == collect_sorted_tuples(store.laps, "activity_id")
        == ids
    )
    assert collect_sorted_tuples(store.records, "heart_rate") == [
        (n,) for n in (140, 141, 142, 150, 151, 152)
    ]
    assert (store.read(IMPORT_LOG).count(), store.read(REJECTED_FILES).count()) == (
        3,
        1,
    )


def test_restart_discards_rows_from_partially_imported_file(spark, landing):
    landing.add(
        landing.activities, "b.fit", make_workout_file(START, [150] * 7, metres=1000)
    )
    with pytest.raises(SimulatedCrash):
        run(spark, landing, CrashingStore(spark, landing.store))
    landing.add(
        landing.activities, "a.fit", make_workout_file(START, [170] * 2, metres=2000)
    )

    assert status_by_file(run(spark, landing)) == {
        "a.fit": "imported",
        "b.fit": "duplicate",
    }
    store = Store(spark, landing.store)
    assert collect_sorted_tuples(store.activities, "distance_m") == [(2000.0,)]
    assert collect_sorted_tuples(store.records, "heart_rate") == [(170,), (170,)]


def test_uncommitted_task_output_is_never_visible(spark, landing):
    landing.add(landing.sleep, "sleep_a.json", make_sleep_document("2024-03-21"))
    run(spark, landing)
    for part_file in list_parquet_files(f"{landing.store}/sleep.parts"):
        task_dir = part_file.parent / "_temporary" / "0" / "task_0_m_000000"
        task_dir.mkdir(parents=True)
        shutil.copy(part_file, task_dir / "part-abandoned.parquet")
    landing.add(landing.sleep, "sleep_b.json", make_sleep_document("2024-03-22"))
    run(spark, landing)
    assert Store(spark, landing.store).sleep.count() == 2


def test_import_report_counts_files_per_athlete(spark, awkward_store):
    outcomes = run_import(
        read_landed_files(awkward_store), read_stored_keys(awkward_store)
    )
    counts = Counter((file.athlete_id, file.kind, status) for file, status in outcomes)
    expected = []
    for key in {(file.athlete_id, file.kind) for file, _ in outcomes}:
        imported, duplicate, rejected = (
            counts[*key, status] for status in ("imported", "duplicate", "rejected")
        )
        expected.append(
            (
                *key,
                imported + duplicate + rejected,
                imported,
                duplicate,
                rejected,
                duplicate + rejected,
            )
        )
    assert_same_rows(query_import_report(spark, awkward_store), expected)


@pytest.mark.parametrize(
    "layout", ["single files", "flat folders", "files beside batches"]
)
def test_import_into_plain_parquet_preserves_existing_rows(
    spark, landing, tmp_path, layout
):
    old_activity = activity(A_YEAR_BEFORE)
    store = Store(spark, landing.store)
    existing_rows = {
        "activities": [old_activity],
        "laps": [old_activity | {"id": 1, "lap_number": 1}],
        "records": samples(old_activity, heart_rate=[101, 102]),
        "sleep": [{"athlete_id": 1, "sleep_id": date(2023, 3, 21)}],
    }
    os.mkdir(landing.store)
    for table in TRAINING_TABLES:
        if layout == "single files":
            write_table(Path(landing.store), table, existing_rows[table.name])
        else:
            make_df(spark, table, existing_rows[table.name]).write.parquet(
                store.location(table)
            )
        if layout == "files beside batches":
            os.mkdir(f"{store.location(table)}/batch=0")
    landing.add(landing.activities, "new.fit", make_workout_file(START, [150] * 3))
    landing.add(
        landing.activities, "old.fit", make_workout_file(A_YEAR_BEFORE, [140] * 9)
    )
    landing.add(landing.sleep, "sleep_a.json", make_sleep_document("2024-03-21"))
    assert status_by_file(run(spark, landing))["old.fit"] == "duplicate"

    assert [store.read(table).count() for table in TRAINING_TABLES] == [2, 2, 5, 2]
    assert store.laps.select("id").distinct().count() == 2
    writer = store.stream(RECORDS).writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/copy", checkpointLocation=f"{tmp_path}/state"
    ).awaitTermination()
    streamed_df = spark.read.parquet(str(tmp_path / "copy"))
    assert_same_rows(
        streamed_df.select(RECORDS.columns), store.records.select(RECORDS.columns)
    )
    files_before = list_parquet_files(landing.store)
    run(spark, landing)
    assert list_parquet_files(landing.store) == files_before


def test_lap_ids_are_unique_across_athletes_and_imports(spark, landing):
    for athlete_ids in ((1, 2), (3,)):
        for athlete_id in athlete_ids:
            landing.add(
                landing.activities, "a.fit", make_workout_file(START, [150]), athlete_id
            )
        run(spark, landing)
    assert Store(spark, landing.store).laps.select("id").distinct().count() == 3


@pytest.mark.parametrize("few_rows", [0, 100])
def test_lap_ids_are_consecutive_for_any_input_size(spark, monkeypatch, few_rows):
    monkeypatch.setattr(activity_rows, "FEW_ROWS", few_rows)
    ids = [
        None,
        None,
        to_activity_id(A_YEAR_BEFORE),
        to_activity_id(START),
        to_activity_id(START),
    ]
    laps_df = make_df(
        spark, LAPS, [{"athlete_id": 1, "activity_id": id_} for id_ in reversed(ids)]
    )
    numbered_df, count = activity_rows.with_lap_ids(laps_df, reserve_ids=lambda _: 7)
    assert count == 5
    assert_same_rows(numbered_df.select("id", "activity_id"), list(enumerate(ids, 7)))


def test_rejects_non_standard_json_tokens(spark, landing):
    for token in ("NaN", "+INF", "-Infinity"):
        document = make_sleep_document("2024-03-21").replace(b"46.0", token.encode())
        landing.add(landing.sleep, f"sleep_{token}.json", document)
    assert list(status_by_file(run(spark, landing)).values()) == ["rejected"] * 3


def test_import_and_publish_counts_sessions_as_new_only_once(spark, landing, tmp_path):
    landing.add(landing.activities, "a.fit", make_workout_file(START, [150]))
    for day in (17, 21, 22):
        landing.add(
            landing.sleep, f"sleep_{day}.json", make_sleep_document(f"2024-03-{day}")
        )
    store = Store(spark, landing.store)
    edits_df = make_df(spark, PROFILE_EDITS, [])
    inputs = store, landing.activities, landing.sleep, edits_df, START.date()
    for new_sessions in (1, 0):
        week_df = import_and_publish(*inputs, tmp_path / "pages").filter(
            "period = 'this_week'"
        )
        assert collect_sorted_tuples(week_df, "sessions", "new_sessions", "nights") == [
            (1, new_sessions, 2)
        ]

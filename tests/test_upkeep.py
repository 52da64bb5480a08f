"""Tests for store compaction and repair, using synthetic workouts."""

import shutil
from datetime import datetime
from pathlib import Path

import pytest

from stridelake.plans.compaction import compact_store, compact_table
from stridelake.plans.imports import import_folders
from stridelake.plans.repair import QUARANTINE_TABLES, repair_store
from stridelake.schemas import ACTIVITIES, LAPS, RECORDS
from stridelake.sources.store import Store
from stridelake.sources.versions import VersionPointer
from stridelake.streaming.totals import stream_weekly_kpis
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.fit import make_workout_file
from tests.support.recordings import NO_BROADCASTS, make_store_with_recordings
from tests.support.stores import collect_training_tables
from tests.support.tables import activity, make_df
from tests.support.work import shuffled_bytes


def add_workouts(store: Store, *start_times: datetime) -> None:
    for start in start_times:
        store.append(ACTIVITIES, make_df(store.spark, ACTIVITIES, [activity(start)]))


def test_compaction_preserves_rows_even_if_interrupted(
    spark, awkward_store, landing, monkeypatch
):
    store = Store(spark, shutil.copytree(awkward_store, landing.store))
    landing.add(
        landing.activities, "a.fit", make_workout_file(datetime(2031, 1, 1), [150] * 3)
    )
    import_folders(spark, landing.activities, landing.sleep, store)
    rows_before = collect_training_tables(store)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(VersionPointer, "publish", None)
        compact_store(store)
    assert collect_training_tables(store) == rows_before

    assert all(report.retired for report in compact_store(store))
    assert collect_training_tables(store) == rows_before
    null_sport_df = store.records.filter("activity_sport IS NULL")
    assert null_sport_df.join(store.activities, ["athlete_id", "activity_id"]).isEmpty()
    files = set(Path(landing.store).rglob("*"))
    assert not any(report.retired for report in compact_store(store))
    import_folders(spark, landing.activities, landing.sleep, store)
    assert set(Path(landing.store).rglob("*")) == files

    landing.add(
        landing.activities, "b.fit", make_workout_file(datetime(2031, 1, 2), [150] * 2)
    )
    import_folders(spark, landing.activities, landing.sleep, store)
    assert [
        len(new) - len(old)
        for new, old in zip(collect_training_tables(store), rows_before)
    ] == [1, 1, 2, 0]


def test_compaction_rewrites_only_month_partitions_with_new_rows(spark, tmp_path):
    store = Store(spark, tmp_path)
    add_workouts(
        store, *[datetime(2024, month, day) for month in (1, 2) for day in (1, 2)]
    )
    first_report = compact_table(store, ACTIVITIES)
    assert (first_report.files_before, first_report.files_after) == (4, 2)
    assert 0 < first_report.bytes_after < first_report.bytes_before

    compacted_files = set(store.activities.inputFiles())
    add_workouts(store, datetime(2024, 2, 3))
    second_report = compact_table(store, ACTIVITIES)
    (unchanged_file,) = compacted_files & set(store.activities.inputFiles())
    assert "activity_month=202401" in unchanged_file and store.activities.count() == 5
    live_paths = " ".join(store.activities.inputFiles())
    assert not any(
        f"{path}/" in live_paths
        for path in first_report.retired + second_report.retired
    )


def test_stream_reads_each_row_exactly_once_across_compaction(spark, tmp_path):
    store = Store(spark, tmp_path / "store")
    for day in (1, 2):
        add_workouts(store, datetime(2024, 1, day))
        compact_table(store, ACTIVITIES)
        weekly_df = stream_weekly_kpis(
            store.stream(ACTIVITIES), str(tmp_path / "weeks")
        ).caught_up()
        assert collect_sorted_tuples(weekly_df, "sessions") == [(day,)]


def test_repair_copies_or_quarantines_each_row_once_and_is_idempotent(
    spark, awkward_store, tmp_path
):
    source = Store(spark, awkward_store)
    target = Store(spark, tmp_path / "copy")
    repairs_df = repair_store(source, target.path)
    for table, repairable_columns in (
        (LAPS, {"activity_id"}),
        (RECORDS, {"heart_rate", "speed"}),
    ):
        unchanged_columns = [
            column for column in table.columns if column not in repairable_columns
        ]
        quarantined_df = target.read(QUARANTINE_TABLES[table.name]).filter(
            "reason IS NOT NULL"
        )
        combined_df = (
            target.read(table)
            .select(table.columns)
            .union(quarantined_df.drop("reason"))
        )
        assert_same_rows(
            combined_df.select(unchanged_columns),
            source.read(table).select(unchanged_columns),
        )
        updates_df = repairs_df.filter(
            f"table_name = '{table.name}' AND action != 'quarantined'"
        )
        updated_keys_df = updates_df.select(
            "athlete_id", "activity_id", "row_id"
        ).distinct()
        assert (
            combined_df.exceptAll(source.read(table)).count() == updated_keys_df.count()
        )
    assert_same_rows(target.sleep, source.sleep)
    assert repair_store(target, str(tmp_path / "again")).isEmpty()
    with pytest.raises(FileExistsError):
        repair_store(source, target.path)


def test_repair_shuffles_valid_samples_once(spark, tmp_path, configure):
    configure(NO_BROADCASTS)
    store = make_store_with_recordings(spark, tmp_path / "store")
    bytes_before = shuffled_bytes(spark)
    Store(spark, tmp_path / "unrepaired").append(RECORDS, store.records)
    single_shuffle_bytes = shuffled_bytes(spark) - bytes_before

    repairs_df = repair_store(store, str(tmp_path / "copy"))
    assert (
        shuffled_bytes(spark) - bytes_before - single_shuffle_bytes
        < 1.3 * single_shuffle_bytes
    )
    assert (
        collect_sorted_tuples(repairs_df, "action", "old_value")
        == [("hr_cleared", 250.0)] * 40
    )
    assert Store(spark, tmp_path / "copy").records.count() == 40_000

"""Tests for commits, SQL table access, table streams and replication, using synthetic workouts."""

import json
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pytest

from stridelake.plans import compaction
from stridelake.plans.compaction import compact_table
from stridelake.schemas import ACTIVITIES, LAPS, RECORDS, SLEEP, TRAINING_TABLES
from stridelake.sources.commits import StreamPosition
from stridelake.sources.sql_clients import DUCKDB_SCRIPT, SPARK_SCRIPT
from stridelake.sources.store import Store
from stridelake.streaming.replica import replicate
from stridelake.streaming.totals import stream_weekly_kpis
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.recordings import make_store_with_recordings
from tests.support.stores import (
    CrashingStore,
    SimulatedCrash,
    ConcurrentWriteStore,
    compact_and_expire,
    collect_training_tables,
    drop_last_checkpoint_commit,
)
from tests.support.tables import activity, make_df, samples, write_table
from tests.support.work import jobs_started, shuffled_bytes


def make_training_day(day: int) -> dict[str, list[dict]]:
    workout = activity(start := datetime(2024, 1, 1, 7) + timedelta(day - 1))
    return {
        ACTIVITIES.name: [workout],
        LAPS.name: [
            workout | {"id": day, "lap_number": 1},
            {"id": -day, "athlete_id": 1},
        ],
        RECORDS.name: samples(workout, heart_rate=[100 + day, None]),
        SLEEP.name: [{"athlete_id": 1, "sleep_id": start.date()}],
    }


def add_day(store: Store, day: int) -> None:
    with store.change() as txn:
        for table in TRAINING_TABLES:
            txn.append(
                table,
                make_df(store.spark, table, make_training_day(day)[table.name]),
                2,
            )


def stream_session_counts(store: Store, output_dir: Path) -> list[tuple]:
    weekly_df = stream_weekly_kpis(
        store.stream(ACTIVITIES), str(output_dir)
    ).caught_up()
    return collect_sorted_tuples(weekly_df, "sessions")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """A store with one day of data, written as one file per table to mimic an external tool."""
    (store_path := tmp_path / "store").mkdir()
    for table in TRAINING_TABLES:
        write_table(store_path, table, make_training_day(1)[table.name])
    return Store(spark, store_path)


def test_snapshot_is_isolated_from_later_commits(store):
    snapshot = store.snapshot()
    expected = collect_training_tables(store)
    add_day(store, 2)
    assert collect_training_tables(snapshot) == expected
    assert list(map(len, collect_training_tables(store))) == [2, 4, 4, 2]


def test_rewrite_preserves_concurrent_append_and_fails_on_concurrent_rewrite(
    spark, store
):
    def rewrite_sleep_table(txn) -> None:
        parts = txn.parts(SLEEP)
        txn.rewrite(SLEEP, parts, txn.scan(SLEEP, parts, with_commit=True))

    with store.change() as txn:
        rewrite_sleep_table(txn)
        store.append(SLEEP, make_df(spark, SLEEP, make_training_day(2)[SLEEP.name]))
    with pytest.raises(RuntimeError, match="another job"), store.change() as txn:
        rewrite_sleep_table(txn)
        compact_table(store, SLEEP)
    assert store.sleep.count() == 2


def test_sql_clients_see_atomic_commits_under_stable_table_names(
    spark, store, tmp_path
):
    def assert_sql_client_rows(store_path: str, expected: list) -> None:
        session = spark.newSession()
        connection = duckdb.connect()
        session.sql(f"SET store={store_path}")
        for statement in Path(store_path, SPARK_SCRIPT).read_text().split(";")[:-1]:
            session.sql(statement)
        connection.execute(f"SET VARIABLE store = '{store_path}'")
        connection.execute(Path(store_path, DUCKDB_SCRIPT).read_text())
        for table, rows in zip(TRAINING_TABLES, expected):
            assert session.table(table.name).dtypes == list(table.types.items())
            assert_same_rows(session.table(table.name), rows)
            assert_same_rows(connection.sql(f"FROM {table.name}").fetchall(), rows)
        connection.close()

    Store(spark, tmp_path / "new").create()
    assert_sql_client_rows(str(tmp_path / "new"), [[]] * 4)
    add_day(store, 2)
    committed_rows = collect_training_tables(store)
    with pytest.raises(SimulatedCrash):
        add_day(CrashingStore(spark, store.path), 3)
    assert_sql_client_rows(store.path, committed_rows)
    compact_and_expire(store)
    assert_sql_client_rows(
        str(shutil.copytree(store.path, tmp_path / "copied")), committed_rows
    )


def test_new_and_lagging_streams_do_not_need_expired_files(store, tmp_path):
    assert stream_session_counts(store, tmp_path / "running") == [(1,)]
    add_day(store, 2)
    compact_and_expire(store)
    add_day(store, 3)
    assert stream_session_counts(store, tmp_path / "running") == [(3,)]
    assert stream_session_counts(store, tmp_path / "new") == [(3,)]


def test_stream_fails_on_rows_written_without_a_commit(store, tmp_path):
    stream_session_counts(store, tmp_path / "weeks")
    write_table(
        Path(store.path),
        ACTIVITIES,
        [activity(datetime(2024, 1, d)) for d in (1, 2, 3)],
    )
    with pytest.raises(Exception, match="without a commit"):
        stream_session_counts(store, tmp_path / "weeks")


def test_replication_is_exactly_once_across_crashes_replays_and_compactions(
    spark, store, tmp_path
):
    replica = Store(spark, tmp_path / "replica")
    add_day(store, 2)
    compact_and_expire(store)
    with pytest.raises(SimulatedCrash):
        replicate(store, CrashingStore(spark, replica.path))
    assert collect_training_tables(replica) == [[]] * 4

    drop_last_checkpoint_commit(f"{replica.path}/streams/replica_records")
    add_day(store, 3)
    compact_and_expire(store)
    replicate(store, replica)
    assert collect_training_tables(replica) == collect_training_tables(store)
    assert replica.records.count() == 6


def test_replication_backfills_history_in_monthly_batches(spark, store, tmp_path):
    replica = Store(spark, tmp_path / "replica")

    def crash_on_second_batch() -> None:
        if replica.parts(ACTIVITIES):
            raise SimulatedCrash

    add_day(store, 40)
    compact_and_expire(store)
    # Size batches to fit the laps without an activity, which replicate first, but not January.
    undated_files = Path(store.path).glob("laps.parts/*/activity_month=0/*")
    options = {"batch_bytes": sum(file.stat().st_size for file in undated_files) + 1}
    with pytest.raises(SimulatedCrash):
        replicate(
            store,
            ConcurrentWriteStore(replica, crash_on_second_batch, times=2),
            **options,
        )
    assert list(map(len, collect_training_tables(replica))) == [1, 3, 2, 1]
    assert collect_sorted_tuples(
        replica.records.dropna(subset="heart_rate"), "heart_rate"
    ) == [(101,)]

    for day in (2, 41):
        add_day(store, day)
    compact_and_expire(store)
    replicate(store, replica, **options)
    assert collect_training_tables(replica) == collect_training_tables(store)

    before = jobs_started(spark), replica.commit
    replicate(store, replica, **options)
    assert (jobs_started(spark), replica.commit) == before
    with pytest.raises(RuntimeError, match="not its replica"):
        replicate(Store(spark, tmp_path / "other"), replica)


def test_stream_rejects_end_position_before_its_checkpoint(store, tmp_path):
    add_day(store, 2)
    stream_session_counts(store, tmp_path / "weeks")
    bounded_stream = store.stream(ACTIVITIES, until=StreamPosition(0))
    with pytest.raises(Exception, match="already beyond commit 0"):
        stream_weekly_kpis(bounded_stream, str(tmp_path / "weeks")).caught_up()


def test_store_with_legacy_layout_preserves_rows(spark, tmp_path):
    def write_activities(path: str, day: int) -> None:
        df = make_df(spark, ACTIVITIES, make_training_day(day)[ACTIVITIES.name])
        df.write.parquet(f"{tmp_path}/{path}")

    compacted = "version=v1/activity_month=202401"
    write_activities("activities.parquet/batch=1/activity_month=202401", 1)
    write_activities(f"activities.rewritten/{compacted}", 1)
    write_activities("activities.parquet.added-1/batch=2/activity_month=202401", 2)
    (pointers_dir := tmp_path / "activities.rewritten" / "_pointers").mkdir()
    (pointers_dir / "0000000001.json").write_text(
        json.dumps({"number": 1, "folders": [compacted]})
    )
    add_day(store := Store(spark, tmp_path), 3)
    assert [
        start.day
        for (start,) in collect_sorted_tuples(store.activities, "start_time_gmt")
    ] == [1, 2, 3]


def test_compacted_store_is_replicated_without_a_shuffle(spark, store, tmp_path):
    compact_and_expire(store)
    bytes_before = shuffled_bytes(spark)
    replicate(store, replica := Store(spark, tmp_path / "replica"))
    assert shuffled_bytes(spark) == bytes_before
    assert collect_training_tables(replica) == collect_training_tables(store)


def test_compaction_merges_small_appends_and_skips_large_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "LARGE_PART_BYTES", 100_000)
    compact_table(store := make_store_with_recordings(spark, tmp_path), RECORDS)
    large_parts = set(store.parts(RECORDS))
    for day in (2, 3):
        store.append(
            RECORDS, make_df(spark, RECORDS, make_training_day(day)[RECORDS.name])
        )
    assert len(compact_table(store, RECORDS).retired) == 2
    assert large_parts < set(store.parts(RECORDS)) and store.records.count() == 40_004
    assert not compact_table(store, RECORDS).retired

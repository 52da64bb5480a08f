"""Tests for how samples are partitioned into output files."""

from stridelake.plans.compaction import compact_table
from stridelake.schemas import RECORDS
from stridelake.sources import filing
from stridelake.sources.store import Store
from tests.support.compare import collect_sorted_tuples
from tests.support.recordings import NO_BROADCASTS, make_store_with_recordings
from tests.support.work import jobs_started, rows_read, shuffled_bytes


def test_compaction_enriches_and_partitions_in_one_shuffle(
    spark, tmp_path, configure, monkeypatch
):
    configure(NO_BROADCASTS)
    monkeypatch.setattr(filing, "SAMPLES_PER_FILE", 10_000)
    store = make_store_with_recordings(spark, tmp_path / "store")
    input_df = store.records
    initial_bytes = shuffled_bytes(spark)
    Store(spark, tmp_path / "unmarked").append(RECORDS, input_df)
    single_shuffle_bytes = shuffled_bytes(spark) - initial_bytes

    report = compact_table(store, RECORDS)
    assert (
        shuffled_bytes(spark) - initial_bytes - single_shuffle_bytes
        < 1.3 * single_shuffle_bytes
    )
    assert report.files_after == 4
    assert collect_sorted_tuples(store.records.groupBy("activity_sport").count()) == [
        ("running", 40_000)
    ]
    assert input_df.exceptAll(store.records.select(input_df.columns)).isEmpty()


def test_compaction_plans_output_files_in_one_scan(spark, tmp_path):
    store = make_store_with_recordings(spark, tmp_path)
    first_job_id = jobs_started(spark)
    compact_table(store, RECORDS)
    assert rows_read(spark, first_job_id) // 40_000 == 2
    assert collect_sorted_tuples(store.records.groupBy("activity_sport").count()) == [
        ("running", 40_000)
    ]

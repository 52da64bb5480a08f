"""Tests for the scan and sort cost of imports. All workouts are synthetic."""

from datetime import datetime

import pytest

from stridelake.operators.timeline import RECORDS_PER_BLOCK
from stridelake.plans.activity_rows import extract_file_activities, record_rows
from stridelake.plans.imports import import_activity_files
from stridelake.schemas import ACTIVITY_FILES, RECORDS
from stridelake.sources.fit_files import to_import_messages, parse_raw_messages
from stridelake.sources.folders import checkpoint
from tests.support import fit
from tests.support.compare import collect_sorted_tuples
from tests.support.recordings import NO_BROADCASTS, make_store_with_recordings
from tests.support.tables import make_df
from tests.support.work import jobs_started, rows_read

JANUARY = datetime(2024, 1, 1, 8)
FEBRUARY = datetime(2024, 2, 1, 8)


def landed(spark, *contents: bytes):
    base_row = {"file_name": "run.fit", "landed_at": FEBRUARY}
    rows = [
        base_row | {"athlete_id": n, "content": content}
        for n, content in enumerate(contents, 1)
    ]
    return make_df(spark, ACTIVITY_FILES, rows)


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS])
def test_orphaned_samples_are_found_in_one_scan(spark, tmp_path, configure, settings):
    configure(settings)
    store = make_store_with_recordings(spark, tmp_path).branch(RECORDS)
    run_files = [
        fit.make_workout_file(start, [140] * 1001) for start in (JANUARY, FEBRUARY)
    ]
    first_job_id = jobs_started(spark)
    import_activity_files(store, landed(spark, *run_files))
    assert rows_read(spark, first_job_id) // 40_000 == 1
    inserted_rows = collect_sorted_tuples(
        store.own_rows(RECORDS), "athlete_id", "record_number"
    )
    assert sorted(inserted_rows) == [(1, 1001), (2, 1001)]


def test_flat_messages_distinguish_null_value_from_missing_field(spark):
    content = fit.add_header_and_crc(fit.entry(fit.RECORD, [(3, 1, 150), (4, 1, None)]))
    records_df = parse_raw_messages(landed(spark, content), flat=True).filter(
        "message_type = 'record'"
    )
    assert "fields" not in records_df.columns
    values_df = records_df.selectExpr("field_3", "isnan(field_4) AS is_null", "field_7")
    assert collect_sorted_tuples(values_df) == [(150, True, None)]


def test_deduplicates_messages_without_sort_aggregate(spark, capsys):
    count = RECORDS_PER_BLOCK + 100
    body = fit.entry(fit.RECORD, [(3, 1, 150)]) + b"\x00\x96" * (count - 1)
    files_df = landed(
        spark,
        fit.add_header_and_crc(
            body + fit.entry(fit.SESSION, [(2, 4, fit.fit_time(JANUARY))])
        ),
    )
    messages_df = to_import_messages(
        checkpoint(parse_raw_messages(files_df.union(files_df), flat=True))
    )
    (
        records_df := record_rows(
            messages_df, checkpoint(extract_file_activities(messages_df))
        )
    ).explain()
    assert "SortAggregate" not in capsys.readouterr().out
    assert sorted(collect_sorted_tuples(records_df, "record_number")) == [
        (n + 1,) for n in range(count)
    ]

"""Tests for decoding binary FIT files. The corrupt files are synthetic."""

from datetime import datetime

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stridelake.schemas import ACTIVITY_FILES
from stridelake.sources.fit_files import (
    decode_fields,
    query_decode_activity_files,
    parse_raw_messages,
    unsound_files,
)
from stridelake.sources.fit_framing import has_valid_crc, split_files
from tests.support import fit
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.plain_import import read_table_rows
from tests.support.tables import make_df

START = datetime(2024, 3, 10, 2, 30)


def split(spark, content_by_name: dict[str, bytes]):
    rows = [
        {
            "athlete_id": 1,
            "file_name": f"{name}.fit",
            "landed_at": START,
            "content": content,
        }
        for name, content in content_by_name.items()
    ]
    return parse_raw_messages(make_df(spark, ACTIVITY_FILES, rows))


@settings(deadline=None, database=None)
@given(st.binary(max_size=300), st.sampled_from([1, 1, 1, 40]), st.integers(0, 0xFFFF))
def test_crc_check_matches_bitwise_reference(data, repeats, error_mask):
    data *= repeats
    assert has_valid_crc(data + fit.crc16(data).to_bytes(2, "little"))
    assert has_valid_crc(
        data + (fit.crc16(data) ^ error_mask).to_bytes(2, "little")
    ) == (error_mask == 0)


def test_decoding_matches_reference_decoder(spark, store_dir):
    expected = [
        (athlete_id, name, index, field, message_type)
        + tuple(
            value if isinstance(value, dtype) else None
            for dtype in (float, datetime, str)
        )
        for athlete_id, name, _, content in read_table_rows(store_dir, "activity_files")
        if name.endswith(".fit")
        for index, message_type, fields in fit.reference_decode(content) or []
        for field, value in fields.items()
    ]
    assert expected
    assert_same_rows(query_decode_activity_files(spark, store_dir), expected)


def test_decodes_values_in_both_byte_orders(spark):
    session_fields = [
        (2, 4, fit.fit_time(START)),
        (5, 1, 64),
        (18, 1, 80),
        (9, 4, None),
    ]
    body = (
        fit.entry(fit.EVENT, [(3, 1, 9)])
        + fit.entry(
            fit.RECORD, [(78, 4, 2490), (73, 2, 3250)], order="big", developer_bytes=2
        )
        + fit.entry(fit.LAP, [(17, 1, 88), (25, 1, 1), (24, 1, 7)], local_type=15)
        + fit.entry(fit.SESSION, session_fields)
    )
    decoded_df = decode_fields(
        split(spark, {"a": fit.add_header_and_crc(body, header_size=12)})
    )
    assert_same_rows(
        decoded_df.drop("athlete_id", "file_name", "message_type"),
        [
            (1, "enhanced_altitude", -2.0, None, None),
            (1, "enhanced_speed", 3.25, None, None),
            (2, "avg_running_cadence", 88.0, None, None),
            (2, "lap_trigger", None, None, "session_end"),
            (3, "start_time", None, START, None),
            (3, "sport", None, None, "64"),
            (3, "total_distance", None, None, None),
        ],
    )


def test_corrupt_file_reports_reason_and_yields_no_rows(spark):
    record = fit.entry(fit.RECORD, [(3, 1, 150)])
    valid_file = fit.add_header_and_crc(record)
    corrupt_files = {
        "the file is empty": b"",
        "no FIT header": b"<gpx>not a watch file</gpx>",
        "the length differs from the header's": valid_file[:-3],
        "the checksum differs": valid_file[:-3] + b"\x01" + valid_file[-2:],
        "the body ends inside a definition": fit.add_header_and_crc(
            record + record[:7]
        ),
        "the body ends inside a message": fit.add_header_and_crc(record + b"\x00"),
        "a message has no definition": fit.add_header_and_crc(record + b"\x03\x96"),
        "an entry has a compressed header": fit.add_header_and_crc(
            record + b"\x80\x96"
        ),
        "a definition has an unknown byte order": fit.add_header_and_crc(
            record[:2] + b"\x02" + record[3:]
        ),
    }
    raw_df = split(spark, corrupt_files | {"sound": valid_file})
    assert dict(
        collect_sorted_tuples(unsound_files(raw_df), "file_name", "reason")
    ) == {f"{reason}.fit": reason for reason in corrupt_files}
    assert collect_sorted_tuples(
        decode_fields(raw_df), "file_name", "number_value"
    ) == [("sound.fit", 150.0)]


def test_large_file_is_fully_decoded(spark):
    count = 120_000
    body = fit.entry(fit.RECORD, [(3, 1, 150)]) + b"\x00\x96" * (count - 1)
    decoded_df = decode_fields(split(spark, {"long": fit.add_header_and_crc(body)}))
    summary = decoded_df.selectExpr(
        "count(DISTINCT message_index)", "sum(number_value)"
    ).first()
    assert tuple(summary) == (count, 150 * count)


def test_large_batch_is_split_into_one_megabyte_chunks():
    content = fit.make_workout_file(START, [150] * 2000)
    file_count = (4 << 20) // len(content)
    batch = pa.record_batch(
        {"file": list(range(file_count)), "content": [content] * file_count}
    )
    outputs = list(split_files(iter([batch]), {20: {3}}))
    chunks = [
        output["file"].to_pylist()
        for output in outputs
        if output["message_index"].null_count
    ]
    assert sum(chunks, []) == list(range(file_count))
    assert (max(map(len, chunks)) - 1) * len(content) <= 1 << 20
    assert sum(map(len, outputs)) == file_count * 2001

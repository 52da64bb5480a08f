"""FIT file builders and a minimal reference decoder for tests."""

import io
import struct
from datetime import datetime, timedelta

FIT_EPOCH = datetime(1989, 12, 31)
SESSION, LAP, RECORD, EVENT = 18, 19, 20, 21


def crc16(data: bytes) -> int:
    """Compute the CRC-16/ARC checksum bit by bit."""
    crc = 0
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ 0xA001 if crc & 1 else crc >> 1
    return crc


def fit_time(timestamp: datetime) -> int:
    return int((timestamp - FIT_EPOCH).total_seconds())


def add_header_and_crc(body: bytes, header_size: int = 14) -> bytes:
    """Wrap the body in a valid FIT header and trailing CRC."""
    header = struct.pack("<BBHI4s", header_size, 16, 2100, len(body), b".FIT")
    content = header.ljust(header_size, b"\0") + body
    return content + struct.pack("<H", crc16(content))


def entry(
    message_number: int,
    fields: list[tuple[int, int, int | None]],
    local_type: int = 0,
    order: str = "little",
    developer_bytes: int = 0,
) -> bytes:
    """Encode a definition and one data message from (number, size, raw value or None) fields."""
    header = 0x40 | local_type | (0x20 if developer_bytes else 0)
    definition = bytes(
        [header, 0, order == "big", *message_number.to_bytes(2, order), len(fields)]
    )
    data_message = bytes([local_type])
    for field_number, size, raw in fields:
        definition += bytes([field_number, size, 0])
        data_message += b"\xff" * size if raw is None else raw.to_bytes(size, order)
    if developer_bytes:
        definition += bytes([1, 0, developer_bytes, 0])
    return definition + data_message + b"\x07" * developer_bytes


def make_workout_file(
    start: datetime, heart_rates: list[int], metres: int = 1000
) -> bytes:
    """Build a valid FIT file for a run with one lap and one record per second."""
    start_ts = fit_time(start)
    readings = enumerate(heart_rates, start_ts)
    records = [
        entry(RECORD, [(253, 4, timestamp), (3, 1, bpm)]) for timestamp, bpm in readings
    ]
    lap = entry(LAP, [(2, 4, start_ts), (9, 4, 100 * metres)])
    session = entry(SESSION, [(2, 4, start_ts), (5, 1, 1), (9, 4, 100 * metres)])
    return add_header_and_crc(b"".join([*records, lap, session]))


def _decode_time(raw):
    return FIT_EPOCH + timedelta(seconds=raw)


def _scale_decoder(scale):
    return lambda raw: raw / scale


def _enum_decoder(**codes):
    return lambda raw: {code: name for name, code in codes.items()}.get(raw, str(raw))


_SPORT_DECODER = _enum_decoder(
    generic=0, running=1, cycling=2, swimming=5, training=10, walking=11, hiking=17
)
_SUMMARY_FIELDS = {
    2: ("start_time", _decode_time),
    7: ("total_elapsed_time", _scale_decoder(1000)),
    8: ("total_timer_time", _scale_decoder(1000)),
    9: ("total_distance", _scale_decoder(100)),
    11: ("total_calories", float),
}
_SESSION_FIELDS = _SUMMARY_FIELDS | {
    5: ("sport", _SPORT_DECODER),
    16: ("avg_heart_rate", float),
    17: ("max_heart_rate", float),
    18: ("avg_running_cadence", float),
    22: ("total_ascent", float),
    23: ("total_descent", float),
    26: ("num_laps", float),
    192: ("unknown_192", float),
    193: ("unknown_193", float),
}
_LAP_FIELDS = _SUMMARY_FIELDS | {
    15: ("avg_heart_rate", float),
    16: ("max_heart_rate", float),
    17: ("avg_running_cadence", float),
    24: ("lap_trigger", _enum_decoder(manual=0, time=1, distance=2, session_end=7)),
}
_RECORD_FIELDS = {
    253: ("timestamp", _decode_time),
    3: ("heart_rate", float),
    4: ("cadence", float),
    5: ("distance", _scale_decoder(100)),
    7: ("power", float),
    73: ("enhanced_speed", _scale_decoder(1000)),
    78: ("enhanced_altitude", lambda raw: raw / 5 - 500),
}
# Message number -> (message type, supported fields, sport field number).
_SUPPORTED_MESSAGES = {
    SESSION: ("session", _SESSION_FIELDS, 5),
    LAP: ("lap", _LAP_FIELDS, 25),
    RECORD: ("record", _RECORD_FIELDS, None),
}


def reference_decode(content: bytes) -> list[tuple[int, str, dict]] | None:
    """Return (index, type, fields by name) per supported message, or None for an invalid file."""
    if len(content) < 14 or content[0] not in (12, 14) or content[8:12] != b".FIT":
        return None
    if len(content) != content[0] + struct.unpack("<I", content[4:8])[0] + 2 or crc16(
        content
    ):
        return None
    try:
        raw_messages = list(_iter_raw_messages(content[content[0] : -2]))
    except (EOFError, KeyError):
        return None
    decoded_messages = []
    for index, (message_number, raw_values) in enumerate(raw_messages):
        if message_number in _SUPPORTED_MESSAGES:
            message_type, field_specs, sport_field = _SUPPORTED_MESSAGES[message_number]
            fields = {
                field_specs[field][0]: (
                    None if raw is None else field_specs[field][1](raw)
                )
                for field, raw in raw_values.items()
                if field in field_specs
            }
            if raw_values.get(sport_field) != 1:
                fields.pop("avg_running_cadence", None)
            decoded_messages.append((index, message_type, fields))
    return decoded_messages


def _iter_raw_messages(body: bytes):
    stream, definitions = io.BytesIO(body), {}

    def read_exact(size: int) -> bytes:
        if len(data := stream.read(size)) < size:
            raise EOFError
        return data

    while stream.tell() < len(body):
        header = read_exact(1)[0]
        if header & 0x80:
            raise KeyError(header)
        if header & 0x40:
            order = {0: "little", 1: "big"}[read_exact(2)[1]]
            message_number = int.from_bytes(read_exact(2), order)
            fields = [tuple(read_exact(3)[:2]) for _ in range(read_exact(1)[0])]
            if header & 0x20:
                fields += [(None, read_exact(3)[1]) for _ in range(read_exact(1)[0])]
            definitions[header & 0x0F] = message_number, order, fields
        else:
            message_number, order, fields = definitions[header & 0x0F]
            raw_values = {}
            for field, size in fields:
                data = read_exact(size)
                raw_values[field] = (
                    None if data == b"\xff" * size else int.from_bytes(data, order)
                )
            raw_values.pop(None, None)
            yield message_number, raw_values

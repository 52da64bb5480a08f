"""Parse FIT files into messages of raw integers inside Spark tasks.

A message's offset depends on every preceding entry, so this step cannot be a Spark expression.
Values are not interpreted here; ``fit_files`` converts them.

A file consists of a header, a body of entries and a CRC-16/ARC. Each entry either defines the
layout of one of 16 local types, or is a data message using the latest layout for its local type.
"""

from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stridelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Bit masks for an entry's header byte.
_LOCAL_TYPE = 0x0F
_DEVELOPER_FIELDS = 0x20
_DEFINITION = 0x40
_COMPRESSED = 0x80

# Exponents of two polynomials over GF(2): a high-degree multiple of the CRC generator, then the
# generator itself, both in the CRC's reflected bit order.
_CRC_DIVISORS = ((32767, 0), (16, 14, 1, 0))

_MESSAGES_PER_BATCH = 50_000
# Limit the chunk size because parsing uses many times the input size in memory.
_MAX_CHUNK_BYTES = 1 << 20


class InvalidFitFileError(ValueError):
    """The content is not a complete, valid FIT file."""


class MessageLayout(NamedTuple):
    """A message's binary layout: selected fields as (number, offset, size), and its total size."""

    message_number: int
    big_endian: bool
    fields: tuple[tuple[int, int, int], ...]
    size: int


def field_column(number: int) -> str:
    return f"field_{number}"


def message_schema(selected_fields: Mapping[int, set[int]], flat: bool) -> pa.Schema:
    """Return the schema of the message columns that replace a file's content.

    Values are stored in a single map or, if ``flat``, in one ``field_column`` each, which is null
    when the field is absent. NaN represents a field that is present but null.
    """
    value_types = {"fields": pa.map_(pa.int32(), pa.float64())}
    if flat:
        field_numbers = sorted(set().union(*selected_fields.values()))
        value_types = dict.fromkeys(map(field_column, field_numbers), pa.float64())
    metadata_types = {"message_index": pa.int64(), "message_number": pa.int32()}
    return pa.schema(metadata_types | value_types | {"error": pa.string()})


def has_valid_crc(content: bytes) -> bool:
    """Return whether the content, including its trailing CRC, is divisible by the CRC generator.

    Squaring a polynomial over GF(2) doubles its exponents, so each pass can reduce a large block
    of the file with a few big-integer shifts instead of one step per byte.
    """
    remainder = int.from_bytes(content, "little")
    for exponents in _CRC_DIVISORS:
        degree = exponents[0]
        while remainder.bit_length() > degree:
            stride = 1 << (((remainder.bit_length() - 1) // degree).bit_length() - 1)
            quotient = remainder >> (degree * stride)
            for exponent in exponents:
                remainder ^= quotient << (exponent * stride)
    return remainder == 0


def _extract_body(content: bytes) -> bytes:
    if len(content) < 12 or content[0] not in (12, 14) or content[8:12] != b".FIT":
        raise InvalidFitFileError("no FIT header" if content else "the file is empty")
    if len(content) != content[0] + int.from_bytes(content[4:8], "little") + 2:
        raise InvalidFitFileError("the length differs from the header's")
    if not has_valid_crc(content):
        raise InvalidFitFileError("the checksum differs")
    return content[content[0] : -2]


def _parse_field_list(body: bytes, pos: int) -> tuple[list[tuple[int, int]], int]:
    """Parse a count-prefixed field list, returning its (number, size) pairs and end offset."""
    if pos >= len(body) or (end := pos + 1 + 3 * body[pos]) > len(body):
        raise InvalidFitFileError("the body ends inside a definition")
    return list(zip(body[pos + 1 : end : 3], body[pos + 2 : end : 3])), end


def _definition(
    body: bytes, pos: int, selected_fields: Mapping[int, set[int]]
) -> tuple[MessageLayout, int]:
    """Parse the definition entry at ``pos``, returning its layout and end offset."""
    field_defs, end = _parse_field_list(body, pos + 5)
    if body[pos + 2] > 1:
        raise InvalidFitFileError("a definition has an unknown byte order")
    big_endian = body[pos + 2] == 1
    message_number = int.from_bytes(
        body[pos + 3 : pos + 5], "big" if big_endian else "little"
    )
    fields, offset = {}, 1
    for number, size in field_defs:
        if number in selected_fields.get(message_number, ()):
            fields[number] = (number, offset, size)
        offset += size
    if body[pos] & _DEVELOPER_FIELDS:
        field_defs, end = _parse_field_list(body, end)
        offset += sum(size for _, size in field_defs)
    return (
        MessageLayout(message_number, big_endian, tuple(fields.values()), offset),
        end,
    )


def _find_messages(
    body: bytes, selected_fields: Mapping[int, set[int]]
) -> dict[MessageLayout, array]:
    """Map each layout to the interleaved indexes and byte offsets of its messages."""
    locations = defaultdict(lambda: array("q"))
    definitions = {}
    pos, index, end = 0, 0, len(body)
    while pos < end:
        header = body[pos]
        if header & _COMPRESSED:
            raise InvalidFitFileError("an entry has a compressed header")
        if header & _DEFINITION:
            layout, pos = _definition(body, pos, selected_fields)
            definitions[header & _LOCAL_TYPE] = locations[layout].append, layout.size
        elif header & _LOCAL_TYPE in definitions:
            append, size = definitions[header & _LOCAL_TYPE]
            append(index)
            append(pos)
            index, pos = index + 1, pos + size
        else:
            raise InvalidFitFileError("a message has no definition")
    if pos > end:
        raise InvalidFitFileError("the body ends inside a message")
    return locations


def _read_field_values(
    data: np.ndarray, starts: np.ndarray, layout: MessageLayout, flat: bool
) -> dict:
    """Read each selected field, vectorized across all messages that share a layout."""
    values = np.empty((len(starts), len(layout.fields)))
    for column, (_, offset, size) in enumerate(layout.fields):
        raw = data[starts[:, None] + np.arange(offset, offset + size)]
        raw = raw[:, ::-1] if layout.big_endian else raw
        with np.errstate(over="ignore"):
            decoded = np.ldexp(
                raw.astype(float), 8 * np.arange(size, dtype=np.int32)
            ).sum(axis=1)
        values[:, column] = np.where((raw == 0xFF).all(axis=1), np.nan, decoded)
    field_numbers = np.array([number for number, _, _ in layout.fields], dtype=np.int32)
    if flat:
        return dict(zip(map(field_column, field_numbers), values.T))
    offsets = np.arange(len(starts) + 1, dtype=np.int32) * len(field_numbers)
    keys = np.tile(field_numbers, len(starts))
    return {"fields": pa.MapArray.from_arrays(offsets, keys, values.ravel())}


def _with_columns(files: pa.RecordBatch, columns: pa.Schema, **given) -> pa.RecordBatch:
    null_arrays = {
        data_type: pa.nulls(len(files), data_type) for data_type in set(columns.types)
    }
    new_arrays = [
        pa.array(given[name], data_type) if name in given else null_arrays[data_type]
        for name, data_type in zip(columns.names, columns.types)
    ]
    return pa.record_batch(
        [*files.columns, *new_arrays], [*files.schema.names, *columns.names]
    )


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches at file boundaries into chunks of roughly ``_MAX_CHUNK_BYTES``."""
    for batch in batches:
        sizes = pc.binary_length(batch["content"]).fill_null(0).to_numpy()
        chunk_starts = np.flatnonzero(
            np.diff(np.cumsum(sizes) // _MAX_CHUNK_BYTES, prepend=-1)
        ).tolist()
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch[start:end]


def split_files(
    batches: Iterator[pa.RecordBatch],
    selected_fields: Mapping[int, set[int]],
    flat: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Replace each file's ``content`` with one row per selected message.

    ``selected_fields`` maps message numbers to field numbers. Every file also produces one status
    row with no message, whose ``error`` is null unless the file is invalid. Invalid files produce
    only that row.
    """
    schema = message_schema(selected_fields, flat)
    for batch in _chunk_batches(batches):
        files = batch.drop_columns("content")
        bodies = bytearray()
        errors = []
        locations_by_layout = defaultdict(list)
        for row, content in enumerate(batch["content"]):
            try:
                body = _extract_body(content.as_py())
                message_locations = _find_messages(body, selected_fields)
            except InvalidFitFileError as exc:
                errors.append(str(exc))
                continue
            errors.append(None)
            for layout, pairs in message_locations.items():
                if layout.message_number in selected_fields:
                    indexes, starts = np.array(pairs).reshape(-1, 2).T
                    rows = np.full(len(starts), row)
                    locations_by_layout[layout].append(
                        np.stack([rows, indexes, starts + len(bodies)])
                    )
            bodies += body
        yield _with_columns(files, schema, error=errors)

        data = np.frombuffer(bodies, dtype=np.uint8)
        for layout, location_arrays in locations_by_layout.items():
            locations = np.concatenate(location_arrays, axis=1)
            for batch_start in range(0, locations.shape[1], _MESSAGES_PER_BATCH):
                rows, indexes, starts = locations[
                    :, batch_start : batch_start + _MESSAGES_PER_BATCH
                ]
                yield _with_columns(
                    files.take(rows),
                    schema,
                    message_index=indexes,
                    message_number=np.full(len(rows), layout.message_number),
                    **_read_field_values(data, starts, layout, flat),
                )

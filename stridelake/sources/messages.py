"""Map decoded activity file messages to the store's column names and types."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stridelake.functions.parsing import try_parse, safe_cast_numeric
from stridelake.schemas import FILE_KEY
from stridelake.sources.fields import LAP, RECORD, SESSION, Field, MessageType

MESSAGE_KEY = [*FILE_KEY, "message_index"]

# Projects message rows to the MESSAGE_KEY columns plus two columns per field: its value under the
# stored column name (all numbers are still doubles) and a ``has_<column>`` presence flag.
FieldReader = Callable[[DataFrame, list[Field]], DataFrame]


@dataclass(frozen=True)
class Messages:
    """A batch of decoded files, independent of the source format.

    ``files`` lists every file at least once, with ``landed_at`` and any ``error``. The other
    DataFrames hold messages keyed by file and ``message_index`` and may contain duplicates.
    Sessions keep their ``has_<column>`` flags, since a field that is present but null overrides
    an earlier session's value and a missing field doesn't.
    """

    files: DataFrame
    sessions: DataFrame
    laps: DataFrame
    records: DataFrame


def extract_typed_messages(
    rows: DataFrame, message_type: MessageType, read_fields: FieldReader
) -> DataFrame:
    """Extract one message type, cast to its table's types. Drop records with no stored field.

    Values are extracted, cast and validated in separate projections. One expression per value
    would generate a method too large for the JVM to compile, which is several times slower.
    """
    fields = message_type.stored_fields
    types = message_type.table.types
    casts = {
        f.column: safe_cast_numeric(f.column, types[f.column])
        for f in fields
        if f.is_number
    }
    typed_df = read_fields(
        rows.filter(col("message_type") == message_type.name), fields
    ).withColumns(casts)
    presence_flags = [f"has_{field.column}" for field in fields]
    if message_type is RECORD:
        typed_df = typed_df.filter(" OR ".join(presence_flags))
    return typed_df if message_type is SESSION else typed_df.drop(*presence_flags)


def parse_text_messages(rows: DataFrame) -> Messages:
    """Parse messages that an external decoder wrote as lists of (name, text) fields.

    If a field name repeats within a message, the last value is used. Row deduplication is
    deferred to the shuffles that merge sessions and number laps and records.
    """
    files_df = rows.select(*FILE_KEY, "error").distinct()
    return Messages(
        files=files_df.withColumn("landed_at", lit(None).cast("timestamp_ntz")),
        sessions=extract_typed_messages(rows, SESSION, _read_text_fields),
        laps=extract_typed_messages(rows, LAP, _read_text_fields),
        records=extract_typed_messages(rows, RECORD, _read_text_fields),
    )


def _read_text_fields(rows: DataFrame, fields: list[Field]) -> DataFrame:
    reversed_fields_df = rows.selectExpr(
        *MESSAGE_KEY, "reverse(fields.name) AS names", "reverse(fields.value) AS texts"
    )
    raw_values_df = reversed_fields_df.selectExpr(
        *MESSAGE_KEY,
        *[f"array_contains(names, '{f.name}') AS has_{f.column}" for f in fields],
        *[
            f"get(texts, int(array_position(names, '{f.name}')) - 1) AS {f.column}"
            for f in fields
        ],
    )
    return raw_values_df.withColumns(
        {f.column: try_parse(f.column, "timestamp_ntz") for f in fields if f.is_time}
        | {f.column: try_parse(f.column, "double") for f in fields if f.is_number}
    )

"""Decode binary FIT files: Python workers parse the messages and Spark SQL converts the values."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, expr
from pyspark.sql.pandas.types import from_arrow_schema

from stridelake.schemas import ACTIVITY_FILES, FILE_KEY
from stridelake.sources.fields import FIT_EPOCH, MESSAGE_TYPES, RUNNING_CODE, Field
from stridelake.sources.fit_framing import field_column, message_schema, split_files
from stridelake.sources.folders import new_scratch_path, materialize_parquet
from stridelake.sources.landing import ACTIVITY_KIND, AthleteFolders
from stridelake.sources.messages import MESSAGE_KEY, Messages, extract_typed_messages
from stridelake.sources.store import Store

log = logging.getLogger(__name__)

# The largest FIT time representable as a timestamp.
_MAX_FIT_TIME = (datetime.max - FIT_EPOCH) // timedelta(seconds=1)


def parse_raw_messages(
    files: DataFrame, folder: AthleteFolders | None = None, flat: bool = False
) -> DataFrame:
    """Parse ``.fit`` files into session, lap and record messages with raw field values.

    Each file also produces one row with a null ``message_type`` that holds its ``error``. Parsing
    is expensive, so materialize the result before reusing it. If ``folder`` is given, ``files``
    must be an already partitioned listing of it. The same Python worker then reads and parses each
    file, so its content never passes through Spark.

    Values are returned in a ``fields`` map or, if ``flat``, as one column per field. The flat
    layout allows column pruning on the materialized messages, whereas a map is always read in full.
    """
    selected_fields = {
        message.number: {field.number for field in message.fields}
        | {field.sport_field for field in message.fields if field.sport_field}
        for message in MESSAGE_TYPES
    }
    read_content, content_cols = (
        (folder.content_reader(), []) if folder else (iter, ["content"])
    )
    fit_files = files.where(ACTIVITY_KIND.has_name()).select(
        *FILE_KEY, "landed_at", *content_cols
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if not folder and fit_files.rdd.getNumPartitions() < parallelism:
        # Too few partitions to keep the cluster busy, and the input is small enough to shuffle.
        fit_files = fit_files.repartition(parallelism, *FILE_KEY)
    parsed_schema = from_arrow_schema(message_schema(selected_fields, flat))
    schema = f"{fit_files.drop('content').schema.toNullable().toDDL()}, {parsed_schema.toDDL()}"
    type_names = _map_sql({message.number: message.name for message in MESSAGE_TYPES})
    return (
        fit_files.mapInArrow(
            lambda batches: split_files(read_content(batches), selected_fields, flat),
            schema,
        )
        .withColumn("message_type", expr(f"{type_names}[message_number]"))
        .drop("message_number")
    )


def unsound_files(raw_messages: DataFrame) -> DataFrame:
    """Return the files that failed to decode, with the reason for each."""
    return raw_messages.where(col("error").isNotNull()).select(
        *FILE_KEY, col("error").alias("reason")
    )


def to_import_messages(raw_messages: DataFrame) -> Messages:
    """Convert the ``flat`` output of ``parse_raw_messages`` to the importer's input format."""
    files = raw_messages.where(col("message_type").isNull()).select(
        *FILE_KEY, "landed_at", "error"
    )
    sessions, laps, records = (
        extract_typed_messages(raw_messages, m, _read_raw_fields) for m in MESSAGE_TYPES
    )
    return Messages(files, sessions, laps, records)


def decode_fields(raw_messages: DataFrame) -> DataFrame:
    """Return one row per selected field of each message, with the value in its typed column."""
    spec_rows_sql = ", ".join(
        f"('{message.name}', {f.number}, '{f.name}', {f.is_number}, {f.is_time}, {f.scale},"
        f" {f.offset}, {_map_sql(f.codes) if f.codes else 'NULL'}, {f.sport_field or 'NULL'})"
        for message in MESSAGE_TYPES
        for f in message.fields
    )
    field_specs = raw_messages.sparkSession.sql(
        f"VALUES {spec_rows_sql} AS kept"
        "(message_type, key, field_name, is_number, is_time, scale, offset, codes, sport_field)"
    )
    return (
        raw_messages.select(*MESSAGE_KEY, "message_type", "fields", explode("fields"))
        # Safe to broadcast: one row per selected field (about 30), regardless of input size.
        .join(broadcast(field_specs), ["message_type", "key"])
        .where(f"sport_field IS NULL OR fields[sport_field] = {RUNNING_CODE}")
        .selectExpr(
            *MESSAGE_KEY,
            "field_name",
            "message_type",
            f"if(is_number, {_number_sql('value', 'scale', 'offset')}, NULL) AS number_value",
            f"if(is_time, {_time_sql('value')}, NULL) AS time_value",
            f"if(codes IS NOT NULL, {_enum_name_sql('value', 'codes')}, NULL) AS text_value",
        )
    )


def _read_raw_fields(rows: DataFrame, fields: list[Field]) -> DataFrame:
    presence_exprs, value_exprs = [], []
    for field in fields:
        raw_expr = field_column(field.number)
        is_present = f"{raw_expr} IS NOT NULL"
        if field.sport_field:
            is_present += f" AND {field_column(field.sport_field)} = {RUNNING_CODE}"
            raw_expr = f"if({is_present}, {raw_expr}, NULL)"
        if field.is_number:
            value_expr = _number_sql(raw_expr, field.scale, field.offset)
        else:
            value_expr = (
                _time_sql(raw_expr)
                if field.is_time
                else _enum_name_sql(raw_expr, _map_sql(field.codes))
            )
        presence_exprs.append(f"{is_present} AS has_{field.column}")
        value_exprs.append(f"{value_expr} AS {field.column}")
    return rows.selectExpr(*MESSAGE_KEY, *presence_exprs, *value_exprs)


def _number_sql(raw_expr: str, scale: int | str, offset: int | str) -> str:
    return f"nanvl({raw_expr}, NULL) / {scale} - {offset}"


def _time_sql(raw_expr: str) -> str:
    seconds = f"bigint(if({raw_expr} <= {_MAX_FIT_TIME}, {raw_expr}, NULL))"
    return f"timestampadd(SECOND, {seconds}, TIMESTAMP_NTZ '{FIT_EPOCH}')"


def _enum_name_sql(raw_expr: str, codes: str) -> str:
    code = f"try_cast(nanvl({raw_expr}, NULL) AS bigint)"
    return f"coalesce({codes}[try_cast({code} AS int)], string({code}))"


def _map_sql(names: dict[int, str]) -> str:
    return "map({})".format(
        ", ".join(f"{code}, '{name}'" for code, name in names.items())
    )


def query_decode_activity_files(spark: SparkSession, store_dir: str) -> DataFrame:
    """Decode landed activity files once, writing a list of invalid files alongside the messages."""
    folder = new_scratch_path(spark, "decoded")
    files = Store(spark, store_dir).read(ACTIVITY_FILES)
    raw_messages = materialize_parquet(parse_raw_messages(files), f"{folder}/messages")
    unsound_files(raw_messages).write.parquet(f"{folder}/unsound_files")
    log.info("unsound files are listed with their reasons in %s/unsound_files", folder)
    return decode_fields(raw_messages)

"""Flatten and validate nightly sleep documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, from_json, get, lit, when, xxhash64

from stridelake.functions.parsing import try_parse, safe_cast_numeric
from stridelake.schemas import FILE_KEY, SLEEP
from stridelake.sources.landing import SLEEP_KIND

# Source JSON path for each column of the sleep table.
DATE_PATH = "dailySleepDTO.calendarDate"
MEASURE_PATHS = {
    "total_sleep_seconds": "dailySleepDTO.sleepTimeSeconds",
    "deep_sleep_seconds": "dailySleepDTO.deepSleepSeconds",
    "light_sleep_seconds": "dailySleepDTO.lightSleepSeconds",
    "rem_sleep_seconds": "dailySleepDTO.remSleepSeconds",
    "awake_sleep_seconds": "dailySleepDTO.awakeSleepSeconds",
    "avg_sleep_stress": "dailySleepDTO.avgSleepStress",
    "overall_score": "dailySleepDTO.sleepScores.overall.value",
    "avg_overnight_hrv": "avgOvernightHrv",
    "resting_heart_rate": "restingHeartRate",
}

# Read every number as a double, because some integers are serialized as floats, e.g. 46.0.
DOCUMENT_SCHEMA = """
    dailySleepDTO struct<
        calendarDate string,
        sleepTimeSeconds double,
        deepSleepSeconds double,
        lightSleepSeconds double,
        remSleepSeconds double,
        awakeSleepSeconds double,
        avgSleepStress double,
        sleepScores struct<overall struct<value double>>
    >,
    avgOvernightHrv double,
    restingHeartRate double
"""


def parse_sleep_files(files_df: DataFrame) -> DataFrame:
    """Parse each ``sleep_*.json`` file into one row with its measures or a rejection ``reason``.

    The sleep date comes from the document, not from the file name.
    """
    parsed_df = files_df.filter(SLEEP_KIND.has_name()).select(
        *FILE_KEY, "landed_at", *_parse_with_sentinel(col("content").cast("string"))
    )
    is_single_value = get("parsed", 1)["end_mark"] == col("end_mark")
    measures = {
        column: safe_cast_numeric(f"document.{path}", SLEEP.types[column])
        for column, path in MEASURE_PATHS.items()
    }
    reason = when(col("document").isNull(), "the content is not one JSON object").when(
        col("sleep_id").isNull(), f"{DATE_PATH} is not a date"
    )
    return (
        parsed_df.withColumn("document", when(is_single_value, get("parsed", 0)))
        .withColumns(
            {"sleep_id": try_parse(f"document.{DATE_PATH}", "date")} | measures
        )
        .select(*FILE_KEY, "landed_at", "sleep_id", *measures, reason.alias("reason"))
    )


def _parse_with_sentinel(text: Column) -> tuple[Column, Column]:
    """Parse a JSON document with a sentinel appended to detect trailing content.

    Spark's parser stops after the first value and ignores the rest. The sentinel, a hash of the
    text, is the second array element only if the text is exactly one JSON value.
    """
    sentinel = xxhash64(text)
    wrapped_json = concat(lit("["), text, lit(',{"end_mark":'), sentinel, lit("}]"))
    schema = f"array<struct<{DOCUMENT_SCHEMA}, end_mark bigint>>"
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = from_json(wrapped_json, schema, strict_options)
    return parsed.alias("parsed"), sentinel.alias("end_mark")

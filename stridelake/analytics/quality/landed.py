"""Profiling and checks that inspect landed input without ingesting it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    grouping,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from stridelake.schemas import (
    ACTIVITY_MESSAGES,
    FILE_KEY,
    NIGHT_KEY,
    SLEEP_FILES,
    SLEEP_MEASURES,
)
from stridelake.sources.messages import MESSAGE_KEY
from stridelake.sources.sleep_documents import parse_sleep_files
from stridelake.sources.store import Store

_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def profile_message_fields(messages: DataFrame) -> DataFrame:
    """Compute occurrence, file, null and distinct counts and min/max per message type and field.

    Failed files are included. A few fields account for nearly all occurrences, so counts are
    pre-aggregated by value and by file to avoid data skew.
    """
    field_keys = ["message_type", "field_name"]
    occurrences = (
        messages.filter(col("message_type").isNotNull())
        .select(*MESSAGE_KEY, "message_type", "fields")
        .distinct()
        .select(
            *FILE_KEY, "message_type", inline("fields").alias("field_name", "value")
        )
        .filter(col("field_name").isNotNull())
    )
    partial_counts = occurrences.groupingSets(
        [[*field_keys, "value"], [*field_keys, *FILE_KEY]],
        *field_keys,
        "value",
        *FILE_KEY
    ).agg(count("*").alias("times"), (grouping("value") == 0).alias("is_value"))

    is_value_group = col("is_value")
    value = col("value")
    value_count = when(is_value_group, col("times")).otherwise(0)
    return (
        partial_counts.withColumn(
            "number", when(value.rlike(_DECIMAL_PATTERN), value.cast("double"))
        )
        .groupBy(*field_keys)
        .agg(
            F.sum(value_count).alias("occurrences"),
            count_if(~is_value_group).alias("file_count"),
            F.sum(when(value.isNull(), value_count).otherwise(0)).alias("null_values"),
            count(value).alias("distinct_values"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
        )
    )


def sleep_revisions(sleep_files: DataFrame, sleep: DataFrame) -> DataFrame:
    """Return stored sleep measures that differ from the latest landed document for that night.

    Ingestion never updates a stored night, so these are the corrections it skips.
    """
    latest_document = max_by(
        struct("file_name", *SLEEP_MEASURES), struct("landed_at", "file_name")
    )
    landed = (
        parse_sleep_files(sleep_files)
        .groupBy(*NIGHT_KEY)
        .agg(latest_document.alias("landed"))
    )
    comparisons = [
        struct(
            lit(measure).alias("measure"),
            col(measure).cast("double").alias("stored_value"),
            col("landed")[measure].cast("double").alias("landed_value"),
        )
        for measure in SLEEP_MEASURES
    ]
    return (
        sleep.join(landed, NIGHT_KEY)
        .select(*NIGHT_KEY, inline(array(*comparisons)), "landed.file_name")
        .filter(~col("stored_value").eqNullSafe(col("landed_value")))
    )


def query_message_field_census(spark: SparkSession, store_dir: str) -> DataFrame:
    """Profile device message fields and their completeness to detect drift before ingestion."""
    return profile_message_fields(Store(spark, store_dir).read(ACTIVITY_MESSAGES))


def query_sleep_revisions(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return stored sleep measures that differ from the latest landed document."""
    store = Store(spark, store_dir).snapshot()
    return sleep_revisions(store.read(SLEEP_FILES), store.sleep)

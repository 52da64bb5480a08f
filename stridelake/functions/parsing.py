"""Parsers for raw landing data. Malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Spark's built-in casts are too permissive: they accept "1d" as a number and "2024" as a date.
_TYPE_PATTERNS = {
    "double": r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z",
    "date": r"\A(?!0000)\d{4}-\d\d-\d\d\z",
    "timestamp_ntz": r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z",
}


def try_parse(col_name: str, data_type: str) -> Column:
    """Parse a string column as "double", "date" or "timestamp_ntz", returning null if malformed."""
    return expr(
        f"if({col_name} RLIKE r'{_TYPE_PATTERNS[data_type]}', try_cast({col_name} AS {data_type}), NULL)"
    )


def safe_cast_numeric(col_name: str, data_type: str) -> Column:
    """Cast a double column to its storage type, "double" or "int".

    Non-finite and out-of-range values become null. Casting to "int" truncates the fraction.
    """
    return expr(
        f"if(abs({col_name}) < double('inf'), try_cast({col_name} AS {data_type}), NULL)"
    )

"""Date arithmetic on GMT ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofmonth,
    expr,
    floor,
    hour,
    minute,
    month,
    second,
    timestamp_add,
    to_date,
    trunc,
    unix_micros,
    year,
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_second(timestamp_col: str) -> Column:
    """Convert a timestamp column to whole seconds since the Unix epoch."""
    return (col(timestamp_col) - expr(_EPOCH)).cast("bigint")


def from_epoch_second(seconds: Column | str) -> Column:
    return timestamp_add("SECOND", seconds, expr(_EPOCH))


def to_gmt_ntz(timestamp: Column | str) -> Column:
    """Convert a time-zone-aware timestamp column to ``TIMESTAMP_NTZ`` in GMT."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(_EPOCH))


def start_date() -> Column:
    """Return the start date, to which an activity is attributed even if it runs past midnight."""
    return col("start_time_gmt").cast("date")


def week_start(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(to_date(date_col), "week")


def month_start(date_col: Column | str) -> Column:
    return trunc(to_date(date_col), "month")


def activity_id_from_timestamp(start_time: Column | str) -> Column:
    """Encode a start time as a yyyyMMddHHmmss integer.

    Built from the individual fields because ``date_format`` uses the session time zone and would
    shift a start time that falls in a daylight-saving gap.
    """
    activity_id = year(start_time).cast("bigint")
    for extract_field in (month, dayofmonth, hour, minute, second):
        activity_id = activity_id * 100 + extract_field(start_time)
    return activity_id


def day_from_activity_id(activity_id: Column) -> Column:
    """Extract the yyyyMMdd prefix of an activity id."""
    return floor(activity_id / 10**6)


def month_from_activity_id(activity_id: Column) -> Column:
    """Extract the yyyyMM prefix of an activity id."""
    return floor(activity_id / 10**8)

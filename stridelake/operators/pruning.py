"""Scan pruning for a large table that is joined to a smaller one.

A single-row aggregate over the smaller table gives bounds that are pushed down to the file scan.
These filters are conservative: the subsequent join determines the exact matches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count,
    lit,
    struct,
    when,
)

from stridelake.functions.dates import month_from_activity_id
from stridelake.operators.bloom import bloom_might_contain
from stridelake.operators.lookups import get_broadcast_threshold
from stridelake.schemas import ACTIVITY_KEY

# The partition column of the activity tables: the yyyyMM digits of activity_id.
MONTH = "activity_month"
# The activity's ``sport_group``, denormalised onto stored samples. Null if unknown at write time.
SPORT = "activity_sport"

# The sports that reports filter on.
_PARTITION_SPORTS = ("running", "cycling")
_BYTES_PER_KEY = 48


def sport_group() -> Column:
    return when(col("sport").isin(*_PARTITION_SPORTS), col("sport")).otherwise("other")


def bounds(column: Column | str) -> Column:
    """Aggregate a column to its minimum and maximum, for use with ``in_bounds``.

    Both are cast to strings, since Python would interpret a naive timestamp in the local time zone.
    """
    return array(F.min(column).cast("string"), F.max(column).cast("string"))


def in_bounds(column: str, data_type, min_max: list[str | None]) -> Column:
    return col(column).between(*[lit(bound).cast(data_type) for bound in min_max])


def in_range_of(other: DataFrame, column: str) -> Column:
    """Return a predicate that ``column`` lies between its minimum and maximum in ``other``."""
    return in_bounds(
        column, other.schema[column].dataType, other.agg(bounds(column)).first()[0]
    )


def activity_bounds(activities: DataFrame) -> Column:
    """Aggregate activities to their count, min and max id, months and, if present, sport groups."""
    ids = col("activity_id")
    sports = collect_set(sport_group()) if "sport" in activities.columns else lit(None)
    return struct(
        count(ids),
        F.min(ids),
        F.max(ids),
        collect_set(month_from_activity_id(ids)),
        sports,
    )


def prune_by_bounds(df: DataFrame, scan_bounds: tuple) -> DataFrame:
    """Filter out rows outside the bounds computed by ``activity_bounds``.

    Ids follow start times, and the store is partitioned by month and sorted by sport and id, so a
    report on one week of running reads about one week of running samples.
    """
    _, min_id, max_id, months, sports = scan_bounds
    if MONTH in df.columns:
        df = df.filter(col(MONTH).isin(months))
    if (
        SPORT in df.columns
        and sports is not None
        and len(sports) <= len(_PARTITION_SPORTS)
    ):
        df = df.filter(col(SPORT).isNull() | col(SPORT).isin(sports))
    return df.filter(col("activity_id").between(min_id, max_id))


def prune_by_activity_bounds(df: DataFrame, activities: DataFrame) -> DataFrame:
    """Filter out rows outside the months, id range or sports of ``activities``."""
    return prune_by_bounds(df, activities.agg(activity_bounds(activities)).first()[0])


def prune_by_activity_keys(df: DataFrame, activities: DataFrame) -> DataFrame:
    """Prune like ``prune_by_activity_bounds``, then filter by activity key ahead of a shuffle.

    The key filter is an exact semi join if the keys are small enough to broadcast. Otherwise it is
    a Bloom filter of bounded size, which allows a few false positives.
    """
    scan_bounds = activities.agg(activity_bounds(activities)).first()[0]
    pruned = prune_by_bounds(df, scan_bounds)
    activity_count = scan_bounds[0]
    if activity_count * _BYTES_PER_KEY <= get_broadcast_threshold(df.sparkSession):
        return pruned.join(
            broadcast(activities.select(*ACTIVITY_KEY)), ACTIVITY_KEY, "left_semi"
        )
    return pruned.filter(bloom_might_contain(activities, ACTIVITY_KEY, activity_count))

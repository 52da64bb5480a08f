"""Unit conversions and safe arithmetic that returns null or 0 where plain SQL would fail."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    regr_sxx,
    regr_sxy,
    regr_syy,
    signum,
    sqrt,
    when,
    zeroifnull,
)

KMH_PER_METRE_PER_SECOND = 3.6


def speed_kmh() -> Column:
    """Return a sample's speed in km/h."""
    return col("speed") * KMH_PER_METRE_PER_SECOND


def centimetres(metres_col: str) -> Column:
    """Convert metres to whole centimetres for exact differences, rounding half away from zero."""
    return signum(metres_col) * floor(F.abs(metres_col) * 100 + 0.5)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return when(denominator > 0, numerator / denominator)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to the given bounds, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group's values, treating nulls as 0."""
    return zeroifnull(F.sum(value))


def total_km() -> Column:
    """Sum the distance of a group of activities, in kilometres."""
    return sum_or_zero("distance_m") / 1000


def total_minutes() -> Column:
    """Sum the timer time of a group of activities, in minutes, excluding pauses."""
    return sum_or_zero("total_timer_time_s") / 60


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has multiple distinct values. Unlike a variance test, this is exact."""
    return F.min(value) < F.max(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Compute the Pearson correlation of non-null pairs, or null if either variance is zero."""
    return safe_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))

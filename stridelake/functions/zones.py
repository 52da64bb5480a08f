"""The five intensity zones, by heart rate and by speed."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    element_at,
    get,
    lit,
    when,
)

ZONES = (1, 2, 3, 4, 5)

# Default zones: the six heart-rate edges in bpm, the six speed edges in km/h, and each zone's
# load weight and display name.
HR_EDGES = (0, 153, 173, 188, 195, 204)
SPEED_EDGES_KMH = (0.0, 13.0, 16.0, 19.0, 21.0, 30.0)
WEIGHTS = (1, 2, 3, 4, 5)
ZONE_NAMES = ("Z1 - Endurance", "Z2 - Marathon", "Z3 - Seuil", "Z4 - VMA", "Z5 - Max")

MAX_HR = HR_EDGES[-1]
MAX_RUNNING_KMH = SPEED_EDGES_KMH[-1]


def hr_zone(
    bpm: Column, edges: Sequence[int] | Column = HR_EDGES, include_lowest: bool = True
) -> Column:
    """Return the zone for a heart rate, or null if out of range. Upper edges are inclusive.

    ``include_lowest`` controls whether zone 1 also includes its lower edge.
    """
    zone = when(bpm < edges[0] if include_lowest else bpm <= edges[0], None)
    for zone_number in ZONES:
        zone = zone.when(bpm <= edges[zone_number], zone_number)
    return zone


def speed_zone(
    kmh: Column, edges: Sequence[float] | Column = SPEED_EDGES_KMH
) -> Column:
    """Return the zone for a speed, or null if out of range. Lower edges are inclusive."""
    zone = when(kmh < edges[0], None)
    for zone_number in ZONES:
        zone = zone.when(kmh < edges[zone_number], zone_number)
    return zone


def zone_name(zone: Column) -> Column:
    return element_at(lit(list(ZONE_NAMES)), zone)


def load_points(include_lowest: bool = True) -> Column:
    """Return a sample's load points: its default weight (the zone number), or 0 if it has no zone.

    A sample represents one second, so 60 points equal one unit of load (zTRIMP). Jobs sum these
    integers and divide once, which keeps totals independent of how the rows are partitioned.
    """
    return coalesce(hr_zone(col("heart_rate"), include_lowest=include_lowest), lit(0))


def has_plausible_hr() -> Column:
    """Check that a sample's heart rate is neither a sensor dropout nor a spike."""
    return col("heart_rate").between(1, MAX_HR)


def is_running_speed(kmh: Column) -> Column:
    """Check that a speed is positive and below the maximum plausible running speed."""
    return (kmh > 0) & (kmh < MAX_RUNNING_KMH)


def _is_complete(values: Column, length: int) -> Column:
    non_null_count = array_size(array_compact(values))
    return (
        values.isNotNull() & (array_size(values) == length) & (non_null_count == length)
    )


def valid_edges(edges: Column) -> Column:
    """Check that an array has six non-null, strictly ascending edges. Never returns null."""
    is_valid = _is_complete(edges, len(ZONES) + 1)
    for zone_number in ZONES:
        is_valid &= get(edges, zone_number - 1) < get(edges, zone_number)
    return is_valid


def valid_weights(weights: Column) -> Column:
    """Check that an array has five non-null weights. Never returns null."""
    return _is_complete(weights, len(ZONES))


def or_default(array_col: str, default: Sequence[float]) -> Column:
    """Return an array column, falling back to ``default`` where it is null."""
    return coalesce(array_col, lit(list(default)))

"""Quantile bucketing of an id column into ranges with similar row counts, regardless of skew."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    expr,
    lit,
    percentile_approx,
    try_element_at,
    when,
)


def even_cuts(column: str, num_ranges: int) -> Column:
    """Aggregate a column to the ascending boundaries between ``num_ranges`` quantile ranges."""
    quantiles = expr(
        f"array({', '.join(f'{i / num_ranges}D' for i in range(1, num_ranges))})"
    )
    return array_distinct(
        percentile_approx(column, quantiles, max(10 * num_ranges, 10_000))
    )


def bucketize(column: str, boundaries: list[int]) -> Column:
    """Return a value's bucket index (the number of boundaries at or below it) by binary search."""
    boundary_array = expr(
        f"CAST(array({', '.join(map(str, boundaries))}) AS array<bigint>)"
    )
    steps = lit([2**bit for bit in range(len(boundaries).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        can_advance = try_element_at(boundary_array, index + step) <= col(column)
        return when(can_advance, index + step).otherwise(index)

    return aggregate(steps, lit(0), advance) if boundaries else lit(0)

"""Athlete zone profiles. Profiles are entered manually, so every array is validated before use."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, nullif, when

from stridelake.functions.zones import valid_edges, valid_weights

# Maps each profile array column to its validator and the requirement shown in rejection reasons.
_VALIDATION_RULES = {
    "hr_edges": (valid_edges, "six strictly ascending values"),
    "speed_edges_kmh": (valid_edges, "six strictly ascending values"),
    "weights": (valid_weights, "five values"),
}


def usable(name: str) -> Column:
    """Return the named profile column if valid, otherwise null so that the default applies."""
    is_valid, _ = _VALIDATION_RULES[name]
    return when(is_valid(col(name)), col(name)).alias(name)


def rejection_reason() -> Column:
    """Return an edit's validation errors, or null if each of its arrays is null or valid."""
    errors = [
        when(
            col(name).isNotNull() & ~is_valid(col(name)),
            f"{name} must be {requirement}",
        )
        for name, (is_valid, requirement) in _VALIDATION_RULES.items()
    ]
    return nullif(concat_ws("; ", *errors), lit(""))


def accepted_edits(edits: DataFrame) -> DataFrame:
    return edits.filter(rejection_reason().isNull())


def refused_edits(edits: DataFrame) -> DataFrame:
    """Return the distinct rejected edits, each with its ``reason``."""
    return (
        edits.withColumn("reason", rejection_reason())
        .filter(col("reason").isNotNull())
        .distinct()
    )

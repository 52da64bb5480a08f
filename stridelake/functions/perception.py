"""Training load adjustments based on the athlete's subjective workout ratings.

Factors are expressed in hundredths so that training stress can be summed as integers.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when

MIN_RPE, MAX_RPE = 1, 10

# Multipliers by rating of perceived exertion (RPE), as (inclusive upper bound, multiplier) pairs.
# Ratings above the last bound use TOP_RPE_MULTIPLIER.
RPE_MULTIPLIERS = ((4, 0.9), (6, 1.0), (8, 1.15))
TOP_RPE_MULTIPLIER = 1.3

# Feel ranges from 0 (bad) to 100 (good). A bad score adds the adjustment; a good one subtracts it.
BAD_FEEL_MAX = 30
GOOD_FEEL_MIN = 70
FEEL_ADJUSTMENT = 0.1


@dataclass(frozen=True)
class RatingRules:
    """Rules for interpreting stored ratings.

    ``rpe_scale`` is the stored value of one RPE point: 10 for watches that rate from 10 to 100.
    ``missing_rpe_multiplier`` applies to unrated workouts and defaults to the highest multiplier.
    """

    rpe_scale: int = 1
    missing_rpe_multiplier: float = TOP_RPE_MULTIPLIER


DEFAULT_RATING_RULES = RatingRules()


def ten_point_rpe() -> Column:
    """Normalize an activity's RPE to a 10-point scale, assuming values above 10 use 10-100."""
    rpe = col("workout_rpe")
    return when(rpe > MAX_RPE, rpe / 10).otherwise(rpe)


def _to_hundredths(factor: float) -> int:
    return round(factor * 100)


def rpe_hundredths(rpe: Column, rules: RatingRules = DEFAULT_RATING_RULES) -> Column:
    factor = when(rpe.isNull(), _to_hundredths(rules.missing_rpe_multiplier))
    for upper_bound, multiplier in RPE_MULTIPLIERS:
        factor = factor.when(
            rpe <= upper_bound * rules.rpe_scale, _to_hundredths(multiplier)
        )
    return factor.otherwise(_to_hundredths(TOP_RPE_MULTIPLIER))


def feel_hundredths(feel: Column) -> Column:
    adjustment = _to_hundredths(FEEL_ADJUSTMENT)
    return (
        when(feel <= BAD_FEEL_MAX, adjustment)
        .when(feel >= GOOD_FEEL_MIN, -adjustment)
        .otherwise(0)
    )

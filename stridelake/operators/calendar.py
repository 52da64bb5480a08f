"""Gap filling for sparse date series."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    lead,
    lit,
    make_dt_interval,
    posexplode,
    sequence,
    when,
)

from stridelake.schemas import ATHLETE_KEY


def fill_missing_dates(
    df: DataFrame,
    date_col: str,
    value_col: str,
    step_days: int = 1,
    through: date | None = None,
) -> DataFrame:
    """Add a row with ``value_col`` set to 0 for each date missing from an athlete's series.

    ``df`` must have one row per athlete and date, none after ``through``. The series runs from the
    athlete's first date to ``through``, or to their last date if it is omitted. Each row generates
    the missing dates that follow it, which avoids joining a calendar table.
    """
    next_date = lead(date_col).over(Window.partitionBy(*ATHLETE_KEY).orderBy(date_col))
    gap_end = coalesce(date_sub(next_date, 1), lit(through), col(date_col))
    dates = sequence(date_col, "until", make_dt_interval(lit(step_days)))
    return (
        df.withColumn("until", gap_end)
        .select(*ATHLETE_KEY, posexplode(dates).alias("idle_for", date_col), value_col)
        .withColumn(value_col, when(col("idle_for") == 0, col(value_col)).otherwise(0))
        .drop("idle_for")
    )

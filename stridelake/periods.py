"""Reporting periods. Dates are always passed in, never read from the system clock."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

# The default reporting date. It is fixed so that results are reproducible.
DEFAULT_AS_OF = date(2024, 3, 13)

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """An inclusive range of GMT dates."""

    first: date
    last: date

    def holds(self, timestamp_column: str) -> Column:
        """Return a range predicate for timestamps in the period, suitable for Parquet pushdown."""
        start = lit(self.first).cast("timestamp_ntz")
        end_exclusive = lit(self.last + ONE_DAY).cast("timestamp_ntz")
        return (col(timestamp_column) >= start) & (
            col(timestamp_column) < end_exclusive
        )


def week_of(day: date) -> Period:
    year, week, _ = day.isocalendar()
    return Period(
        date.fromisocalendar(year, week, 1), date.fromisocalendar(year, week, 7)
    )


def month_of(day: date) -> Period:
    year_offset, month = divmod(day.month, 12)
    return Period(
        date(day.year, day.month, 1),
        date(day.year + year_offset, month + 1, 1) - ONE_DAY,
    )


def year_to_date(day: date) -> Period:
    return Period(date(day.year, 1, 1), day)


DEFAULT_PERIOD = year_to_date(DEFAULT_AS_OF)


def preset_periods(as_of: date) -> dict[str, Period]:
    """Return the five dashboard periods. This week and month are not truncated at ``as_of``."""
    week, month = week_of(as_of), month_of(as_of)
    return {
        "this_week": week,
        "last_week": week_of(week.first - ONE_DAY),
        "this_month": month,
        "last_month": month_of(month.first - ONE_DAY),
        "year_to_date": year_to_date(as_of),
    }


def covering_period(periods: dict[str, Period]) -> Period:
    """Return the shortest period that covers all the given periods."""
    return Period(
        min(p.first for p in periods.values()), max(p.last for p in periods.values())
    )


def per_period(df: DataFrame, day: Column, periods: dict[str, Period]) -> DataFrame:
    """Explode rows by the periods containing ``day``, adding period, start_date and end_date."""
    period_structs = [
        struct(
            lit(name).alias("period"),
            lit(period.first).alias("start_date"),
            lit(period.last).alias("end_date"),
        )
        for name, period in periods.items()
    ]
    exploded = df.select("*", inline(array(*period_structs)))
    return exploded.filter(day.between(col("start_date"), col("end_date")))

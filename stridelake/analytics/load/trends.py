"""Daily and weekly training load trends.

Load is pre-aggregated by day, so each athlete's window partition has one row per calendar day
regardless of the number of activities.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    col,
    collect_list,
    count_if,
    floor,
    lag,
    lit,
    percentile_approx,
    pmod,
    row_number,
    sqrt,
    struct,
    unix_date,
    when,
)

from stridelake.analytics.load.zones import daily_points, with_load
from stridelake.analytics.selection import started
from stridelake.functions.dates import start_date, week_start
from stridelake.functions.numbers import safe_divide, sum_or_zero
from stridelake.operators.blocks import preceding_rows, so_far
from stridelake.operators.calendar import fill_missing_dates
from stridelake.periods import DEFAULT_AS_OF
from stridelake.schemas import ATHLETE_KEY
from stridelake.sources.folders import checkpoint
from stridelake.sources.store import Store

FITNESS_DAYS, FATIGUE_DAYS = 42, 7
ACUTE_DAYS, CHRONIC_DAYS = 7, 28

# Small enough that a decay factor raised to this power stays well within the range of a double.
_EWMA_BLOCK_DAYS = 512

# This number of quantiles and this sketch accuracy keep the percentile error below 0.011.
_PERCENTILE_STEPS = 100
_SKETCH_ACCURACY = 2000


def build_daily_load_series(
    activities: DataFrame, records: DataFrame, as_of: date
) -> DataFrame:
    """Return load ``points`` for every date from an athlete's first activity through ``as_of``."""
    training_days = daily_points(activities.filter(start_date() <= lit(as_of)), records)
    return fill_missing_dates(training_days, "load_date", "points", through=as_of)


def fitness_fatigue_form(
    activities: DataFrame, records: DataFrame, as_of: date
) -> DataFrame:
    """Compute fitness and fatigue as slow and fast exponential moving averages of daily load.

    ``form`` is the previous day's fitness minus its fatigue.
    """
    daily = build_daily_load_series(activities, records, as_of).withColumn(
        "daily_load", col("points") / 60
    )
    smoothed = _with_ewma(daily, {"fitness": FITNESS_DAYS, "fatigue": FATIGUE_DAYS})
    form = lag(col("fitness") - col("fatigue"), 1, 0.0).over(_daily_window())
    return smoothed.select(
        *ATHLETE_KEY,
        "load_date",
        "daily_load",
        "fitness",
        "fatigue",
        form.alias("form")
    )


def acute_chronic_load_ratio(
    activities: DataFrame, records: DataFrame, as_of: date
) -> DataFrame:
    """Compute the daily ratio of 7-day (acute) to 28-day (chronic) rolling mean load."""

    def rolling_mean_load(days: int) -> Column:
        return F.sum("points").over(_daily_window().rowsBetween(1 - days, 0)) / (
            60 * days
        )

    return (
        build_daily_load_series(activities, records, as_of)
        .withColumns(
            {
                "acute_load": rolling_mean_load(ACUTE_DAYS),
                "chronic_load": rolling_mean_load(CHRONIC_DAYS),
                "full_history": row_number().over(_daily_window()) >= CHRONIC_DAYS,
            }
        )
        .withColumn("load_ratio", safe_divide(col("acute_load"), col("chronic_load")))
        .select(
            *ATHLETE_KEY,
            "load_date",
            "acute_load",
            "chronic_load",
            "load_ratio",
            "full_history"
        )
    )


def weekly_monotony_strain(activities: DataFrame, records: DataFrame) -> DataFrame:
    """Compute weekly load, monotony (daily mean / standard deviation) and strain (their product).

    Rest days count as 0. The variance term uses exact integer arithmetic, so seven equal daily
    loads give exactly 0 and a null monotony.
    """
    points = col("points").cast("decimal(16, 0)")
    total = F.sum("points").cast("decimal(17, 0)")
    scaled_stddev = sqrt(7 * F.sum(points * points) - total * total)
    return (
        daily_points(activities, records)
        .groupBy(*ATHLETE_KEY, week_start("load_date").alias("week_start"))
        .agg(
            (F.sum("points") / 60).alias("weekly_load"),
            (7 - count_if(points > 0)).cast("int").alias("rest_days"),
            safe_divide(F.sum("points"), scaled_stddev).alias("monotony"),
        )
        .withColumn("strain", col("weekly_load") * col("monotony"))
    )


def approx_weekly_load_percentile(
    activities: DataFrame, records: DataFrame
) -> DataFrame:
    """Estimate the fraction of a week's active athletes with a load at or below each athlete's.

    Exact ranking would sort all of a week's athletes in one task. Instead, a mergeable quantile
    sketch gives each week's quantiles, and an athlete's percentile is the fraction of those at or
    below their load.
    """
    weekly = checkpoint(
        with_load(started(activities), records)
        .groupBy(*ATHLETE_KEY, week_start("start_time_gmt").alias("week_start"))
        .agg((sum_or_zero("points") / 60).alias("weekly_load"))
    )
    probabilities = [
        step / _PERCENTILE_STEPS for step in range(1, _PERCENTILE_STEPS + 1)
    ]
    quantiles = weekly.groupBy("week_start").agg(
        percentile_approx("weekly_load", probabilities, _SKETCH_ACCURACY).alias("cuts")
    )
    quantile_rank = array_size(F.filter("cuts", lambda q: q <= col("weekly_load")))
    # Safe to broadcast: one row under 1 kB per week (5 MB per century) regardless of athlete count.
    return weekly.join(broadcast(quantiles), "week_start").select(
        *weekly.columns, (quantile_rank / _PERCENTILE_STEPS).alias("load_percentile")
    )


def _daily_window(*partition_cols: str) -> WindowSpec:
    return Window.partitionBy(*ATHLETE_KEY, *partition_cols).orderBy("load_date")


def _with_ewma(daily: DataFrame, time_constants: dict[str, int]) -> DataFrame:
    """Add one exponentially weighted moving average per time constant to a gap-free daily series.

    The recurrence ``mean[t] = mean[t-1] + (daily_load[t] - mean[t-1]) / time_constant`` is computed
    as a running sum of loads that are scaled up by their day offset and scaled back down afterwards.
    The scale factor would overflow over a long history, so it resets in each block (``era``), and
    the final values of previous blocks are decayed and added. No history is truncated.
    """
    day = unix_date("load_date")
    offset = col("offset")
    decays = {name: 1 - 1 / constant for name, constant in time_constants.items()}

    def compute_block_ewma(name: str) -> Column:
        scaled = col("daily_load") * F.pow(decays[name], -offset) / time_constants[name]
        return F.sum(scaled).over(so_far(_daily_window("era"))) * F.pow(
            decays[name], offset
        )

    def add_previous_blocks(name: str) -> Column:
        return aggregate(
            "closings",
            col(name),
            lambda acc, block: acc
            + block[name] * F.pow(decays[name], day - block["day"]),
        )

    block_end_state = when(
        offset == _EWMA_BLOCK_DAYS - 1, struct(day.alias("day"), *decays)
    )
    return (
        daily.withColumns(
            {
                "era": floor(day / _EWMA_BLOCK_DAYS),
                "offset": pmod(day, _EWMA_BLOCK_DAYS),
            }
        )
        .withColumns({name: compute_block_ewma(name) for name in decays})
        .withColumn(
            "closings",
            collect_list(block_end_state).over(preceding_rows(_daily_window())),
        )
        .withColumns({name: add_previous_blocks(name) for name in decays})
    )


def query_fitness_fatigue_form(
    spark: SparkSession, store_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each athlete's daily fitness, fatigue and form."""
    store = Store(spark, store_dir).snapshot()
    return fitness_fatigue_form(store.activities, store.records, as_of)


def query_acute_chronic_load_ratio(
    spark: SparkSession, store_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the ratio of 7-day to 28-day mean load, to detect sudden overload."""
    store = Store(spark, store_dir).snapshot()
    return acute_chronic_load_ratio(store.activities, store.records, as_of)


def query_weekly_monotony_strain(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return weekly load, monotony and strain, to identify weeks that lack easy days."""
    store = Store(spark, store_dir).snapshot()
    return weekly_monotony_strain(store.activities, store.records)


def query_approx_weekly_load_percentile(
    spark: SparkSession, store_dir: str
) -> DataFrame:
    """Return each athlete's approximate load percentile among all who trained that week."""
    store = Store(spark, store_dir).snapshot()
    return approx_weekly_load_percentile(store.activities, store.records)

"""The relationship between training load and subsequent overnight recovery."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    exp,
    explode,
    lit,
    min_by,
    regr_intercept,
    regr_slope,
    struct,
    when,
    zeroifnull,
)

from stridelake.analytics.load.stress import (
    ATHLETE_DAY_KEYS,
    score_activities,
    total_stress_score,
)
from stridelake.analytics.load.zones import daily_points
from stridelake.analytics.recovery.nights import preceding_days_window
from stridelake.analytics.selection import started
from stridelake.functions.numbers import correlation, has_multiple_values
from stridelake.schemas import ATHLETE_KEY, NIGHT_KEY
from stridelake.sources.store import Store

RECOVERY_MEASURES = ["avg_overnight_hrv", "resting_heart_rate", "overall_score"]
LAGS_DAYS = [1, 2, 3]
MIN_PAIRS = 3

TIME_CONSTANTS_DAYS = range(1, 15)
LOAD_LOOKBACK_DAYS = 28
MIN_FITTED_NIGHTS = 14
_R_SQUARED_TOLERANCE = 1e-9


def daily_stress_and_recovery(
    activities: DataFrame, records: DataFrame, sleep: DataFrame
) -> DataFrame:
    """Full outer join each day's training stress with the following night's recovery metrics.

    ``hrv_change`` is that night's HRV minus the previous night's.
    """
    scored = score_activities(started(activities), records)
    daily_stress = scored.groupBy(*ATHLETE_DAY_KEYS).agg(
        total_stress_score().alias("daily_stress_score")
    )
    previous_hrv = F.max("avg_overnight_hrv").over(preceding_days_window("sleep_id", 1))
    nights = sleep.select(
        *ATHLETE_KEY,
        date_sub("sleep_id", 1).alias("activity_date"),
        "total_sleep_seconds",
        "overall_score",
        "avg_overnight_hrv",
        "resting_heart_rate",
        (col("avg_overnight_hrv") - previous_hrv).alias("hrv_change"),
    )
    return daily_stress.join(nights, ATHLETE_DAY_KEYS, "full")


def load_recovery_correlation(
    activities: DataFrame, records: DataFrame, sleep: DataFrame
) -> DataFrame:
    """Compute the lagged correlation of load and recovery per athlete, measure and lag in days.

    Rest days count as a load of 0.
    """
    pairs = (
        sleep.withColumn("lag_days", explode(lit(LAGS_DAYS)))
        .withColumn("load_date", date_sub("sleep_id", "lag_days"))
        .join(daily_points(activities, records), [*ATHLETE_KEY, "load_date"], "left")
        .unpivot(
            [*ATHLETE_KEY, "lag_days", "points"], RECOVERY_MEASURES, "measure", "value"
        )
        .withColumn("load", when(col("value").isNotNull(), zeroifnull("points")))
    )
    is_defined = (
        (count("value") >= MIN_PAIRS)
        & has_multiple_values("value")
        & has_multiple_values("load")
    )
    return pairs.groupBy(*ATHLETE_KEY, "measure", "lag_days").agg(
        count("value").alias("pairs"),
        when(is_defined, correlation("load", "value")).alias("correlation"),
    )


def nights_with_past_load(
    activities: DataFrame, records: DataFrame, sleep: DataFrame
) -> DataFrame:
    """Collect the prior four weeks of daily loads into ``past_load`` for each night with HRV."""
    daily_loads = daily_points(activities, records).filter(col("points") > 0)
    nights = sleep.select(*NIGHT_KEY, "avg_overnight_hrv").dropna()
    load_entry = when(col("points").isNotNull(), struct("load_date", "points"))
    return (
        nights.unionByName(daily_loads, allowMissingColumns=True)
        .withColumn("day", coalesce("sleep_id", "load_date"))
        .withColumn(
            "past_load",
            collect_list(load_entry).over(
                preceding_days_window("day", LOAD_LOOKBACK_DAYS)
            ),
        )
        .filter(col("sleep_id").isNotNull())
        .select(*nights.columns, "past_load")
    )


def decayed_load(tau_days: Column) -> Column:
    """Sum a night's ``past_load`` with exponential decay, giving the previous day full weight."""

    def add_decayed_load(acc: Column, load_entry: Column) -> Column:
        age_days = datediff("sleep_id", load_entry["load_date"]) - 1
        return acc + load_entry["points"] / 60 * exp(-age_days / tau_days)

    return aggregate("past_load", lit(0.0), add_decayed_load)


def fit_recovery_time_constant(
    activities: DataFrame, records: DataFrame, sleep: DataFrame
) -> DataFrame:
    """Fit the load decay time constant and regression that best explain each athlete's HRV.

    For each candidate, the load of the four weeks before a night is decayed exponentially and
    overnight HRV is regressed on the sum. Ties for the best R-squared go to the shortest candidate.
    """
    fits = (
        nights_with_past_load(activities, records, sleep)
        .withColumnRenamed("avg_overnight_hrv", "hrv")
        .withColumn("tau_days", explode(lit(list(TIME_CONSTANTS_DAYS))))
        .withColumn("carried", decayed_load(col("tau_days")))
        .groupBy(*ATHLETE_KEY, "tau_days")
        .agg(
            count("*").alias("nights"),
            regr_slope("hrv", "carried").alias("slope"),
            regr_intercept("hrv", "carried").alias("intercept"),
            (correlation("carried", "hrv") ** 2).alias("r_squared"),
            (has_multiple_values("carried") & has_multiple_values("hrv")).alias(
                "is_fitted"
            ),
        )
        .filter(col("is_fitted") & (col("nights") >= MIN_FITTED_NIGHTS))
    )
    max_r_squared = F.max("r_squared").over(Window.partitionBy(*ATHLETE_KEY))
    fit = struct("nights", "tau_days", "slope", "intercept", "r_squared")
    return (
        fits.withColumn(
            "is_best", col("r_squared") >= max_r_squared - _R_SQUARED_TOLERANCE
        )
        .filter("is_best")
        .groupBy(*ATHLETE_KEY)
        .agg(min_by(fit, "tau_days").alias("fit"))
        .select(*ATHLETE_KEY, "fit.*")
    )


def query_daily_stress_and_recovery(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return daily training stress with the following night's sleep, HRV and resting heart rate."""
    store = Store(spark, store_dir).snapshot()
    return daily_stress_and_recovery(store.activities, store.records, store.sleep)


def query_load_recovery_correlation(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return lagged correlations between each athlete's training load and recovery metrics."""
    store = Store(spark, store_dir).snapshot()
    return load_recovery_correlation(store.activities, store.records, store.sleep)


def query_fit_recovery_time_constant(spark: SparkSession, store_dir: str) -> DataFrame:
    """Fit the decay time constant, in days, of load's effect on each athlete's overnight HRV."""
    store = Store(spark, store_dir).snapshot()
    return fit_recovery_time_constant(store.activities, store.records, store.sleep)

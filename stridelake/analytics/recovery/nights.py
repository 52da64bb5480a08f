"""Weekly sleep summaries and per-athlete baselines of nightly recovery metrics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    stddev_samp,
    try_divide,
    unix_date,
    when,
)

from stridelake.functions.dates import week_start
from stridelake.schemas import ATHLETE_KEY, NIGHT_KEY
from stridelake.sources.store import Store

BASELINE_DAYS = 28
MIN_BASELINE_NIGHTS = 7
SLEEP_STAGES = ("deep", "light", "rem")


def preceding_days_window(date_col: str, days: int) -> WindowSpec:
    """Return a per-athlete window over the ``days`` calendar days before the current row's date."""
    return (
        Window.partitionBy(*ATHLETE_KEY)
        .orderBy(unix_date(date_col))
        .rangeBetween(-days, -1)
    )


def total_sleep_stage_seconds() -> Column:
    """Sum a night's deep, light and REM sleep seconds; null if any stage is null."""
    deep, light, rem = (
        col(f"{stage}_sleep_seconds").cast("bigint") for stage in SLEEP_STAGES
    )
    return deep + light + rem


def weekly_sleep_summary(sleep: DataFrame) -> DataFrame:
    """Average sleep metrics per athlete and week. Stage shares use only nights with all stages."""

    def stage_share(stage: str) -> Column:
        seconds = when(
            total_sleep_stage_seconds().isNotNull(), col(f"{stage}_sleep_seconds")
        )
        return try_divide(F.sum(seconds), F.sum(total_sleep_stage_seconds())).alias(
            f"{stage}_share"
        )

    return sleep.groupBy(*ATHLETE_KEY, week_start("sleep_id").alias("week_start")).agg(
        count("*").alias("nights"),
        (avg("total_sleep_seconds") / 3600).alias("avg_sleep_hours"),
        avg("overall_score").alias("avg_score"),
        avg("avg_sleep_stress").alias("avg_stress"),
        avg("avg_overnight_hrv").alias("avg_hrv"),
        avg("resting_heart_rate").alias("avg_resting_hr"),
        *map(stage_share, SLEEP_STAGES),
    )


def baseline_columns() -> list[Column]:
    """Return count, mean and z-score of HRV and resting heart rate over the prior four weeks."""
    baseline_window = preceding_days_window("sleep_id", BASELINE_DAYS)
    columns = []
    for prefix, measure in (
        ("hrv", "avg_overnight_hrv"),
        ("rhr", "resting_heart_rate"),
    ):
        night_count = count(measure).over(baseline_window)
        baseline = when(
            night_count >= MIN_BASELINE_NIGHTS, avg(measure).over(baseline_window)
        )
        z_score = try_divide(
            col(measure) - baseline, stddev_samp(measure).over(baseline_window)
        )
        columns += [
            night_count.cast("int").alias(f"{prefix}_nights"),
            baseline.alias(f"{prefix}_baseline"),
            z_score.alias(f"{prefix}_z"),
        ]
    return columns


def recovery_baselines(sleep: DataFrame) -> DataFrame:
    """Compare each night with the athlete's rolling baseline, using only earlier nights."""
    return sleep.select(*NIGHT_KEY, *baseline_columns())


def query_weekly_sleep_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return weekly sleep duration, stage shares and recovery metrics per athlete."""
    return weekly_sleep_summary(Store(spark, store_dir).sleep)


def query_recovery_baselines(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compare each night's HRV and resting heart rate with the athlete's rolling baseline."""
    return recovery_baselines(Store(spark, store_dir).sleep)

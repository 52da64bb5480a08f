"""Approximate aggregations using mergeable sketches, whose size does not grow with group size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    sequence,
    when,
)

from stridelake.analytics.selection import started
from stridelake.functions.dates import start_date
from stridelake.schemas import ACTIVITY_KEY, ATHLETE_KEY
from stridelake.sources.store import Store

ACTIVE_WINDOWS_DAYS = [1, 7, 28]
MEASURES = ("heart_rate", "speed", "power", "cadence")
PERCENTILES = [5, 25, 50, 75, 95]

# 2^14 registers give a standard error of 0.8 percent.
_HLL_PRECISION = 14
# This sketch size keeps the rank error within 0.3 percent at 99 percent confidence.
_QUANTILE_SKETCH_SIZE = 1000


def approx_active_athletes(activities: DataFrame) -> DataFrame:
    """Count sessions and estimate distinct athletes over each training date's trailing windows.

    One HyperLogLog sketch of athlete IDs is built per day, and each window merges its daily sketches.
    """
    daily_sketches = (
        started(activities)
        .groupBy(start_date().alias("day"))
        .agg(
            count("*").alias("sessions"),
            hll_sketch_agg("athlete_id", _HLL_PRECISION).alias("athletes"),
        )
    )
    return (
        daily_sketches.withColumn("window_days", explode(lit(ACTIVE_WINDOWS_DAYS)))
        .withColumn("age", explode(sequence(lit(0), col("window_days") - 1)))
        .groupBy(date_add("day", "age").alias("activity_date"), "window_days")
        .agg(
            F.sum("sessions").alias("sessions"),
            hll_sketch_estimate(hll_union_agg("athletes")).alias("active_athletes"),
            (F.min("age") == 0).alias("is_training_date"),
        )
        .filter("is_training_date")
        .drop("is_training_date")
    )


def approx_sample_quantiles(activities: DataFrame, records: DataFrame) -> DataFrame:
    """Estimate percentiles of each sensor's positive values per athlete and sport.

    Samples are aggregated map-side into per-activity KLL sketches. Only those are joined and merged.
    """
    positive_values = {
        name: when(col(name) > 0, col(name).cast("double")) for name in MEASURES
    }
    activity_sketches = records.groupBy(*ACTIVITY_KEY).agg(
        *[
            kll_sketch_agg_double(value, _QUANTILE_SKETCH_SIZE).alias(name)
            for name, value in positive_values.items()
        ]
    )
    group_cols = [*ATHLETE_KEY, "sport", "measure"]
    sample_count = kll_sketch_get_n_double("sketch")
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit([p / 100 for p in PERCENTILES])
    )
    return (
        activity_sketches.join(
            activities.filter(col("sport").isNotNull()), ACTIVITY_KEY
        )
        .unpivot([*ATHLETE_KEY, "sport"], MEASURES, "measure", "sketch")
        .filter(sample_count > 0)
        .groupBy(*group_cols)
        .agg(kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .select(
            *group_cols,
            sample_count.alias("samples"),
            posexplode(estimates).alias("pos", "estimate")
        )
        .select(
            *group_cols,
            lit(PERCENTILES)[col("pos")].alias("pct"),
            "samples",
            "estimate"
        )
    )


def query_approx_active_athletes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Estimate the number of athletes who trained in the last day, week and four weeks."""
    return approx_active_athletes(Store(spark, store_dir).activities)


def query_approx_sample_quantiles(spark: SparkSession, store_dir: str) -> DataFrame:
    """Estimate percentiles of each sensor per athlete and sport, as a guide to setting zones."""
    store = Store(spark, store_dir).snapshot()
    return approx_sample_quantiles(store.activities, store.records)

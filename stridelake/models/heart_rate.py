"""Impute heart rate during dropouts and spikes using a run's other sensors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    least,
    lit,
    log1p,
    try_divide,
    when,
    zeroifnull,
)

from stridelake.analytics.selection import filter_runs
from stridelake.functions.numbers import clamp, speed_kmh
from stridelake.functions.zones import MAX_HR, MAX_RUNNING_KMH, has_plausible_hr
from stridelake.models.holdout import (
    Predictions,
    build_error_report,
    is_test_day,
    split_by_day,
)
from stridelake.models.regression import fit_personal_model
from stridelake.operators.blocks import BLOCK, join_block_summaries
from stridelake.operators.lookups import left_join_salted
from stridelake.operators.pruning import prune_by_activity_keys
from stridelake.operators.timeline import assign_file_order_blocks
from stridelake.schemas import ACTIVITY_KEY, ATHLETE_KEY
from stridelake.sources.folders import new_scratch_path, materialize_parquet
from stridelake.sources.store import Store

# Heart rate rises to steady state with roughly this time constant, then drifts up slowly.
_ONSET_SECONDS = 40
_DRIFT_UNTIL_SECONDS = 2 * 3600
# Default elapsed time for samples without a timestamp.
_USUAL_ELAPSED_SECONDS = 600


def impute_heart_rate(activities: DataFrame, records: DataFrame) -> Predictions:
    """Predict heart rate for every running sample with a non-null speed.

    Each runner's heart rate is regressed on current speed, the run's mean speed and elapsed time.
    Mean speed is a proxy for sustained effort, which heart rate follows with a lag.
    """
    speed_records = prune_by_activity_keys(records, filter_runs(activities)).filter(
        col("speed").isNotNull()
    )
    readings = speed_records.select(
        *ACTIVITY_KEY, "record_number", "timestamp", "speed", "heart_rate"
    )
    samples = assign_file_order_blocks(readings)
    plausible_kmh = when(speed_kmh().between(0, MAX_RUNNING_KMH), speed_kmh())
    block_summaries = _aggregate_run_blocks(
        samples.withColumn("kmh", plausible_kmh), activities
    )
    # Training and prediction both need this join, so materialize it to shuffle only once.
    run_samples = join_block_summaries(samples, block_summaries, ACTIVITY_KEY)
    run_samples = materialize_parquet(
        run_samples, new_scratch_path(records.sparkSession, "run-samples")
    )

    elapsed = (col("timestamp") - col("run_start")).cast("bigint")
    elapsed = coalesce(elapsed, lit(_USUAL_ELAPSED_SECONDS))
    features = [
        coalesce(plausible_kmh, "run_kmh"),
        col("run_kmh"),
        exp(-elapsed / _ONSET_SECONDS),
        log1p(least(elapsed, lit(_DRIFT_UNTIL_SECONDS)) / _USUAL_ELAPSED_SECONDS),
    ]
    train_df = run_samples.filter(has_plausible_hr() & ~is_test_day())
    model = fit_personal_model(train_df, col("heart_rate"), features, borrowed_rows=100)
    predictions = left_join_salted(
        run_samples, model.personal, ATHLETE_KEY, F.hash("activity_id", BLOCK)
    ).select(
        *ACTIVITY_KEY,
        "record_number",
        split_by_day(has_plausible_hr()).alias("subset"),
        "heart_rate",
        clamp(model.prediction(), 1, MAX_HR).alias("predicted_hr"),
    )
    # Materialize the predictions so that the report does not shuffle the samples again.
    predictions = materialize_parquet(
        predictions, new_scratch_path(predictions.sparkSession, "heart-rate")
    )
    baseline = lit(model.mean_label)
    return Predictions(
        predictions,
        build_error_report(predictions, "heart_rate", "predicted_hr", baseline),
    )


def _aggregate_run_blocks(samples: DataFrame, activities: DataFrame) -> DataFrame:
    """Return one row per block of a run, with the whole run's mean speed and first timestamp."""
    run_window = Window.partitionBy(*ACTIVITY_KEY)
    run_kmh = try_divide(
        F.sum("kmh").over(run_window), F.sum("readings").over(run_window)
    )
    return (
        samples.groupBy(*ACTIVITY_KEY, BLOCK)
        .agg(
            F.sum("kmh").alias("kmh"),
            count("kmh").alias("readings"),
            F.min("timestamp").alias("opens"),
        )
        .join(filter_runs(activities), ACTIVITY_KEY)
        .select(
            *ACTIVITY_KEY,
            BLOCK,
            "start_time_gmt",
            zeroifnull(run_kmh).alias("run_kmh"),
            F.min("opens").over(run_window).alias("run_start"),
        )
    )


def query_impute_heart_rate(spark: SparkSession, store_dir: str) -> DataFrame:
    """Predict heart rate for running samples from other sensors, to replace dropouts and spikes."""
    store = Store(spark, store_dir).snapshot()
    return impute_heart_rate(store.activities, store.records).reported("heart rate")

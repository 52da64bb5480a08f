"""Forecast overnight heart-rate variability (HRV) from prior training load and HRV."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    log1p,
    nanvl,
    when,
    zeroifnull,
)

from stridelake.analytics.recovery.nights import preceding_days_window
from stridelake.analytics.recovery.response import decayed_load, nights_with_past_load
from stridelake.functions.numbers import clamp, safe_divide
from stridelake.models.holdout import (
    TEST,
    TRAIN,
    Predictions,
    build_error_report,
    in_subset,
    train_mean,
)
from stridelake.models.regression import fit_personal_model
from stridelake.periods import DEFAULT_AS_OF, month_of
from stridelake.schemas import ATHLETE_KEY, NIGHT_KEY
from stridelake.sources.folders import checkpoint
from stridelake.sources.store import Store

HRV = "avg_overnight_hrv"

_RECENT_NIGHTS_DAYS = (1, 3, 7)
_LOAD_DECAY_DAYS = (2, 7)

# Clamp deviations to this fraction of the mean so that a single outlier cannot distort the model.
_MAX_DEVIATION = 0.5


def predict_overnight_hrv(
    sleep: DataFrame, activities: DataFrame, records: DataFrame, test_start_date: date
) -> Predictions:
    """Predict HRV for every night with an HRV value, training on nights before ``test_start_date``.

    The label is the night's relative deviation from the athlete's mean HRV. The features are the
    deviations of recent HRV and load from their means, and only look at earlier dates.
    """
    subset = when(col("sleep_id") < lit(test_start_date), TRAIN).otherwise(TEST)
    baseline = col("baseline_hrv")

    def athlete_train_mean(value: Column) -> Column:
        return avg(when(in_subset(TRAIN), value)).over(Window.partitionBy(*ATHLETE_KEY))

    def load_deviation(days: int) -> Column:
        log_load = log1p(decayed_load(lit(days)))
        return log_load - athlete_train_mean(log_load)

    def hrv_deviation(hrv: Column) -> Column:
        deviation = nanvl(safe_divide(hrv, baseline) - 1, lit(0.0))
        return zeroifnull(clamp(deviation, -_MAX_DEVIATION, _MAX_DEVIATION))

    load_cols = {f"load_{days}": load_deviation(days) for days in _LOAD_DECAY_DAYS}
    hrv_cols = {
        f"hrv_{n}": avg(HRV).over(preceding_days_window("sleep_id", n))
        for n in _RECENT_NIGHTS_DAYS
    }
    global_mean = train_mean(sleep.withColumn("subset", subset), HRV)
    nights_df = checkpoint(
        nights_with_past_load(activities, records, sleep)
        .withColumn("subset", subset)
        .withColumn("baseline_hrv", coalesce(athlete_train_mean(col(HRV)), global_mean))
        .withColumns(load_cols | hrv_cols)
        .drop("past_load")
    )
    features = [zeroifnull(name) for name in load_cols] + [
        hrv_deviation(col(name)) for name in hrv_cols
    ]
    train_df = nights_df.filter(in_subset(TRAIN))
    model = fit_personal_model(
        train_df, hrv_deviation(col(HRV)), features, borrowed_rows=100
    )
    reference_hrv = coalesce(baseline, *hrv_cols, lit(0.0))
    predicted = reference_hrv * (
        1 + clamp(model.prediction(), -_MAX_DEVIATION, _MAX_DEVIATION)
    )
    predictions_df = nights_df.join(model.personal, ATHLETE_KEY, "left").select(
        *NIGHT_KEY, "subset", HRV, baseline, predicted.alias("predicted_hrv")
    )
    return Predictions(
        predictions_df,
        build_error_report(predictions_df, HRV, "predicted_hrv", baseline),
    )


def query_predict_overnight_hrv(
    spark: SparkSession, store_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast each night's HRV, using nights from the ``as_of`` month onwards as the test set."""
    store = Store(spark, store_dir).snapshot()
    test_start_date = month_of(as_of).first
    forecast = predict_overnight_hrv(
        store.sleep, store.activities, store.records, test_start_date
    )
    return forecast.reported("overnight HRV")

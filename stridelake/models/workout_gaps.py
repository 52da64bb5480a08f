"""Impute missing workout attributes: perceived exertion (RPE), training load and sport."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    least,
    lit,
    log,
    stddev_pop,
    when,
)

from stridelake.functions.numbers import clamp, safe_divide
from stridelake.functions.perception import MAX_RPE, MIN_RPE, ten_point_rpe
from stridelake.functions.zones import WEIGHTS, has_plausible_hr, load_points
from stridelake.models.holdout import (
    TEST,
    TRAIN,
    Predictions,
    build_error_report,
    in_subset,
    split_by_day,
    train_mean,
)
from stridelake.models.regression import fit_personal_model, optional
from stridelake.operators.lookups import with_athlete_columns
from stridelake.schemas import ACTIVITY_KEY, ATHLETE_KEY
from stridelake.sources.folders import checkpoint
from stridelake.sources.store import Store

SPORT_CLASSES = ["running", "cycling", "training", "walking", "hiking", "swimming"]

# Higher speeds are implausible for any of these sports and are treated as sensor faults.
_TOP_SPEED = 30

_SPORT_FEATURES = (
    "mean_speed",
    "speed_swing",
    "mean_cadence",
    "mean_power",
    "mean_bpm",
    "altitude_share",
)


def summarise_sensors(records: DataFrame) -> DataFrame:
    """Aggregate sensor samples into summary statistics per activity."""
    speed = when(col("speed").between(0, _TOP_SPEED), col("speed"))
    bpm = when(has_plausible_hr(), col("heart_rate"))
    return records.groupBy(*ACTIVITY_KEY).agg(
        count("*").alias("samples"),
        avg(speed).alias("mean_speed"),
        safe_divide(stddev_pop(speed), avg(speed)).alias("speed_swing"),
        avg("cadence").alias("mean_cadence"),
        avg("power").alias("mean_power"),
        (count("altitude") / count("*")).alias("altitude_share"),
        avg(bpm).alias("mean_bpm"),
        stddev_pop(bpm).alias("bpm_swing"),
        when(count("heart_rate") > 0, F.sum(load_points())).alias("points"),
    )


def predict_missing_rpe(activities: DataFrame, records: DataFrame) -> Predictions:
    """Predict RPE for every activity from its heart rate, pacing, duration and feel."""
    is_rated = col("workout_rpe").between(MIN_RPE, MAX_RPE)
    features_df = _build_activity_features(activities, records, is_rated)
    features = [
        *optional(clamp(coalesce("avg_hr", "mean_bpm"), 60, 220), usual=150),
        *optional(clamp(col("max_hr"), 60, 220), usual=170),
        *optional(col("bpm_swing"), usual=12),
        *_effort_features(),
    ]
    train_df = features_df.filter(in_subset(TRAIN))
    model = fit_personal_model(train_df, col("workout_rpe"), features, borrowed_rows=30)
    predictions_df = with_athlete_columns(features_df, model.personal).select(
        *ACTIVITY_KEY,
        "subset",
        "workout_rpe",
        clamp(model.prediction(), MIN_RPE, MAX_RPE).alias("predicted_rpe"),
    )
    baseline = lit(model.mean_label)
    return Predictions(
        predictions_df,
        build_error_report(predictions_df, "workout_rpe", "predicted_rpe", baseline),
    )


def estimate_missing_load(activities: DataFrame, records: DataFrame) -> Predictions:
    """Estimate the training load of every activity without heart-rate features.

    Load is the sample count times the mean zone weight, and only the weight is modelled. For an
    activity without samples, the count is imputed from its duration and the athlete's sample rate.
    """
    features_df = _build_activity_features(
        activities, records, col("points").isNotNull()
    )
    features_df = features_df.withColumn("ztrimp", col("points") / 60)
    sport = col("sport")
    features = [
        *optional(clamp(ten_point_rpe(), MIN_RPE, MAX_RPE), usual=5),
        *optional(when(sport == "running", col("mean_speed")), usual=3.5),
        sport.eqNullSafe("walking").cast("double"),
        *_effort_features(),
    ]
    mean_weight = col("points") / col("samples")
    train_df = features_df.filter(in_subset(TRAIN))
    model = fit_personal_model(train_df, mean_weight, features, borrowed_rows=15)

    seconds = clamp(col("total_timer_time_s"), 0, 2**31)
    rates_df = (
        features_df.filter(col("samples").isNotNull() & (seconds > 0))
        .groupBy(*ATHLETE_KEY)
        .agg((F.sum("samples") / F.sum(seconds)).alias("sample_rate"))
    )
    sample_count = coalesce("samples", seconds * least("sample_rate", lit(1.0)), lit(0))
    predicted = (
        clamp(model.prediction(), min(WEIGHTS), max(WEIGHTS)) * sample_count / 60
    )
    predictions_df = with_athlete_columns(
        features_df, model.personal.join(rates_df, ATHLETE_KEY, "full")
    ).select(*ACTIVITY_KEY, "subset", "ztrimp", predicted.alias("predicted_ztrimp"))
    baseline = train_mean(features_df, "ztrimp")
    return Predictions(
        predictions_df,
        build_error_report(predictions_df, "ztrimp", "predicted_ztrimp", baseline),
    )


def classify_sport(activities: DataFrame, records: DataFrame) -> Predictions:
    """Classify the sport of every recorded activity with a random forest on sensor features only.

    Missing sensor data is informative, so it is encoded as -1 rather than imputed.
    """
    classes = lit(SPORT_CLASSES)
    # Round so that floating-point summation order cannot change a tree split.
    feature_cols = [coalesce(F.round(name, 4), lit(-1.0)) for name in _SPORT_FEATURES]
    features_df = (
        _build_activity_features(activities, records, col("sport").isin(SPORT_CLASSES))
        .filter(col("samples").isNotNull())
        .withColumn("features", array_to_vector(array(*feature_cols)))
        .withColumn("label", array_position(classes, col("sport")) - 1)
    )
    train_df = features_df.filter(in_subset(TRAIN))
    if train_df.isEmpty():
        classified_df = features_df.withColumn("prediction", lit(0))
    else:
        # Bootstrapping would depend on partitioning, so trees differ only by feature subsampling.
        forest = RandomForestClassifier(maxDepth=6, maxBins=64, bootstrap=False, seed=1)
        classified_df = forest.fit(train_df).transform(features_df)

    predicted = classes[col("prediction").cast("int")].alias("predicted_sport")
    predictions_df = classified_df.select(*ACTIVITY_KEY, "subset", "sport", predicted)
    is_correct = (col("sport") == col("predicted_sport")).cast("int")
    per_class = predictions_df.filter(in_subset(TEST)).groupBy("sport")
    return Predictions(
        predictions_df,
        per_class.agg(count("*").alias("test_rows"), avg(is_correct).alias("accuracy")),
    )


def _build_activity_features(
    activities: DataFrame, records: DataFrame, is_labelled: Column
) -> DataFrame:
    """Add sensor statistics and ``subset`` to activities; checkpoint to scan samples only once."""
    joined_df = activities.join(summarise_sensors(records), ACTIVITY_KEY, "left")
    return checkpoint(joined_df.withColumn("subset", split_by_day(is_labelled)))


def _effort_features() -> list[Column]:
    """Return workout intensity features that do not depend on heart rate."""
    return [
        *optional(clamp(col("speed_swing"), 0, 1), usual=0.15),
        *optional(clamp(col("workout_feel"), 0, 100), usual=50),
        *optional(log(clamp(col("total_timer_time_s"), 60, 86_400)), usual=7.5),
    ]


def query_predict_missing_rpe(spark: SparkSession, store_dir: str) -> DataFrame:
    """Estimate RPE so that unrated workouts need not default to maximum exertion."""
    store = Store(spark, store_dir).snapshot()
    return predict_missing_rpe(store.activities, store.records).reported(
        "perceived exertion"
    )


def query_estimate_missing_load(spark: SparkSession, store_dir: str) -> DataFrame:
    """Estimate training load so that workouts without heart-rate data need not default to zero."""
    store = Store(spark, store_dir).snapshot()
    return estimate_missing_load(store.activities, store.records).reported("load")


def query_classify_sport(spark: SparkSession, store_dir: str) -> DataFrame:
    """Predict each activity's sport from sensor data to detect mislabelled runs."""
    store = Store(spark, store_dir).snapshot()
    return classify_sport(store.activities, store.records).reported("sport")

"""Tests that models beat their holdout baselines, avoid data leakage and handle edge cases."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, expr, lit, to_date, when

from stridelake.models.heart_rate import impute_heart_rate
from stridelake.models.holdout import is_test_day
from stridelake.models.overnight_hrv import predict_overnight_hrv
from stridelake.models.regression import fit_personal_model
from stridelake.models.workout_gaps import (
    SPORT_CLASSES,
    classify_sport,
    estimate_missing_load,
    predict_missing_rpe,
)
from stridelake.models.workout_types import cluster_workout_types
from stridelake.schemas import ACTIVITIES, ACTIVITY_KEY, RECORDS
from stridelake.sources.store import Store
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    rows_of,
    collect_sorted_tuples,
)

MARCH = date(2024, 3, 1)
SPLIT_BY_DAY_SQL = "if(day(start_time_gmt) % 4 = 0, 'test', 'train')"


@pytest.fixture
def sample(spark, sample_store) -> Store:
    return Store(spark, sample_store)


@pytest.fixture
def awkward(spark, awkward_store) -> Store:
    return Store(spark, awkward_store)


def mean_absolute_test_error(rows: list[dict], label: str, predict) -> float:
    return np.mean(
        [abs(row[label] - predict(row)) for row in rows if row["subset"] == "test"]
    )


@pytest.mark.parametrize(
    ("model", "label", "predicted", "highest_ratio"),
    [
        (predict_missing_rpe, "workout_rpe", "predicted_rpe", 0.6),
        (estimate_missing_load, "ztrimp", "predicted_ztrimp", 0.5),
        (impute_heart_rate, "heart_rate", "predicted_hr", 0.6),
    ],
)
def test_holdout_error_is_well_below_baseline(
    sample, model, label, predicted, highest_ratio
):
    predictions = model(sample.activities, sample.records)
    rows = rows_of(predictions.rows)
    report = predictions.report.first()
    train_mean = np.mean([row[label] for row in rows if row["subset"] == "train"])
    assert report.model_error == pytest.approx(
        mean_absolute_test_error(rows, label, lambda r: r[predicted])
    )
    assert report.baseline_error == pytest.approx(
        mean_absolute_test_error(rows, label, lambda _: train_mean)
    )
    assert (
        report.test_rows >= 50
        and report.model_error <= highest_ratio * report.baseline_error
    )


@pytest.mark.parametrize(
    ("model", "allowed", "rows_sql"),
    [
        (
            predict_missing_rpe,
            "predicted_rpe BETWEEN 1 AND 10",
            f"""SELECT athlete_id, activity_id,
                    if(workout_rpe BETWEEN 1 AND 10, {SPLIT_BY_DAY_SQL}, 'unlabelled') AS subset, workout_rpe
                FROM activities""",
        ),
        (
            estimate_missing_load,
            "predicted_ztrimp BETWEEN 0 AND 1e9",
            f"""SELECT athlete_id, activity_id,
                    if(count(heart_rate) > 0, {SPLIT_BY_DAY_SQL}, 'unlabelled') AS subset,
                    sum((heart_rate <= 204)::INT * len(list_filter(
                        [0, 154, 174, 189, 196], lambda low: heart_rate >= low
                    ))) / 60 AS ztrimp
                FROM activities LEFT JOIN records USING (athlete_id, activity_id)
                GROUP BY athlete_id, activity_id, start_time_gmt""",
        ),
        (
            impute_heart_rate,
            "predicted_hr BETWEEN 1 AND 204",
            f"""SELECT athlete_id, activity_id, record_number,
                    if(heart_rate BETWEEN 1 AND 204, {SPLIT_BY_DAY_SQL}, 'unlabelled') AS subset, heart_rate
                FROM activities JOIN records USING (athlete_id, activity_id)
                WHERE sport = 'running' AND speed IS NOT NULL""",
        ),
        (
            classify_sport,
            f"predicted_sport IN {tuple(SPORT_CLASSES)}",
            f"""SELECT athlete_id, activity_id,
                    if(sport IN {tuple(SPORT_CLASSES)}, {SPLIT_BY_DAY_SQL}, 'unlabelled') AS subset, sport
                FROM activities SEMI JOIN records USING (athlete_id, activity_id)""",
        ),
    ],
    ids=["exertion", "load", "heart rate", "sport"],
)
def test_edge_case_rows_get_correct_subset_and_valid_prediction(
    awkward, model, allowed, rows_sql
):
    predictions_df = model(awkward.activities, awkward.records).rows
    assert_matches_sql(
        predictions_df.drop(predictions_df.columns[-1]), rows_sql, awkward.path
    )
    assert predictions_df.filter(f"({allowed}) IS NOT TRUE").isEmpty()


def test_holdout_rpe_does_not_leak_into_predictions(sample):
    altered_rpe = when(is_test_day(), 1).otherwise(col("workout_rpe"))
    original_df, altered_df = (
        predict_missing_rpe(activities_df, sample.records).rows.drop(
            "subset", "workout_rpe"
        )
        for activities_df in (
            sample.activities,
            sample.activities.withColumn("workout_rpe", altered_rpe),
        )
    )
    assert_same_rows(altered_df, original_df)


@pytest.mark.parametrize("model", [estimate_missing_load, impute_heart_rate])
def test_holdout_heart_rates_do_not_leak_into_predictions(sample, model):
    def mask_test_days(*columns):
        return {column: when(~is_test_day(), col(column)) for column in columns}

    start_times_df = sample.activities.select(*ACTIVITY_KEY, "start_time_gmt")
    records_df = sample.records.join(start_times_df, ACTIVITY_KEY, "left").withColumns(
        mask_test_days("heart_rate")
    )
    activities_df = sample.activities.withColumns(mask_test_days("avg_hr", "max_hr"))
    original_df, altered_df = (
        model(*tables).rows.drop("subset", "ztrimp", "heart_rate")
        for tables in (
            (sample.activities, sample.records),
            (activities_df, records_df[RECORDS.columns]),
        )
    )
    assert_same_rows(altered_df, original_df)


def test_sport_classifier_is_accurate_on_holdout_days(sample):
    class_metrics = classify_sport(sample.activities, sample.records).report.collect()
    total_test_rows = sum(row.test_rows for row in class_metrics)
    assert total_test_rows >= 50
    assert (
        sum(row.accuracy * row.test_rows for row in class_metrics) / total_test_rows
        >= 0.9
    )


def test_hrv_forecast_beats_per_athlete_mean_baseline(sample):
    forecast = predict_overnight_hrv(
        sample.sleep, sample.activities, sample.records, MARCH
    )
    report = forecast.report.first()
    assert report.test_rows >= 150 and report.model_error <= 0.9 * report.baseline_error


def test_hrv_forecast_is_robust_to_another_athletes_outlier(sample):
    night = (
        sample.sleep.filter("avg_overnight_hrv > 0")
        .orderBy("sleep_id", "athlete_id")
        .first()
    )
    is_outlier_athlete = col("athlete_id") == night.athlete_id
    outlier_hrv = when(is_outlier_athlete & (col("sleep_id") == night.sleep_id), 1e200)
    sleep_df = sample.sleep.withColumn(
        "avg_overnight_hrv", coalesce(outlier_hrv, "avg_overnight_hrv")
    )
    forecast = predict_overnight_hrv(sleep_df, sample.activities, sample.records, MARCH)
    rows = rows_of(forecast.rows.filter(~is_outlier_athlete))
    model_error = mean_absolute_test_error(
        rows, "avg_overnight_hrv", lambda row: row["predicted_hrv"]
    )
    assert model_error <= 0.9 * mean_absolute_test_error(
        rows, "avg_overnight_hrv", lambda r: r["baseline_hrv"]
    )


def test_hrv_forecast_does_not_use_same_day_or_future_data(sample):
    cutoff = lit(date(2024, 3, 8))
    altered_hrv = when(col("sleep_id") < cutoff, 1).otherwise(3) * col(
        "avg_overnight_hrv"
    )
    altered_tables = (
        sample.sleep.withColumn("avg_overnight_hrv", altered_hrv),
        sample.activities.filter(to_date("start_time_gmt") < cutoff),
    )
    original_df, altered_df = (
        predict_overnight_hrv(*tables, sample.records, MARCH)
        .rows.filter(col("sleep_id") <= cutoff)
        .drop("avg_overnight_hrv")
        for tables in ((sample.sleep, sample.activities), altered_tables)
    )
    assert_same_rows(altered_df, original_df)


def test_athlete_without_train_rows_falls_back_to_global_baseline(awkward):
    sleep_df = awkward.sleep.filter("athlete_id != 1 OR sleep_id >= '2024-03-01'")
    rows = rows_of(
        predict_overnight_hrv(sleep_df, awkward.activities, awkward.records, MARCH).rows
    )
    train_rows = [row for row in rows if row["subset"] == "train"]
    assert len(rows) == sleep_df.filter("avg_overnight_hrv IS NOT NULL").count()
    for row in rows:
        athlete_rows = [
            night for night in train_rows if night["athlete_id"] == row["athlete_id"]
        ]
        train_mean = np.mean(
            [night["avg_overnight_hrv"] for night in athlete_rows or train_rows]
        )
        assert (
            row["baseline_hrv"] == pytest.approx(train_mean)
            and 20 < row["predicted_hrv"] < 120
        )


def test_model_uses_personal_fit_for_long_history_and_global_fit_for_new_athlete(spark):
    train_df = spark.range(4000).selectExpr(
        "id % 2 AS athlete_id", "id div 2 % 10 AS x"
    )
    label = expr("if(athlete_id = 0, 1 + 2 * x, 5 + 4 * x)")
    model = fit_personal_model(
        train_df, label, [col("x"), col("x"), lit(3)], borrowed_rows=5
    )
    test_df = spark.range(3).selectExpr("id AS athlete_id", "10 AS x")
    test_df = test_df.join(model.personal, "athlete_id", "left")
    predictions = dict(
        collect_sorted_tuples(test_df.select("athlete_id", model.prediction()))
    )
    assert predictions == pytest.approx({0: 21, 1: 45, 2: 33}, abs=0.1)


def fit_and_check_clusters(records_df) -> tuple[np.ndarray, np.ndarray]:
    """Fit four clusters, assert convergence and return each workout's zone shares and centroid."""
    rows = collect_sorted_tuples(
        cluster_workout_types(records_df), "zone_shares", "workout_type", "centre"
    )
    shares, labels, centroids = map(np.array, zip(*rows))
    assert set(labels) == {1, 2, 3, 4} and shares.sum(axis=1) == pytest.approx(1)
    for cluster_mask in (labels == cluster_id for cluster_id in (1, 2, 3, 4)):
        (centroid,) = np.unique(centroids[cluster_mask], axis=0)
        assert centroid == pytest.approx(shares[cluster_mask].mean(axis=0), abs=0.005)
        assert all(
            np.linalg.norm(shares - centroids, axis=1)
            <= np.linalg.norm(shares - centroid, axis=1)
        )
    return shares, centroids


def test_workout_clusters_explain_most_variance(sample):
    shares, centroids = fit_and_check_clusters(sample.records)
    assert ((shares - centroids) ** 2).sum() <= 0.3 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()


def test_rare_workouts_get_separate_clusters_in_imbalanced_data(spark):
    heart_rate_sql = (
        "element_at(array(160, 180, 200, 120), int(least(id, 3)) + 1) AS heart_rate"
    )
    fit_and_check_clusters(
        spark.range(5000).selectExpr(
            "1L AS athlete_id", "id AS activity_id", heart_rate_sql
        )
    )


def test_identical_workouts_form_single_cluster(spark):
    identical_df = spark.range(9).selectExpr(
        "1L AS athlete_id", "id AS activity_id", "120 AS heart_rate"
    )
    assert set(
        collect_sorted_tuples(cluster_workout_types(identical_df), "workout_type")
    ) == {(1,)}

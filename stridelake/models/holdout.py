"""Train/test splitting and model evaluation on the holdout set."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, dayofmonth, when

log = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


@dataclass(frozen=True)
class Predictions:
    """A model's predictions and a small report of evaluation metrics on the test subset."""

    rows: DataFrame
    report: DataFrame

    def reported(self, title: str) -> DataFrame:
        """Log the report and return the predictions."""
        for row in self.report.collect():
            log.info("%s: %s", title, row.asDict())
        return self.rows


def in_subset(name: str) -> Column:
    return col("subset") == name


def is_test_day() -> Column:
    """Check whether an activity starts on a day of the month divisible by 4.

    Whole days are held out so that a workout recorded on two devices cannot leak across the split.
    """
    return (dayofmonth("start_time_gmt") % 4).eqNullSafe(0)


def split_by_day(is_labelled: Column) -> Column:
    subset = when(is_test_day(), TEST).otherwise(TRAIN)
    return when(is_labelled, subset).otherwise(UNLABELLED)


def train_mean(df: DataFrame, label_col: str) -> Column:
    return df.filter(in_subset(TRAIN)).select(avg(label_col)).scalar()


def build_error_report(
    df: DataFrame, label_col: str, prediction_col: str, baseline: Column
) -> DataFrame:
    """Compute the mean absolute error of the model and a baseline on the test subset."""
    return (
        df.filter(in_subset(TEST))
        .withColumn("baseline", baseline)
        .agg(
            count("*").alias("test_rows"),
            avg(F.abs(col(prediction_col) - col(label_col))).alias("model_error"),
            avg(F.abs(col("baseline") - col(label_col))).alias("baseline_error"),
        )
    )

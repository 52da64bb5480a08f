"""Per-athlete linear regression, fitted in a single pass over the data.

MLlib fits one model per job, but athletes differ too much to share one and are too many to loop
over. Least squares needs only the sums of pairwise column products, which Spark aggregates per
athlete on the map side. Each athlete's sums are then shrunk towards the population by adding
pseudo-observations of the pooled mean, so athletes with little data stay close to the global model
and those with a long history get their own fit.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr, lit, zeroifnull

from stridelake.schemas import ATHLETE_KEY
from stridelake.session import register_pickle_by_value
from stridelake.sources.folders import checkpoint

register_pickle_by_value(__name__)

# Ridge penalty as a fraction of each feature's variance; keeps collinear features solvable.
_RIDGE = 1e-3


@dataclass(frozen=True)
class PersonalModel:
    """Per-athlete and global fallback coefficients: the intercept, then one per feature."""

    features: list[Column]
    personal: DataFrame
    common: list[float]
    mean_label: float

    def prediction(self) -> Column:
        """Return the prediction column for rows that have been left-joined to ``personal``."""
        weights = coalesce("coefficients", lit(self.common))
        return sum(
            (weights[i] * feature for i, feature in enumerate(self.features, 1)),
            weights[0],
        )


def optional(value: Column, usual: float) -> list[Column]:
    """Encode a nullable value as its offset from ``usual`` (0 if null) and a missing indicator."""
    return [zeroifnull(value - usual), value.isNull().cast("double")]


def fit_personal_model(
    train_df: DataFrame, label: Column, features: list[Column], borrowed_rows: float
) -> PersonalModel:
    """Fit a linear model per athlete, shrunk towards the global model.

    ``borrowed_rows`` is the prior's weight in pseudo-observations. Features must be non-null.
    If the training set is empty, the model predicts 0.
    """
    columns = [lit(1), *features, label]
    col_names = [f"x{i}" for i in range(len(columns))]
    sum_exprs = [
        f"sum({a} * {b})" for a, b in combinations_with_replacement(col_names, 2)
    ]
    moments_df = checkpoint(
        train_df.select(
            *ATHLETE_KEY,
            *[col.cast("double").alias(name) for col, name in zip(columns, col_names)],
        )
        .groupBy(*ATHLETE_KEY)
        .agg(expr(f"array({', '.join(sum_exprs)})").alias("sums"))
    )
    pooled_sums = moments_df.selectExpr(
        *[f"sum(sums[{i}])" for i in range(len(sum_exprs))]
    ).first()
    pooled_means = (
        np.array(pooled_sums) / pooled_sums[0]
        if pooled_sums[0]
        else np.eye(1, len(sum_exprs))[0]
    )

    @arrow_udf("array<double>")
    def solve(sums: pa.Array) -> pa.Array:
        sums = sums.flatten().to_numpy().reshape(len(sums), -1)
        return pa.array(
            list(
                _solve_least_squares(
                    sums + borrowed_rows * pooled_means, len(col_names)
                )
            )
        )

    return PersonalModel(
        features,
        personal=checkpoint(
            moments_df.select(*ATHLETE_KEY, solve("sums").alias("coefficients"))
        ),
        common=_solve_least_squares(pooled_means[None], len(col_names))[0].tolist(),
        mean_label=float(pooled_means[len(col_names) - 1]),
    )


def _solve_least_squares(sums: np.ndarray, num_cols: int) -> np.ndarray:
    """Solve one ridge regression per row of summed pairwise products of (1, features, label)."""
    moments = np.empty((len(sums), num_cols, num_cols))
    upper = np.triu_indices(num_cols)
    moments[:, upper[0], upper[1]] = moments[:, upper[1], upper[0]] = sums / sums[:, :1]
    means = moments[:, 0, 1:]
    covariance = moments[:, 1:, 1:] - means[:, :, None] * means[:, None, :]

    feature_cov = covariance[:, :-1, :-1]
    label_cov = covariance[:, :-1, -1:]
    penalty = np.eye(num_cols - 2) * (
        _RIDGE * feature_cov + 1e-6 * (1 + moments[:, 1:-1, 1:-1])
    )
    slopes = np.linalg.solve(feature_cov + penalty, label_cov)[:, :, 0]
    intercepts = means[:, -1] - (slopes * means[:, :-1]).sum(axis=1)
    return np.column_stack([intercepts, slopes])

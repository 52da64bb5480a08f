"""A sparse rule ensemble (Friedman and Popescu, 2008) that scores rows as a Spark expression.

Shallow boosted trees generate candidate rules, one conjunction per root-to-node path. Lasso
logistic regression then selects a sparse subset of them.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_LEARNING_RATE = 0.3
_LASSO_STEPS = 800


@dataclass(frozen=True, order=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on ``features``, a mapping of names to pandas or Spark columns."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Conjunction = tuple[Condition, ...]


def _evaluate_conjunction(rule: Conjunction, features):
    return reduce(and_, (condition.holds(features) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: dict[Conjunction, float]

    def probability(self, features: Mapping[str, Column]) -> Column:
        """Return the probability of label 1 as an expression over the feature columns."""
        terms = [
            when(_evaluate_conjunction(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{w:+.2f} if {' and '.join(map(str, rule))}" for rule, w in ranked_rules
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    features: pd.DataFrame,
    labels: np.ndarray,
    trees: int,
    depth: int,
    sparsity: float,
    sample_weights: np.ndarray | None = None,
) -> RuleEnsemble:
    """Fit an ensemble on a sample, with an L1 penalty of ``sparsity / sqrt(n)`` on the mean loss.

    ``sample_weights`` are frequency weights (default 1) and ``n`` is their sum. Ties between splits
    go to the first feature in the tree's seeded sample, then to the lowest threshold. Unless both
    classes are present, the model has no rules and predicts the smoothed positive rate.
    """
    sample_weights = np.ones(len(labels)) if sample_weights is None else sample_weights
    base_log_odds = float(
        np.log((sample_weights @ labels + 1) / (sample_weights @ (1 - labels) + 1))
    )
    if len(set(labels)) < 2:
        return RuleEnsemble(base_log_odds, {})
    rules_by_mask = {}
    for rule in sorted(
        _generate_tree_paths(
            features, labels, sample_weights, base_log_odds, trees, depth
        ),
        key=len,
    ):
        rules_by_mask.setdefault(
            np.packbits(_evaluate_conjunction(rule, features)).tobytes(), rule
        )
    rules = list(rules_by_mask.values())
    if not rules:
        return RuleEnsemble(base_log_odds, {})
    rule_matrix = np.column_stack(
        [_evaluate_conjunction(rule, features) for rule in rules]
    )
    intercept, weights = _fit_lasso_logistic(
        rule_matrix, labels, sample_weights, sparsity / np.sqrt(sample_weights.sum())
    )
    return RuleEnsemble(
        intercept, {rule: w for rule, w in zip(rules, weights.tolist()) if w}
    )


def _balanced_sum(terms: list[Column]) -> Column:
    middle = len(terms) // 2
    return (
        _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
        if middle
        else terms[0]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _generate_tree_paths(
    features: pd.DataFrame,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    base_log_odds: float,
    trees: int,
    depth: int,
) -> Iterator[Conjunction]:
    """Yield every root-to-node path of gradient-boosted trees, each fit on half of the features."""
    rng = np.random.default_rng(0)
    columns = {name: features[name].to_numpy() for name in features}
    log_odds = np.full(len(labels), base_log_odds)
    min_leaf_weight = max(2, sample_weights.sum() // 1000)
    for _ in range(trees):
        probs = _sigmoid(log_odds)
        residuals = sample_weights * (labels - probs)
        hessians = sample_weights * probs * (1 - probs)
        feature_subset = rng.choice(
            list(columns), (len(columns) + 1) // 2, replace=False
        ).tolist()
        nodes = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            values = {name: columns[name][rows] for name in feature_subset}
            node_data = values, residuals[rows], sample_weights[rows]
            if not (
                split := len(path) < depth
                and _find_best_split(*node_data, min_leaf_weight)
            ):
                leaf_value = residuals[rows].sum() / (hessians[rows].sum() + 1)
                log_odds[rows] += _LEARNING_RATE * leaf_value
                continue
            for above in (False, True):
                condition = Condition(split[0], above, split[1])
                nodes.append(((*path, condition), rows[condition.holds(values)]))
                yield (*path, condition)


def _find_best_split(
    columns: dict[str, np.ndarray],
    residuals: np.ndarray,
    sample_weights: np.ndarray,
    min_leaf_weight: float,
) -> tuple[str, float] | None:
    """Return the feature and threshold that most reduce residual variance, or None."""
    centred = residuals - sample_weights * residuals.sum() / sample_weights.sum()
    best_split, best_gain = None, 1e-9
    for name, values in columns.items():
        order = np.argsort(values)
        values = values[order]
        left_weight = np.cumsum(sample_weights[order])[:-1]
        right_weight = sample_weights.sum() - left_weight
        gains = np.cumsum(centred[order])[:-1] ** 2 * (
            1 / left_weight + 1 / right_weight
        )
        gains[
            (np.diff(values) == 0)
            | (np.minimum(left_weight, right_weight) < min_leaf_weight)
        ] = 0
        if gains[index := gains.argmax()] > best_gain:
            best_split = (name, float(values[index : index + 2].mean()))
            best_gain = gains[index]
    return best_split


def _fit_lasso_logistic(
    rule_matrix: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Fit the intercept and weights by accelerated proximal gradient descent on centred rules."""
    row_weights = (sample_weights / sample_weights.sum()).astype(np.float32)
    means = row_weights @ rule_matrix
    design = np.column_stack([np.ones(len(labels), np.float32), rule_matrix - means])
    step_size = 4 / np.linalg.eigvalsh(design.T * row_weights @ design)[-1]
    shrinkage = step_size * penalty * (np.arange(design.shape[1]) > 0)
    coefs = lookahead = np.zeros(design.shape[1])
    for iteration in range(_LASSO_STEPS):
        errors = _sigmoid(design @ lookahead.astype(np.float32)) - labels
        updated = lookahead - step_size * (
            row_weights * errors.astype(np.float32) @ design
        )
        new_coefs = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        coefs, lookahead = new_coefs, new_coefs + iteration / (iteration + 3) * (
            new_coefs - coefs
        )
    return float(coefs[0] - means @ coefs[1:]), coefs[1:]

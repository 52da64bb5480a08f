"""Apply heuristic quality rules as a cascade that short-circuits on each text's first rejection.

Rules are profiled on a sample to measure their cost and the texts they reject, then run in
descending order of rejections per second. Rule order never affects which documents are kept.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rand

from stridelake.llm.measures import (
    PREREQUISITES,
    MEASURES,
    Measures,
    measure_fields,
    with_prerequisites,
)
from stridelake.llm.tasks import list_array, per_text, struct_array
from stridelake.llm.texts import Texts
from stridelake.session import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class Rule:
    """A named filter. ``rejects`` flags failing texts in a batch, evaluating each independently."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


@dataclass(frozen=True)
class CascadeStep:
    """A cascade rule with its cost and rejection rate on the sampled texts that reach it."""

    rule: Rule
    seconds_per_text: float
    rejected_share: float


def over(
    numerator: str, percent: int, denominator: str
) -> Callable[[Measures], np.ndarray]:
    """Return a predicate that checks whether one measure exceeds a percentage of another."""
    return lambda measures: 100 * measures[numerator] > percent * measures[denominator]


TOO_SHORT = Rule("too_short", lambda measures: measures["n_words"] < 20)
REPETITIVE = Rule("repetitive", over("n_repeat_words", 30, "n_words"))
DEFAULT_RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbol_heavy", over("n_symbols", 25, "n_words")),
    Rule("shouting", over("n_capitals", 50, "word_chars")),
    Rule("stuttering", over("n_stutters", 30, "n_words")),
    Rule("duplicate_lines", over("n_dup_lines", 50, "n_lines")),
    Rule("mostly_digits", over("n_digits", 50, "word_chars")),
)


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_size: int = 2_000,
    report: Sequence[str] = (),
) -> list[CascadeStep]:
    """Order rules by rejections per second, profiled on executors on up to ``sample_size`` texts.

    Each rule is ranked on the texts that pass the earlier rules, so redundant rules run later.
    A rule's cost excludes measures already required by earlier rules or by ``report``. Rules that
    reject nothing come last, cheapest first. The input order is preserved for ties and when there
    are no documents. Timings vary between runs, so reuse a plan to make ``rejected_by``
    reproducible.
    """
    shared_steps = {name: func for name, (func, _) in PREREQUISITES.items()} | MEASURES

    def profile_rules(texts: Texts) -> pa.Array:
        rejection_masks = []
        dependencies = []
        rule_seconds = []
        shared_seconds = [
            _measure_cpu_seconds(func, texts) for func in shared_steps.values()
        ]
        for rule in rules:
            rejection_masks.append(rule.rejects(measures := Measures(texts)))
            dependencies += [
                name in with_prerequisites(measures.known) for name in shared_steps
            ]
            rule_seconds.append(_measure_cpu_seconds(rule.rejects, measures))
        size_fractions = (np.diff(texts.offsets) + 1) / (len(texts.data) + len(texts))
        fields = {
            "rejected": np.transpose(rejection_masks),
            "seconds": np.outer(size_fractions, shared_seconds + rule_seconds),
            "needs": np.tile(dependencies, (len(texts), 1)),
        }
        row_offsets = np.arange(len(texts) + 1)
        return struct_array(
            {
                k: list_array(row_offsets * len(v.T), v.ravel())
                for k, v in fields.items()
            }
        )

    profile_schema = (
        "rejected array<boolean>, seconds array<double>, needs array<boolean>"
    )
    profile_col = per_text("text", profile_rules, profile_schema)
    fraction = min(1.0, sample_size / max(documents.count(), 1))
    sampled = (
        documents.select("text")
        .sample(fraction=fraction, seed=0)
        .select(profile_col.alias("trial"))
    )
    if not (
        profiles := rules
        and sampled.select("trial.*").orderBy(rand(0)).take(sample_size)
    ):
        return [CascadeStep(rule, 0.0, 0.0) for rule in rules]
    rejected, seconds, dependencies = map(np.array, zip(*profiles))
    dependencies = dependencies.any(axis=0).reshape(len(rules), -1)
    dependencies &= [name not in with_prerequisites(report) for name in shared_steps]
    all_dependencies = np.hstack([dependencies, np.eye(len(rules), dtype=bool)])
    return order_by_rejection_per_cost(rules, rejected, seconds, all_dependencies)


def order_by_rejection_per_cost(
    rules: Sequence[Rule],
    rejected: np.ndarray,
    seconds: np.ndarray,
    dependencies: np.ndarray | None = None,
) -> list[CascadeStep]:
    """Order rules greedily, given rejection flags and computation times with one row per text.

    ``dependencies`` flags the computations each rule requires; by default each rule has one of its
    own. The cost of a shared computation is counted only once.
    """
    steps = []
    remaining = list(range(len(rules)))
    active = np.ones(len(rejected), bool)
    pending_deps = (
        np.eye(len(rules), dtype=bool) if dependencies is None else dependencies
    )
    while remaining:
        timings = seconds[active] if active.any() else seconds
        costs = pending_deps @ timings.sum(axis=0) / max(len(timings), 1)
        rejection_rates = rejected[active].sum(axis=0) / max(active.sum(), 1)
        best = max(
            remaining, key=lambda i: (rejection_rates[i] / (costs[i] or 1), -costs[i])
        )
        steps.append(
            CascadeStep(rules[best], float(costs[best]), float(rejection_rates[best]))
        )
        remaining.remove(best)
        active = active & ~rejected[:, best]
        pending_deps = pending_deps & ~pending_deps[best]
    return steps


def find_first_rejections(measures: Measures, rules: Sequence[Rule]) -> pa.Array:
    """Return the name of the first rule that rejects each text in a batch, or null if none does."""
    active_indices = np.arange(len(measures.texts))
    rejected_by = np.full(len(active_indices), None)
    for rule in rules:
        if len(active_indices) and (rejected := rule.rejects(measures)).any():
            rejected_by[active_indices[rejected]] = rule.name
            active_indices = active_indices[~rejected]
            measures.keep(~rejected)
    return pa.array(rejected_by, pa.string())


def _measure_cpu_seconds(func: Callable, argument: object) -> float:
    start_time = time.thread_time()
    func(argument)
    return max(time.thread_time() - start_time, 1e-9)


def apply_cascade(
    documents: DataFrame, cascade: Sequence[CascadeStep], report: Sequence[str] = ()
) -> DataFrame:
    """Add ``rejected_by`` (the first rejecting rule, or null) and ``kept`` without a shuffle.

    The measures named in ``report`` are also added to every row, including rejected rows. Rows are
    evaluated independently, regardless of their ids. Null text is treated as having no words.
    """
    rules = [step.rule for step in cascade]

    def evaluate_batch(texts: Texts) -> pa.Array:
        measures = Measures(texts)
        fields = {name: measures[name] for name in report}
        return struct_array(
            fields | {"rejected_by": find_first_rejections(measures, rules)}
        )

    result_col = per_text(
        "text",
        evaluate_batch,
        ", ".join([*measure_fields(report), "rejected_by string"]),
    )
    evaluated = documents.withColumns(
        {name: result_col[name] for name in (*report, "rejected_by")}
    )
    return evaluated.withColumn("kept", col("rejected_by").isNull())

"""Tests for text quality features, the rule cascade and the rule ensemble, on synthetic texts."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stridelake.llm.measures import Measures
from stridelake.llm.quality_classifier import fit_quality_classifier
from stridelake.llm.quality_rules import (
    DEFAULT_RULES,
    TOO_SHORT,
    Rule,
    CascadeStep,
    apply_cascade,
    find_first_rejections,
    order_by_rejection_per_cost,
    plan_cascade,
)
from stridelake.llm.rule_ensemble import fit_rule_ensemble
from stridelake.llm.texts import WHITESPACE_BYTES, Runs, Texts
from tests.llm.corpus import make_documents_df, make_labels_df, prose, words
from tests.support.compare import assert_same_rows, collect_sorted_tuples

BASIC_FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: "### ".join(words(text)),
    lambda text: " ".join(word for word in words(text)[:9] for _ in range(9)),
    lambda text: (" ".join(words(text)[:15]) + "\n") * 6,
)


def plain_measures(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def make_mixed_corpus(count: int) -> tuple[list[str], list[int]]:
    texts = [
        prose(seed, random.Random(seed).choice([40, 150, 900])) for seed in range(count)
    ]
    labels = [int(seed % 3 > 0) for seed in range(count)]
    return [
        t if labels[n] else TEXT_CORRUPTIONS[n % 4](t) for n, t in enumerate(texts)
    ], labels


TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "a a a a ", "b ", "é", "\n", "\r", " ", "#", "\u00a0"]
)


@settings(deadline=None)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=40).map("".join), min_size=1, max_size=6)
)
def test_measures_match_reference_implementation(texts):
    measures = Measures(Texts(pa.array(["unused", *texts], pa.binary())[1:]))
    assert list(zip(*[measures[name] for name in BASIC_FEATURES])) == list(
        map(plain_measures, texts)
    )


def test_cascade_reports_features_and_flags_edge_case_rows(odd_documents, odd_rows):
    result_df = apply_cascade(
        odd_documents, plan_cascade(odd_documents), report=BASIC_FEATURES
    )
    valid_texts = {prose(1), prose(2, 30_000), prose(3), prose(4)}
    expected = [
        (id_, *plain_measures(text), text in valid_texts, "own")
        for id_, text in odd_rows
    ]
    assert_same_rows(
        result_df.select("doc_id", *BASIC_FEATURES, "kept", "score"), expected
    )


def test_kept_rows_are_independent_of_rule_order(spark):
    texts, labels = make_mixed_corpus(60)
    documents_df = make_documents_df(spark, texts)
    cascade = plan_cascade(documents_df, sample_size=30)
    for steps in (cascade, cascade[::-1]):
        result_df = apply_cascade(documents_df, steps).select("doc_id", "kept")
        assert_same_rows(result_df, list(enumerate(map(bool, labels))))


def test_rules_are_ordered_by_rejection_per_cost_on_remaining_rows():
    rules = [Rule(name, None) for name in ("idle", "costly", "echo", "cheap", "other")]
    rejected = np.array(
        [[0, 1, 1, 1, 0], [0, 1, 1, 1, 0], [0, 1, 0, 0, 0], [0, 0, 0, 0, 1]], bool
    )
    steps = order_by_rejection_per_cost(
        rules, rejected, np.tile([1, 50, 1.5, 1, 2.0], (4, 1))
    )
    assert [step.rule.name for step in steps] == [
        "cheap",
        "other",
        "costly",
        "idle",
        "echo",
    ]
    assert [step.rejected_share for step in steps] == [0.5, 0.5, 1, 0, 0]


def test_plan_cascade_uses_measured_rule_costs(spark):
    slow_rule = Rule("slow", lambda measures: sum(range(10**6)) > measures["n_words"])
    steps = plan_cascade(
        make_documents_df(spark, ["too short"] * 9), [slow_rule, TOO_SHORT]
    )
    assert [step.rule.name for step in steps] == ["too_short", "slow"]


def test_cascade_short_circuits_after_first_rejection(spark):
    def fail_on_short(measures):
        if (measures["n_words"] < 20).any():
            raise ValueError("a short text got through")
        return measures["n_words"] < 0

    steps = [
        CascadeStep(rule, 0, 0) for rule in (TOO_SHORT, Rule("guard", fail_on_short))
    ]
    result_df = apply_cascade(
        make_documents_df(spark, ["short", prose(1)]).coalesce(1), steps
    )
    assert collect_sorted_tuples(result_df, "doc_id", "rejected_by") == [
        (0, "too_short"),
        (1, None),
    ]


def test_cascade_handles_empty_input(no_documents):
    cascade = plan_cascade(no_documents)
    assert tuple(step.rule for step in cascade) == DEFAULT_RULES
    assert apply_cascade(no_documents, cascade).collect() == []


def test_ensemble_learns_conjunction_with_few_rules_despite_label_noise(spark):
    rng = np.random.default_rng(1)
    features = pd.DataFrame(rng.random((3000, 4)), columns=list("abcd"))
    true_labels = ((features.a > 0.4) & (features.b <= 0.7)).to_numpy()
    noisy_labels = (true_labels ^ (rng.random(3000) < 0.05)).astype(int)
    ensemble = fit_rule_ensemble(
        features[:2000], noisy_labels[:2000], trees=30, depth=3, sparsity=0.2
    )
    assert 0 < len(ensemble.weights) <= 12 and "a > 0.4" in str(ensemble).replace(
        "0.39", "0.4"
    )

    test_df = spark.createDataFrame(features.assign(truth=true_labels)[2000:])
    correct_df = test_df.where((ensemble.probability(test_df) >= 0.5) == test_df.truth)
    assert correct_df.count() >= 980
    assert "Python" not in correct_df._jdf.queryExecution().executedPlan().toString()


def test_classifier_is_accurate_on_held_out_texts_and_scores_edge_case_rows(
    spark, odd_documents
):
    texts, labels = make_mixed_corpus(400)
    documents_df = make_documents_df(spark, texts)
    classifier = fit_quality_classifier(
        documents_df, make_labels_df(spark, labels[:300]), max_examples=250
    )
    accepted_ids = {
        id_
        for (id_,) in collect_sorted_tuples(
            classifier.keep_good(documents_df), "doc_id"
        )
    }
    assert sum((id_ in accepted_ids) == labels[id_] for id_ in range(300, 400)) >= 98

    scores = odd_documents.select("text", classifier.score()).collect()
    assert len(scores) == odd_documents.count() and all(
        0 < score < 1 for _, score in scores
    )
    assert dict(scores)[None] == dict(scores)[""]
    assert classifier.keep_good(odd_documents).columns == odd_documents.columns


@pytest.mark.parametrize(
    ("ids", "labels", "expected"),
    [
        ([], [], 1 / 2),
        ([None, 4, 4, 6, 7], [1, 0, 1, None, 5], 1 / 2),
        ([12, 13], [1, 1], 2 / 3),
    ],
    ids=["none", "unusable", "two copies of one class"],
)
def test_classifier_score_is_constant_without_both_classes(
    spark, odd_documents, ids, labels, expected
):
    classifier = fit_quality_classifier(
        odd_documents, make_labels_df(spark, labels, ids)
    )
    assert_same_rows(odd_documents.select(classifier.score()).distinct(), [(expected,)])


def test_batch_is_tokenized_once_across_all_rules(monkeypatch):
    texts = [
        transform(prose(seed))
        for seed in range(20)
        for transform in (str, *TEXT_CORRUPTIONS)
    ]
    texts = pa.array([*texts, "short", ""], pa.binary())
    rules = sorted(DEFAULT_RULES, key=lambda rule: rule.name, reverse=True)
    rejected = np.transpose([rule.rejects(Measures(Texts(texts))) for rule in rules])
    split_calls, original_init = [], Runs.__init__
    monkeypatch.setattr(
        Runs,
        "__init__",
        lambda *args: split_calls.append(args[2]) or original_init(*args),
    )
    actual = find_first_rejections(Measures(Texts(texts)), rules).to_pylist()
    assert actual == [
        rules[flags.argmax()].name if flags.any() else None for flags in rejected
    ]
    assert split_calls.count(WHITESPACE_BYTES) == 1


def test_rule_cost_excludes_work_shared_with_earlier_rules():
    rules = [Rule(name, None) for name in ("first", "alone", "follower")]
    rejected = np.repeat(np.eye(3, dtype=bool), [8, 1, 1], axis=0)
    dependencies = np.array([[1, 0, 0], [0, 1, 0], [1, 0, 1]], bool)
    steps = order_by_rejection_per_cost(
        rules, rejected, np.tile([9, 3, 1.0], (10, 1)), dependencies
    )
    costs = [(step.rule.name, step.seconds_per_text) for step in steps]
    assert costs == [("first", 9), ("follower", 1), ("alone", 3)]


def test_weights_are_lasso_optimal_and_spark_scores_match_reference(spark):
    rng = np.random.default_rng(2)
    features = pd.DataFrame(rng.random((600, 3)), columns=list("abc"))
    labels = (features.a + features.b + rng.normal(0, 0.3, 600) > 1).to_numpy(int)
    sample_weights = rng.choice([0.25, 1], 600)
    ensemble = fit_rule_ensemble(features, labels, 10, 2, 0.2, sample_weights)
    activations = np.array(
        [np.all([c.holds(features) for c in rule], axis=0) for rule in ensemble.weights]
    )
    weights = np.array([*ensemble.weights.values()])
    probs = 1 / (1 + np.exp(-ensemble.intercept - weights @ activations))
    residuals = sample_weights * (probs - labels) / sample_weights.sum()
    penalty = 0.2 / sample_weights.sum() ** 0.5
    assert residuals.sum() == pytest.approx(0, abs=1e-4)
    assert activations @ residuals == pytest.approx(
        -penalty * np.sign(weights), rel=0.02
    )
    features_df = spark.createDataFrame(features)
    assert_same_rows(
        features_df.select(ensemble.probability(features_df)), list(zip(probs.tolist()))
    )


def test_classifier_is_accurate_when_texts_share_a_footer(spark):
    texts = [
        TEXT_CORRUPTIONS[n % 4](prose(n, 60)) if n < 100 else prose(n, 60)
        for n in range(400)
    ]
    documents_df = make_documents_df(
        spark, [f"{text} {prose(999, 140)}" for text in texts]
    )
    classifier = fit_quality_classifier(
        documents_df, make_labels_df(spark, [0] * 100 + [1] * 300)
    )
    accepted_ids = [
        id_
        for (id_,) in collect_sorted_tuples(
            classifier.keep_good(documents_df), "doc_id"
        )
    ]
    assert (
        sum(id_ < 100 for id_ in accepted_ids) <= 5
        and sum(id_ >= 100 for id_ in accepted_ids) >= 285
    )

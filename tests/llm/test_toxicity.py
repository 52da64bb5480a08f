"""Tests for toxic passage detection. The insults are made-up words."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stridelake.llm.examples import labelled_examples
from stridelake.llm.toxicity import (
    ToxicityModel,
    fit_toxicity_model,
    find_maximal_segments,
)
from tests.llm.corpus import make_documents_df, make_labels_df, prose
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.work import shuffled_bytes

INSULTS = ["grobnik", "snarfle", "drûmp", "quizzock"]


def reference_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the segment with the largest positive sum (shortest on ties), then recurse on each side."""
    spans = [(i, j) for i in range(start, end) for j in range(i, end)]
    candidates = [(i, j, sum(scores[i : j + 1])) for i, j in spans]
    best = max(
        candidates, key=lambda span: (span[2], span[0] - span[1]), default=(0, 0, 0)
    )
    if best[2] <= 0:
        return []
    before = reference_segments(scores, start, best[0])
    after = reference_segments(scores, best[1] + 1, end)
    return [*before, best, *after]


def make_toxic_text(seed: int, num_words: int, num_insults: int) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, num_words).split(" ")
    for index in rng.sample(range(num_words), num_insults):
        tokens[index] = rng.choice(INSULTS)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def corpus() -> tuple[list[str], list[int]]:
    """Return texts and labels. Every fifth text is toxic; some long clean texts contain one insult."""
    specs = [(100, 4), (600, 1), (100, 0), (40, 0), (300, 0)]
    return [make_toxic_text(n, *specs[n % 5]) for n in range(500)], [
        int(n % 5 == 0) for n in range(500)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    """Fit a model on 400 texts plus 300 near-duplicates of one toxic text."""
    texts, labels = corpus
    near_duplicates = [f"{texts[0]} harmless extra{n}" for n in range(300)]
    documents_df = make_documents_df(spark, texts[:400] + near_duplicates)
    return fit_toxicity_model(
        documents_df, make_labels_df(spark, labels[:400] + [1] * 300)
    )


@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_reference_implementation(scores):
    assert find_maximal_segments(scores) == reference_segments(scores, 0, len(scores))


def test_passages_have_character_spans_and_length_adjusted_surprise(spark):
    text = "é “Grobnik”, a snarfle!" + " word" * 96 + " DRÛMP"
    model = ToxicityModel(dict.fromkeys(INSULTS, 5.0), other_words=-0.5, rate=0.1)
    ((passages,),) = make_documents_df(spark, [text]).select(model.passages()).collect()
    assert [text[passage.start : passage.end] for passage in passages] == [
        "“Grobnik”, a snarfle",
        "DRÛMP",
    ]
    assert [passage.log_odds for passage in passages] == [9.5, 5.0]
    assert passages[0].surprise == pytest.approx(9.5 - np.log(0.1 * 101))


def test_held_out_accuracy(spark, corpus, model):
    texts, labels = (part[400:] for part in corpus)
    clean_ids = {
        id_
        for (id_,) in collect_sorted_tuples(
            model.keep_clean(make_documents_df(spark, texts)), "doc_id"
        )
    }
    assert (
        sum((id_ not in clean_ids) == label for id_, label in enumerate(labels)) >= 98
    )


def test_near_duplicates_do_not_create_spurious_markers(model):
    assert set(INSULTS) <= set(model.markers) and "harmless" not in model.markers


def test_detects_single_toxic_passage_at_end_of_long_text(spark, model):
    clean_text = prose(7, 50_000)
    documents_df = make_documents_df(
        spark, [clean_text, f"{clean_text} {make_toxic_text(8, 60, 6)}"]
    )
    assert collect_sorted_tuples(model.keep_clean(documents_df), "doc_id") == [(0,)]


def test_edge_case_rows_are_clean_and_unchanged(model, odd_documents):
    assert collect_sorted_tuples(
        model.keep_clean(odd_documents)
    ) == collect_sorted_tuples(odd_documents)
    assert all(
        0 <= score < 0.5 for (score,) in odd_documents.select(model.score()).collect()
    )


@pytest.mark.parametrize("labels", [[], [1] * 15, [None, 0, 1, 7]])
def test_model_keeps_all_rows_without_both_classes(spark, odd_documents, labels):
    model = fit_toxicity_model(odd_documents, make_labels_df(spark, labels))
    assert model.keep_clean(odd_documents).count() == odd_documents.count()


@pytest.mark.parametrize("likeness", ["quoted", "footer"])
def test_model_separates_similar_texts_with_different_labels(spark, likeness):
    texts = [
        prose(n, 60) + f" {prose(999, 140)}" * (likeness == "footer")
        for n in range(400)
    ]
    for n in range(100):
        base_text = texts[n + 100 * (likeness == "quoted")]
        texts[n] = f"{' '.join(random.Random(n).sample(INSULTS, 3))} {base_text}"
    documents_df = make_documents_df(spark, texts)
    model = fit_toxicity_model(
        documents_df, make_labels_df(spark, [1] * 100 + [0] * 300)
    )
    clean_ids = [
        id_
        for (id_,) in collect_sorted_tuples(model.keep_clean(documents_df), "doc_id")
    ]
    assert (
        sum(id_ < 100 for id_ in clean_ids) <= 5
        and sum(id_ >= 100 for id_ in clean_ids) >= 285
    )


def test_only_confirmed_duplicates_with_same_label_are_downweighted(spark):
    text = prose(1, 200)
    texts = [
        text,
        text,
        f"{text} more",
        text.upper(),
        text,
        f"{text} {prose(2, 100)}",
        None,
    ]
    labels_df = make_labels_df(spark, [1, 1, 1, 1, 0, 1, 1])
    with labelled_examples(
        make_documents_df(spark, texts), labels_df, 100
    ) as examples_df:
        weights = [
            weight
            for _, weight in collect_sorted_tuples(examples_df, "doc_id", "weight")
        ]
    assert weights == pytest.approx([1 / 3] * 3 + [1] * 4)


def test_log_odds_and_scores_match_reference_implementation(spark):
    texts = [make_toxic_text(n, 30, 3 * (n % 2)) for n in range(60)]
    documents_df = make_documents_df(spark, texts)
    model = fit_toxicity_model(documents_df, make_labels_df(spark, [0, 1] * 30))
    tokenized_texts = [text.replace(".", "").split() for text in texts]
    clean_counts, toxic_counts = (
        Counter(sum(tokenized_texts[label::2], [])) for label in (0, 1)
    )
    prior = 5 / (clean_counts.total() + toxic_counts.total())
    for word in INSULTS:
        rates = [
            counts[word] / counts.total() + prior
            for counts in (toxic_counts, clean_counts)
        ]
        assert model.markers[word] == pytest.approx(np.log(rates[0] / rates[1]))

    def reference_score(tokens: list[str]) -> float:
        markers = model.markers
        scores = [
            markers.get(word, markers.get(f"{word[:5]}*", model.other_words))
            for word in tokens
        ]
        baseline = np.log(model.rate * len(tokens))
        surprise = sum(
            max(s - baseline, 0) for *_, s in reference_segments(scores, 0, len(tokens))
        )
        return float(model.calibration.probability(surprise))

    scores_df = documents_df.select("doc_id", model.score())
    assert_same_rows(scores_df, list(enumerate(map(reference_score, tokenized_texts))))


def test_examples_without_duplicate_candidates_are_not_shuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = [random.Random(n).randbytes(5000).hex(" ", 5) for n in [0, *range(99)]]
    documents_df = make_documents_df(spark, texts).localCheckpoint()
    bytes_before = shuffled_bytes(spark)
    with labelled_examples(
        documents_df, make_labels_df(spark, [1] * 100), 100
    ) as examples_df:
        assert shuffled_bytes(spark) - bytes_before < sum(map(len, texts)) / 4
        weights = [
            weight
            for _, weight in collect_sorted_tuples(examples_df, "doc_id", "weight")
        ]
    assert weights == [0.5] * 2 + [1] * 98

"""Test PII detection and redaction. All names, addresses, numbers and tokens are synthetic."""

import re
import time
from itertools import product

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from stridelake.llm.crf import LinearChainCRF
from stridelake.llm.pii import fit_pii_tagger
from stridelake.llm.pii_examples import bootstrap_examples
from stridelake.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from tests.llm.corpus import make_documents_df, prose
from tests.support.compare import assert_same_rows, rows_of

EXAMPLES_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


def reference_spans(text: str) -> list[tuple]:
    def get_reversed_digits(value: str) -> list[int]:
        return [int(char) for char in reversed(value) if char.isdigit()]

    def luhn_checksum(value: str) -> int:
        return (
            sum(
                sum(divmod(d * (1 + i % 2), 10))
                for i, d in enumerate(get_reversed_digits(value))
            )
            % 10
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda value: max(map(int, value.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(get_reversed_digits(value)) <= 19
            and not luhn_checksum(value),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(get_reversed_digits(value)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(PATTERN_KINDS, rules)
        for match in re.finditer(pattern, text)
        if is_valid(match.group())
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    *"@.- +(é1",
    "a@b.c",
    "a.b",
    "0255.",
    "256.",
    "10000.",
    "1.2.3",
    "0000 0000 ",
    "+1 555 01",
]


@settings(max_examples=2_000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert sorted(find_pattern_spans(text)) == sorted(reference_spans(text))


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", "@a.", "+1 ", "1 ", "+1((((((((("]
)
def test_patterns_take_linear_time(unit):
    start_time = time.process_time()
    find_pattern_spans(unit * 200_000)
    assert time.process_time() - start_time < 3


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 1, 5, 3, 2] * 150)
    model = LinearChainCRF(rng.normal(size=(9, 3)), rng.normal(size=(4, 3)))
    features = rng.integers(9, size=(2, lengths.sum()))
    best_tags = []
    marginals = []
    transition_counts = np.zeros((4, 3))
    for emissions in np.split(
        model.weights[features].sum(axis=0), np.cumsum(lengths)[:-1]
    ):
        paths = np.array(list(product(range(3), repeat=len(emissions))))
        prev_tags = np.column_stack([np.full(len(paths), 3), paths[:, :-1]])
        path_weights = np.exp(
            (
                emissions[range(len(emissions)), paths]
                + model.transitions[prev_tags, paths]
            ).sum(axis=1)
        )
        best_tags += paths[path_weights.argmax()].tolist()
        marginals += [
            np.bincount(tags, path_weights / path_weights.sum()) for tags in paths.T
        ]
        np.add.at(
            transition_counts,
            (prev_tags, paths),
            path_weights[:, None] / path_weights.sum(),
        )
    assert model.decode(features, lengths).tolist() == best_tags
    for actual, expected in zip(
        model.expectations(features, lengths), (marginals, transition_counts)
    ):
        assert actual == pytest.approx(np.array(expected))


def reference_viterbi(emissions: np.ndarray, transitions: np.ndarray) -> list[int]:
    best_scores, paths = emissions[0] + transitions[-1], [
        [tag] for tag in range(emissions.shape[1])
    ]
    for emission in emissions[1:]:
        candidate_scores = best_scores[:, None] + transitions[:-1] + emission
        best_scores = candidate_scores.max(axis=0)
        paths = [
            [*paths[prev_tag], tag]
            for tag, prev_tag in enumerate(candidate_scores.argmax(axis=0))
        ]
    return paths[best_scores.argmax()]


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 2**32), st.floats(0, 6), st.lists(st.integers(1, 60), max_size=8))
@example(30153, 2.6875, [17, 9, 1, 1, 4, 60, 60, 60])
@example(45, 2.6909144109336447, [1, 1, 1, 58, 60, 7, 60])
def test_pruning_non_entity_tokens_preserves_decoded_tags(
    seed, outside_tag_bias, lengths
):
    rng = np.random.default_rng(seed)
    lengths = np.array(lengths, np.int64)
    weights = rng.normal(size=(30, 5))
    transitions = rng.normal(size=(6, 5))
    weights[3:, 0] += outside_tag_bias
    transitions[[0, 1, 2, 5], 4] = -1e4
    features = rng.integers(30, size=(2, lengths.sum()))
    sequences = np.split(weights[features].sum(axis=0), np.cumsum(lengths))[:-1]
    expected = [
        tag
        for emissions in sequences
        for tag in reference_viterbi(emissions, transitions)
    ]
    assert (
        LinearChainCRF(weights, transitions).decode(features, lengths).tolist()
        == expected
    )


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_pii_tagger(
        bootstrap_examples(make_documents_df(spark, list(map(prose, range(500)))))
    )


def test_held_out_precision_and_recall(spark, tagger):
    held_out_df = make_documents_df(spark, list(map(prose, range(500, 900))))
    held_out_rows = rows_of(bootstrap_examples(held_out_df, 600, seed=1))
    predicted = enumerate(tagger.find([row["text"] for row in held_out_rows]))
    predicted = {(i, *span[:3]) for i, spans in predicted for span in spans}
    expected = {
        (i, *span.values())
        for i, row in enumerate(held_out_rows)
        for span in row["spans"]
    }
    # Exclude cards: most synthetic ones fail the Luhn check, and other long numbers pass by chance.
    predicted, expected = (
        {span for span in spans if span[1] != "card"} for spans in (predicted, expected)
    )
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_redaction_masks_pii_and_preserves_similar_non_pii_text(spark, tagger):
    non_pii_text = "The United States signed on 2020-01-15; version 2.4.1 is at 999.1.1.1 for $1,299.00"
    expected_by_text = {
        "😀 my name is Zoé Martin, born 12/03/1984.": "😀 my name is [NAME], born [BIRTH_DATE].",
        "Call (415) 555-0134\nor zoe [at] mail [dot] com": "Call [PHONE]\nor [EMAIL]",
        "pay by 4111 1111 1111 1111 from 10.0.0.1@a.org": "pay by [CARD] from [EMAIL]",
        f"{prose(1, 200_000)} lives at 21 Baker Street": f"{prose(1, 200_000)} lives at [ADDRESS]",
        non_pii_text: non_pii_text,
    }
    redacted_df = make_documents_df(spark, list(expected_by_text)).select(
        "doc_id", tagger.redacted()
    )
    assert_same_rows(redacted_df, list(enumerate(expected_by_text.values())))


def test_edge_case_rows_have_no_spans(tagger, odd_documents, odd_rows):
    assert odd_documents.select(tagger.spans()).collect() == [([],)] * len(odd_rows)


def test_learns_new_entity_type_from_custom_training_data(spark):
    rows = [(f"badge B-{n:03d} was seen", [("badge", 6, 11)]) for n in range(200)]
    rows += [(prose(n, 9), None) for n in range(200)] + [
        (None, None),
        ("", [None, (None, 0, 1)]),
    ]
    tagger = fit_pii_tagger(spark.createDataFrame(rows, EXAMPLES_SCHEMA))
    assert tagger.find(["the badge C-777 was lost", prose(1)]) == [
        [("badge", 10, 15, False)],
        [],
    ]


def test_falls_back_to_patterns_without_training_data(spark):
    tagger = fit_pii_tagger(spark.createDataFrame([], EXAMPLES_SCHEMA))
    assert tagger.find(["Mr. Abel Baker: a@b.org"]) == [[("email", 16, 23, True)]]


def test_accuracy_counts_exact_span_matches_per_entity_type(spark):
    empty_df = spark.createDataFrame([], EXAMPLES_SCHEMA)
    pattern_tagger = fit_pii_tagger(empty_df)
    rows = [
        ("a@b.org or c@d.org", [("email", 0, 7), ("email", 0, 7), ("email", 11, 17)]),
        ("Abel at 10.0.0.1", [("name", 0, 4), None, (None, 0, 1), ("ip", None, 3)]),
        ("e@f.org g@h.org", None),
        (None, None),
    ]
    expected = [("email", 2, 4, 1, 0.25, 0.5), ("ip", 0, 1, 0, 0.0, None)]
    expected += [("name", 1, 0, 0, None, 0.0)]
    assert_same_rows(
        pattern_tagger.accuracy(spark.createDataFrame(rows, EXAMPLES_SCHEMA)), expected
    )
    assert pattern_tagger.accuracy(empty_df).isEmpty()

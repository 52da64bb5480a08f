import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stridelake.llm.language_model import SubwordModel, count_words, score_documents
from stridelake.llm.token_ids import get_tokenizer_path
from tests.llm.corpus import make_documents_df, lowercase_words, prose
from tests.support.compare import assert_same_rows

PIECES = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aba", b" ab", b"bb", "é".encode()]
TOY_MODEL = SubwordModel.from_scores(
    {piece: -1 - rank / 3 for rank, piece in enumerate(PIECES)}
)
PIECE_PROBABILITIES = dict(zip(TOY_MODEL.table.pieces, np.exp(TOY_MODEL.log_weights)))
WORDS = st.lists(st.text("abéz", min_size=1, max_size=7).map(str.encode), max_size=5)


def segmentations(encoded: bytes) -> list[list[bytes]]:
    prefixes = [
        encoded[:end]
        for end in range(1, len(encoded) + 1)
        if encoded[:end] in PIECE_PROBABILITIES
    ]
    return [
        [prefix, *rest]
        for prefix in prefixes
        for rest in segmentations(encoded[len(prefix) :])
    ] or [[]]


def chance(segmentation: list[bytes]) -> float:
    return math.prod(map(PIECE_PROBABILITIES.get, segmentation))


def reference_score(text: str | None) -> float:
    """Compute log10 probability with the forward algorithm over the full text, not per word."""
    encoded = "".join(f" {word}" for word in lowercase_words(text)).encode()
    forward = [0.0]
    for end in range(1, len(encoded) + 1):
        starts = [
            start
            for start in range(max(end - 3, 0), end)
            if encoded[start:end] in PIECE_PROBABILITIES
        ]
        log_probs = [
            forward[start] + math.log(PIECE_PROBABILITIES[encoded[start:end]])
            for start in starts
        ]
        forward.append(np.logaddexp.reduce(log_probs))
    return float(forward[-1] + TOY_MODEL.log_end) / math.log(10)


@settings(deadline=None)
@given(WORDS)
def test_lattice_sums_over_all_segmentations(words):
    expected = [
        math.log(sum(map(chance, segmentations(b" " + word)))) for word in words
    ]
    assert TOY_MODEL.lattice(words).log_probabilities == pytest.approx(expected)


@settings(deadline=None)
@given(WORDS)
def test_expected_counts_weight_segmentations_by_posterior(words):
    expected = Counter()
    for count, word in enumerate(words, 1):
        word_segmentations = segmentations(b" " + word)
        for segmentation in word_segmentations:
            for piece in segmentation:
                expected[piece] += (
                    count * chance(segmentation) / sum(map(chance, word_segmentations))
                )
    actual = TOY_MODEL.lattice(words).expected_uses(np.arange(len(words)) + 1)
    assert actual == pytest.approx(
        [expected[piece] for piece in TOY_MODEL.table.pieces]
    )


@pytest.mark.parametrize("common_words", [3, 100_000])
def test_edge_case_scores_match_reference_regardless_of_broadcast_size(
    odd_documents, odd_rows, common_words
):
    doc_tokens = [[*lowercase_words(text), None] for _, text in odd_rows]
    train_counts = Counter(
        t
        for (id_, _), tokens in zip(odd_rows, doc_tokens)
        if id_ and id_ % 2
        for t in tokens
    )
    smoothed_total = train_counts.total() + 0.5 * (len(train_counts) + 1)
    expected = [
        (id_, len(tokens), sum(token in train_counts for token in tokens))
        + (
            sum(
                math.log10((train_counts[token] + 0.5) / smoothed_total)
                for token in tokens
            ),
            reference_score(text),
        )
        for (id_, text), tokens in zip(odd_rows, doc_tokens)
    ]
    counts = count_words(odd_documents, training=col("doc_id") % 2 == 1)
    assert (counts.tokens, counts.kinds) == (train_counts.total(), len(train_counts))
    assert_same_rows(
        score_documents(odd_documents, TOY_MODEL, counts, common_words), expected
    )


def test_adaptation_preserves_vocabulary_and_improves_held_out_likelihood(spark):
    documents_df = make_documents_df(spark, [prose(seed) for seed in range(40)])
    counts = count_words(documents_df, training=col("doc_id") < 30)
    base_model = SubwordModel.from_sentencepiece(
        get_tokenizer_path("piece_bpe_32k.model")
    )
    adapted_model = base_model.adapted_to(counts)
    assert adapted_model.table.pieces == base_model.table.pieces
    assert np.exp(adapted_model.log_weights).sum() + np.exp(
        adapted_model.log_end
    ) == pytest.approx(1)
    base_score, adapted_score = (
        score_documents(documents_df.filter("doc_id >= 30"), model, counts)
        .agg(F.sum("score"))
        .first()
        for model in (base_model, adapted_model)
    )
    assert 0.8 * base_score[0] < adapted_score[0] < 0


def test_scoring_handles_empty_input_and_empty_training_set(spark, no_documents):
    counts = count_words(no_documents, lit(True))
    assert (
        score_documents(no_documents, TOY_MODEL.adapted_to(counts), counts).collect()
        == []
    )
    scored_df = score_documents(make_documents_df(spark, ["a b"]), TOY_MODEL, counts)
    assert_same_rows(scored_df, [(0, 3, 0, 0.0, reference_score("a b"))])

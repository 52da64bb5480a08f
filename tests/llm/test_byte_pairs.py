from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from stridelake.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    Vocabulary,
    read_ranks,
)
from stridelake.llm.tasks import WordCache
from stridelake.llm.texts import Texts
from stridelake.llm.token_ids import ID_TYPE, packed_ids, get_tokenizer_path
from tests.support.compare import assert_same_rows

VOCABULARY_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85\u00a0\u1680\u2003\u205f\u3000'sleé-=.01漢😀",
    "the",
    "ing",
    "'ll",
    "aaa",
]


@cache
def coders(name: str) -> tuple[Vocabulary, tiktoken.Encoding]:
    ranks = read_ranks(get_tokenizer_path(name))
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return Vocabulary(ranks), reference


def assert_matches_tiktoken(name: str, texts: list[str]) -> None:
    vocabulary, reference = coders(name)
    packed = vocabulary.encode(Texts(pa.array(texts, pa.binary()))).to_pylist()
    ids = [np.frombuffer(value, ID_TYPE).tolist() for value in packed]
    assert ids == list(map(reference.encode_ordinary, texts))


@pytest.mark.parametrize("name", VOCABULARY_FILES)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        max_size=4,
    )
)
def test_token_ids_match_tiktoken(name, texts):
    assert_matches_tiktoken(name, texts)


@pytest.mark.parametrize("name", VOCABULARY_FILES)
def test_long_runs_and_concatenated_tokens_match_tiktoken(name):
    _, reference = coders(name)
    sampled_ids = np.random.default_rng(0).integers(50_000, size=(300, 12)).tolist()
    concatenated = [reference.decode(ids).replace(" ", "") for ids in sampled_ids]
    assert_matches_tiktoken(
        name, [*concatenated, *[unit * 10_001 for unit in ("a", "-", "ab", "0", " ")]]
    )


@settings(deadline=None)
@given(st.lists(st.binary(), max_size=4))
def test_arbitrary_bytes_round_trip(values):
    vocabulary, _ = coders(VOCABULARY_FILES[0])
    ids = vocabulary.encode(Texts(pa.array(values, pa.binary())))
    assert vocabulary.decode(Texts(ids)).to_pylist() == values


def test_codec_columns_handle_edge_case_rows(
    spark, odd_documents, odd_rows, no_documents
):
    codec, (_, reference) = BytePairCodec(
        spark, read_ranks(get_tokenizer_path(VOCABULARY_FILES[0]))
    ), coders(VOCABULARY_FILES[0])
    texts = [text or "" for _, text in odd_rows]
    expected = [
        (packed_ids(reference.encode_ordinary(text)), text.encode()) for text in texts
    ]
    assert_same_rows(
        odd_documents.select(codec.encode(), codec.decode(codec.encode())), expected
    )
    assert_same_rows(
        odd_documents.select(codec.round_trip().alias("r")).select("r.*"), expected
    )
    assert no_documents.select(codec.encode()).collect() == []


def test_rejects_unknown_token_ids_and_incomplete_vocabularies():
    with pytest.raises(IndexError):
        coders(VOCABULARY_FILES[0])[0].decode(Texts(pa.array([packed_ids([60_000])])))
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary({b"a": 0})


def test_full_word_cache_retains_earliest_entries():
    word_cache = WordCache(capacity=8)
    miss_batches = []
    words = [b"%d" % i for i in range(20)]
    for _ in range(2):
        assert (
            word_cache.results(
                words, lambda misses: miss_batches.append(misses) or misses
            )
            == words
        )
    assert miss_batches == [words, words[6:]]

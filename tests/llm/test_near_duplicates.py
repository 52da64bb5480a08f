import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stridelake.llm.collisions import SimilarityConfig, PostingLists
from stridelake.llm.components import find_component_roots
from stridelake.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from stridelake.llm.shingles import ShingleSets
from stridelake.llm.texts import Texts
from tests.llm.corpus import make_documents_df, lowercase_words, prose
from tests.support.compare import assert_same_rows
from tests.support.work import shuffled_bytes


def shingles(text: str | None) -> set[tuple]:
    words = lowercase_words(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force(texts: list) -> list[tuple]:
    shingle_sets, groups = list(map(shingles, texts)), list(range(len(texts)))
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if (
            set_a
            and groups[a] != groups[b]
            and 100 * len(set_a & set_b) >= 75 * len(set_a | set_b)
        ):
            low, high = sorted([groups[a], groups[b]])
            groups = [low if group == high else group for group in groups]
    return [
        (id_, len(shingle_sets[id_]), group, id_ == group)
        for id_, group in enumerate(groups)
    ]


def make_numbered_text(start: int, end: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.parametrize(("seed", "block_shingles"), [(1, 1_000_000), (2, 3_000)])
def test_groups_match_brute_force(spark, seed, block_shingles):
    rng = random.Random(seed)
    dense_cluster = [
        apply_random_edits(prose(1, 100), rng.randrange(6), rng) for _ in range(200)
    ]
    revisions = [prose(2, 80)]
    for _ in range(120):
        revisions.append(
            apply_random_edits(rng.choice(revisions), rng.randrange(1, 4), rng)
        )
    overlap_chain = [
        make_numbered_text(12 * step, 12 * step + 100, "c") for step in range(40)
    ]
    boilerplate = [f"{prose(3, 90)} {prose(100 + n, n % 50)}" for n in range(100)]
    threshold_cases = [
        make_numbered_text(0, 104),
        make_numbered_text(0, 79),
        make_numbered_text(0, 104, "v"),
        make_numbered_text(0, 78, "v"),
    ]
    texts = [
        *dense_cluster,
        *revisions,
        *overlap_chain,
        *boilerplate,
        *threshold_cases,
        *map(prose, range(4, 40)),
    ]
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        make_documents_df(spark, texts), block_shingles=block_shingles
    )
    assert_same_rows(groups_df, brute_force(texts))


def test_grouping_handles_edge_case_rows(odd_documents, odd_rows):
    group_by_text = {"One": 3, prose(1): 12}
    expected = [
        (id_, len(shingles(text)), group_by_text.get(text, id_))
        for id_, text in odd_rows
    ]
    groups_df = near_duplicate_groups(odd_documents)
    assert_same_rows(groups_df, [(*row, row[0] == row[2]) for row in expected])


def test_deduplication_keeps_one_unmodified_row_per_group(odd_documents):
    expected_df = odd_documents.filter(
        "doc_id IS NULL OR doc_id NOT IN (4, 13)"
    ).distinct()
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.dtypes == odd_documents.dtypes
    assert_same_rows(deduplicated_df, expected_df)


def test_minhash_collision_rate_matches_jaccard_similarity():
    texts = [
        make_numbered_text(0, length, f"s{n}-")
        for n in range(400)
        for length in (104, 79)
    ]
    signatures = ShingleSets(Texts(pa.array(texts, pa.binary())), 5).signatures(64)
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(64 * 0.75, abs=0.6)
    assert collisions.std() == pytest.approx((64 * 0.75 * 0.25) ** 0.5, rel=0.15)
    assert collisions.min() > SimilarityConfig().min_collisions > 64 * 0.4


@settings(deadline=None)
@given(
    st.lists(
        st.sets(st.integers(0, 24), min_size=12).map(sorted), min_size=1, max_size=12
    )
)
def test_prefix_and_skip_merging_finds_all_rows_meeting_collision_threshold(rows):
    posting_lists = PostingLists(pa.chunked_array([rows]), min_collisions=11)
    expected = [n for n, keys in enumerate(rows) if len(set(keys) & set(rows[0])) >= 11]
    assert sorted(posting_lists.matches(0, np.ones(len(rows), bool))) == expected


def test_connected_components_of_long_path_and_star_graph(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *[(999, leaf) for leaf in range(200, 260)],
        (500, 500),
    ]
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "node bigint, other bigint")
    )
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in (*range(201, 260), 999)
    ]
    assert_same_rows(roots_df, expected)


def test_finds_duplicate_among_templated_pages_with_linear_shuffle_size(spark):
    def measure_shuffle_bytes(num_pages: int) -> int:
        texts = [
            f"{make_numbered_text(0, 200)} {make_numbered_text(0, 50, f'p{page}-')}"
            for page in range(num_pages)
        ]
        documents_df = make_documents_df(spark, [*texts, f"{texts[7]} postscript"])
        bytes_before = shuffled_bytes(spark)
        groups_df = near_duplicate_groups(documents_df, block_shingles=10_000)
        assert_same_rows(
            groups_df.filter("NOT kept").select("doc_id", "component_id"),
            [(num_pages, 7)],
        )
        return shuffled_bytes(spark) - bytes_before

    assert measure_shuffle_bytes(1_200) < 2.3 * measure_shuffle_bytes(600)

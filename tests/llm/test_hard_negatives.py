import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from stridelake.llm.anchor_tree import (
    cast_to_exact_dtype,
    score_candidates_along_tree,
    build_spanning_tree,
)
from stridelake.llm.hard_negatives import mine_hard_negatives
from tests.support.compare import assert_same_rows
from tests.support.failures import losing_shuffle_output

SCHEMA = "vec_id bigint, label int, embedding array<double>"


def brute_force(rows: list[tuple], anchor_step: int) -> list[tuple]:
    valid_rows = {
        id_: (label, [math.floor(256 * x) for x in vector])
        for id_, label, vector in rows
        if None not in (id_, label, vector, *(vector or []))
        and all(map(math.isfinite, vector))
    }
    triplets = []
    for anchor, (label, anchor_vector) in (
        (id_, row) for id_, row in valid_rows.items() if id_ % anchor_step == 0
    ):
        scores = {
            id_: sum(a * b for a, b in zip(anchor_vector, candidate))
            for id_, (_, candidate) in valid_rows.items()
        }
        ranked_ids = sorted(
            valid_rows.keys() - {anchor}, key=lambda id_: (-scores[id_], id_)
        )
        negatives = [id_ for id_ in ranked_ids if valid_rows[id_][0] != label]
        for positive in [id_ for id_ in ranked_ids if valid_rows[id_][0] == label][:5]:
            positive_score = scores[positive]
            hard_negatives = [
                id_
                for id_ in negatives
                if 80 * positive_score <= 100 * scores[id_] <= 100 * positive_score
            ][:5]
            triplets += [
                (anchor, positive, rank, id_, positive_score, scores[id_])
                for rank, id_ in enumerate(hard_negatives, 1)
            ]
    return triplets


def make_clustered_vectors(
    count: int, cluster_std: float, dimension: int = 16
) -> np.ndarray:
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(12, dimension))
    return rng.normal(centroids[rng.integers(12, size=count)], cluster_std)


@pytest.mark.parametrize(
    ("tree_size", "block_size", "broadcasts"),
    [(4_096, 32_768, "10m"), (25, 150, "10m"), (6, 300, "-1")],
)
def test_mining_matches_brute_force(
    spark, configure, tree_size, block_size, broadcasts
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcasts})
    vectors = make_clustered_vectors(400, 0.1).tolist()
    edge_case_vectors = [[0.0] * 16, [], vectors[1][:9], [x * 1e5 for x in vectors[2]]]
    vectors += [vectors[0]] * 100 + edge_case_vectors * 5
    rows = [(id_ - 50, id_ % 3, vector) for id_, vector in enumerate(vectors)]
    invalid_vectors = [None, [1.0, None], [math.nan], [-math.inf]]
    rows += [(1000 + 5 * n, 1, vector) for n, vector in enumerate(invalid_vectors)]
    rows += [
        rows[0],
        (None, 1, vectors[0]),
        (2000, None, vectors[0]),
        (2005, 77, vectors[0]),
    ]
    clashing_columns = dict.fromkeys(
        ["row", "vector", "is_anchor", "tree", "block", "rank"], lit("own")
    )
    vectors_df = spark.createDataFrame(rows, SCHEMA).withColumns(clashing_columns)
    size_kwargs = {"tree_size": tree_size, "block_size": block_size}
    with losing_shuffle_output(spark):
        mined_df = mine_hard_negatives(
            vectors_df, col("vec_id") % 5 == 0, **size_kwargs
        )
    assert_same_rows(mined_df, brute_force(rows, 5))


@pytest.mark.parametrize("rows", [[], [(1, 1, [1.0])]], ids=["no rows", "no anchors"])
def test_mining_without_anchors_returns_no_rows(spark, rows):
    assert (
        mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), lit(False)).collect()
        == []
    )


def test_pruning_skips_most_dot_products_and_keeps_all_candidates_in_score_range():
    candidates = np.floor(256 * make_clustered_vectors(3_000, 0.03, 64))
    anchors = candidates[:200]
    scores = anchors @ candidates.T
    score_ranges = [[(0.8 * max_score, max_score)] for max_score in scores.max(axis=1)]
    results = list(
        score_candidates_along_tree(
            anchors, build_spanning_tree(anchors), score_ranges, candidates
        )
    )
    assert sorted(anchor for anchor, _, _ in results) == list(range(200))
    for anchor, indices, actual_scores in results:
        assert (actual_scores == scores[anchor, indices]).all()
        assert set(np.flatnonzero(scores[anchor] >= score_ranges[anchor][0][0])) <= set(
            indices
        )
    assert sum(len(indices) for _, indices, _ in results) < scores.size / 5


def test_spanning_tree_connects_nearest_anchors():
    assert build_spanning_tree(np.array([[0.0], [9], [1], [7], [3]])).tolist() == [
        -1,
        3,
        0,
        4,
        2,
    ]


@pytest.mark.parametrize("largest", [3, 360, 600, 8_000_000, 300_000_000])
def test_dot_products_are_exact_in_selected_dtype(largest):
    vectors = np.random.default_rng(1).integers(largest - 3, largest, size=(20, 64))
    anchors, candidates = cast_to_exact_dtype(
        vectors.astype(float), vectors.astype(float)
    )
    assert ((candidates @ anchors[0]).astype(np.int64) == vectors @ vectors[0]).all()


def test_rejects_scores_that_overflow_int64():
    with pytest.raises(ValueError, match="64 bits"):
        cast_to_exact_dtype(np.array([[4e9]]), np.array([[4e9]]))

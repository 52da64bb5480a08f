import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from stridelake.llm.multi_index import build_multi_index, shortlist_candidates
from stridelake.llm.quantizer import Quantizer
from tests.llm.corpus import with_clashing_columns
from tests.support.compare import assert_same_rows, collect_sorted_tuples


def make_vectors_df(spark, rows: list[tuple]):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table).repartition(3))


def brute_force(vectors: dict[int, list], query_ids) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    neighbours = []
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - vectors[query_id], axis=1)
        nearest = [
            row for row in np.lexsort((ids, distances))[:11] if ids[row] != query_id
        ][:10]
        neighbours += [
            (query_id, n + 1, int(ids[r]), float(distances[r]))
            for n, r in enumerate(nearest)
        ]
    return neighbours


def test_nearest_cells_yields_all_cells_by_ascending_summed_distance():
    sample = np.random.default_rng(0).normal(size=(200, 5))
    quantizer = Quantizer.fit(sample, side=7)
    visited = list(quantizer.nearest_cells(sample[0]))
    assert visited == np.argsort(quantizer.cell_distances(sample[0])).tolist()
    assert visited[0] == quantizer.cells_of(sample)[0]


@pytest.mark.parametrize(("clusters", "highest_share"), [(1, 0.8), (40, 0.1)])
def test_recall_against_brute_force(spark, clusters, highest_share):
    rng = np.random.default_rng(1)
    centroids = 5 * rng.normal(size=(clusters, 32))
    points = centroids[rng.integers(clusters, size=3000)] + rng.normal(size=(3000, 32))
    vectors_df = make_vectors_df(spark, list(enumerate(points)))
    index = build_multi_index(vectors_df, sample_size=1500)
    queries_df = vectors_df.filter("vec_id % 50 = 0")

    expected = brute_force(dict(enumerate(points)), range(0, 3000, 50))
    retrieved = set(
        collect_sorted_tuples(index.search(queries_df), "query_id", "vec_id")
    )
    recall = np.mean([(query_id, id_) in retrieved for query_id, _, id_, _ in expected])
    assert recall >= 0.9 and index.share < highest_share
    assert index.recall(queries_df) == pytest.approx(recall)


@pytest.mark.parametrize(
    ("centre", "scale", "most"), [(0, 1, 60), (1e9, 1, 500), (0, 1e-162, 500)]
)
def test_shortlist_keeps_neighbours_and_ties_despite_rounding_error(
    centre, scale, most
):
    rng = np.random.default_rng(3)
    points = centre + scale * rng.normal(size=(500, 16))
    points[::10] = points[0]
    queries = points[:40]
    candidate_mask = rng.random((40, 500)) < 0.6
    for query, is_candidate, shortlist in zip(
        queries,
        candidate_mask,
        shortlist_candidates(queries, points, candidate_mask, 10),
        strict=True,
    ):
        distances = np.where(
            is_candidate, np.linalg.norm(points - query, axis=1), np.inf
        )
        nearest = np.flatnonzero(distances <= np.sort(distances)[9])
        assert (
            set(nearest) <= set(shortlist)
            and is_candidate[shortlist].all()
            and len(shortlist) <= most
        )


def test_splits_skewed_cell_and_breaks_ties_by_smallest_id(spark):
    points = np.random.default_rng(2).integers(1, 5, size=(900, 3)).astype(float)
    points[::3] = points[0]
    vectors_df = make_vectors_df(spark, list(enumerate(points)))
    index = build_multi_index(vectors_df, block_size=50)
    assert index.blocks.agg(F.max(length("ids") / 8)).first()[0] < 100
    neighbours_df = index.search(vectors_df.filter("vec_id % 100 = 0"), share=1)
    assert_same_rows(
        neighbours_df, brute_force(dict(enumerate(points)), range(0, 900, 100))
    )


def test_excludes_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {-7: [1.0, 2.0], 1: [1.0, 2.0], 2: [4.0, 6.0], 3: [0.0, 1.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    duplicate_or_null_id_rows = [(1, [1.0, 2.0]), (2, [5.0, 0.0]), (None, [1.0, 1.0])]
    vectors_df = make_vectors_df(
        spark,
        [
            *valid_vectors.items(),
            *enumerate(invalid_vectors, 10),
            *duplicate_or_null_id_rows,
        ],
    )
    with pytest.warns(UserWarning, match="1 vectors not of length 2"):
        index = build_multi_index(vectors_df)
    assert_same_rows(
        index.search(vectors_df), brute_force(valid_vectors, valid_vectors)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_rows_for_empty_or_single_vector_index(spark, rows):
    vectors_df = make_vectors_df(spark, rows)
    assert build_multi_index(vectors_df).search(vectors_df).collect() == []

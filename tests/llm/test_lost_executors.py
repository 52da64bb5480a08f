"""Test that row-numbering and iterative operators are deterministic under shuffle recomputation."""

import pytest

from stridelake.llm import queries
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.failures import losing_shuffle_output


@pytest.mark.parametrize(
    "query",
    [
        queries.query_language_model_scores,
        queries.query_near_duplicates,
        queries.query_nearest_neighbours,
        queries.query_sequence_packing,
        queries.query_shards,
        queries.query_toxicity,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_store, query):
    with losing_shuffle_output(spark):
        recomputed_rows = collect_sorted_tuples(query(spark, sample_store))
    assert recomputed_rows
    assert_same_rows(query(spark, sample_store), recomputed_rows)

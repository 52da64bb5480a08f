"""Tests for partition sizing when aggregating distance from samples."""

import pytest

from stridelake.analytics.volume.steps import sum_distance_by, assign_step_blocks
from stridelake.operators import sizing
from stridelake.operators.lookups import join_by_block
from stridelake.schemas import ACTIVITY_KEY
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.recordings import NO_BROADCASTS, make_store_with_recordings


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS])
def test_distance_aggregation_repartitions_once_based_on_input_size(
    spark, tmp_path, configure, monkeypatch, capsys, settings
):
    def sum_distance_by_sport():
        sports_df = store.activities.select(*ACTIVITY_KEY, "sport")
        return sum_distance_by(
            join_by_block(assign_step_blocks(store.records), sports_df, ACTIVITY_KEY),
            "sport",
        )

    configure(settings)
    store = make_store_with_recordings(spark, tmp_path)
    expected = collect_sorted_tuples(sum_distance_by_sport())
    input_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("records.parquet/*.parquet")
    )
    num_partitions = spark.sparkContext.defaultParallelism + 11
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", input_bytes // num_partitions + 1)

    (actual_df := sum_distance_by_sport()).explain()
    assert (
        capsys.readouterr().out.count(f", {num_partitions}), REPARTITION_BY_NUM") == 1
    )
    assert_same_rows(actual_df, expected)

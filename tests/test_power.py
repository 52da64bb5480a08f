"""Tests for partition sizing in the power curve."""

from stridelake.analytics.workouts.power import power_curve
from stridelake.operators import sizing
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.recordings import make_store_with_recordings


def test_partitions_scale_with_input_without_changing_results(
    spark, tmp_path, monkeypatch, capsys
):
    store = make_store_with_recordings(spark, tmp_path)
    expected = collect_sorted_tuples(power_curve(store.activities, store.records))
    input_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("records.parquet/*.parquet")
    )
    num_partitions = spark.sparkContext.defaultParallelism + 11
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", input_bytes // num_partitions + 1)

    curve_df = power_curve(store.activities, store.records)
    curve_df.explain()
    assert (
        capsys.readouterr().out.count(f", {num_partitions}), REPARTITION_BY_NUM") == 1
    )
    assert_same_rows(curve_df, expected)

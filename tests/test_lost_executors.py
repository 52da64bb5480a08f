"""Tests that results are unchanged when Spark recomputes shuffle output lost mid-job."""

from pyspark.sql.functions import col

from stridelake.plans.imports import import_messages
from stridelake.schemas import ACTIVITIES, ACTIVITY_MESSAGES, IMPORT_LOG, LAPS, RECORDS
from stridelake.sources.store import Store
from tests.support.compare import assert_same_rows
from tests.support.failures import lose_shuffle_output, losing_shuffle_output


def test_lost_shuffle_output_is_recomputed(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    shuffled_df = (
        spark.range(10).mapInArrow(count_rows, "id bigint").repartition(2, col("id"))
    )
    assert (
        len(shuffled_df.collect())
        == len(shuffled_df.collect())
        == rows_processed.value
        == 10
    )
    lose_shuffle_output(spark)
    assert (len(shuffled_df.collect()), rows_processed.value) == (10, 20)


def test_import_writes_same_rows_and_lap_ids_after_shuffle_loss(
    spark, sample_store, tmp_path
):
    messages_df = Store(spark, sample_store).read(ACTIVITY_MESSAGES)
    baseline_store = Store(spark, tmp_path / "calm")
    recomputed_store = Store(spark, tmp_path / "troubled")
    baseline_store.create()
    import_messages(baseline_store, messages_df)
    with losing_shuffle_output(spark):
        recomputed_store.create()
        import_messages(recomputed_store, messages_df)
    for table in (ACTIVITIES, LAPS, RECORDS, IMPORT_LOG):
        assert_same_rows(recomputed_store.read(table), baseline_store.read(table))

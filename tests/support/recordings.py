"""Bulk synthetic recordings for tests that measure the cost of processing samples."""

from pathlib import Path

from pyspark.sql import SparkSession

from stridelake.schemas import ACTIVITIES, ACTIVITY_KEY, LAPS, RECORDS
from stridelake.sources.store import Store
from tests.support.tables import write_table

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_store_with_recordings(spark: SparkSession, store_dir: Path) -> Store:
    """Build a store of 20 athletes, each with a 1,000-sample run in both January and February."""
    store = Store(spark, store_dir)
    spark.range(40_000, numPartitions=2).selectExpr(
        "id div 2000 AS athlete_id",
        "20240101080000 + id div 1000 % 2 * 100000000 AS activity_id",
        "timestampadd(SECOND, id % 1000 * 2 + id div 1000 % 2 * 31 * 86400,"
        " TIMESTAMP_NTZ '2024-01-01 08:00:00') AS timestamp",
        "int(id % 1000 + 1) AS record_number",
        "if(id % 1000 = 7, 250, 150) AS heart_rate",
        "int(id % 300) AS power",
        *[
            f"rand({seed}) AS {name}"
            for seed, name in enumerate(["distance", "speed", "altitude"])
        ],
    ).write.parquet(store.location(RECORDS))
    runs_df = (
        store.records.select(*ACTIVITY_KEY)
        .distinct()
        .selectExpr("*", "'running' AS sport")
    )
    runs_df.write.parquet(store.location(ACTIVITIES))
    write_table(store_dir, LAPS, [])
    return store

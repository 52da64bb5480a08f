"""Incrementally maintained daily stress table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from stridelake.analytics.load.stress import (
    ATHLETE_DAY_KEYS,
    score_activities,
    total_stress_score,
)
from stridelake.analytics.selection import started
from stridelake.plans.activity_rows import extract_file_activities, record_rows
from stridelake.plans.outcomes import decide_file_outcomes
from stridelake.schemas import ACTIVITIES, ACTIVITY_KEY, ACTIVITY_MESSAGES
from stridelake.sources.folders import checkpoint, new_scratch_path
from stridelake.sources.landing import ACTIVITY_KIND
from stridelake.sources.messages import parse_text_messages
from stridelake.sources.store import Store
from stridelake.sources.versions import KeyedTable


class DailyStressTable:
    """Stress per athlete and day, backed by a ledger of per-activity scores.

    Affected days are recomputed from the ledger rather than incremented. This makes merges
    idempotent, and a merge that fails between its two writes can be completed by rerunning it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.ledger = KeyedTable(
            spark, f"{path}/activities", [*ACTIVITY_KEY, "activity_date"]
        )
        self.days = KeyedTable(spark, f"{path}/days", ATHLETE_DAY_KEYS)

    def read(self) -> DataFrame:
        return self.days.read()

    def merge(self, activities: DataFrame, records: DataFrame) -> DataFrame:
        """Merge a batch of activities, including late arrivals, writing only the affected days.

        Returns the full table with an ``action`` for each day: inserted, updated or kept.
        """
        scores = score_activities(started(activities), records)
        scores = scores.select(*ACTIVITY_KEY, "activity_date", "stress_units")
        if not self.days.exists():
            self.ledger.upsert(scores)
            self.days.upsert(_aggregate_daily_stress(self.ledger.read()))
            return self.read().withColumn("action", lit("inserted"))

        before, scores = self.read(), checkpoint(scores)
        self.ledger.upsert(
            scores.join(self.ledger.rows_of(scores), ACTIVITY_KEY, "left_anti")
        )
        self.days.upsert(
            _aggregate_daily_stress(self.ledger.rows_of(scores, ATHLETE_DAY_KEYS))
        )
        return _with_action(self.read(), before)


def _aggregate_daily_stress(scores: DataFrame) -> DataFrame:
    return scores.groupBy(*ATHLETE_DAY_KEYS).agg(
        count("*").alias("activity_count"),
        total_stress_score().alias("daily_stress_score"),
    )


def _with_action(after: DataFrame, before: DataFrame) -> DataFrame:
    previous_counts = before.select(
        *ATHLETE_DAY_KEYS, col("activity_count").alias("count_before")
    )
    action = (
        when(col("count_before").isNull(), "inserted")
        .when(col("count_before") == col("activity_count"), "kept")
        .otherwise("updated")
    )
    return after.join(previous_counts, ATHLETE_DAY_KEYS, "left").select(
        *after.columns, action.alias("action")
    )


def query_merge_daily_stress(spark: SparkSession, store_dir: str) -> DataFrame:
    """Build the daily stress table in scratch space, then merge in the landed messages."""
    store = Store(spark, store_dir).snapshot()
    table = DailyStressTable(spark, new_scratch_path(spark, "daily-stress"))
    table.merge(store.activities, store.records)

    messages = parse_text_messages(store.read(ACTIVITY_MESSAGES))
    new_activities = decide_file_outcomes(
        store.branch(ACTIVITIES), ACTIVITY_KIND, extract_file_activities(messages)
    ).chosen
    return table.merge(new_activities, record_rows(messages, new_activities))

"""Join streamed samples to activities that may arrive in the store after them."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from stridelake.operators.pruning import activity_bounds, prune_by_bounds
from stridelake.schemas import ACTIVITIES, ACTIVITY_KEY
from stridelake.sources.folders import checkpoint, checkpoint_with_metrics
from stridelake.sources.store import Store
from stridelake.sources.versions import KeyedTable
from stridelake.streaming.runner import Trigger, for_each_batch


class ActivityMatcher:
    """Joins each micro-batch's per-activity rows to the store's current activities.

    Samples can arrive before their activity, and a plain stream-static join would drop any that
    are processed in between. Unmatched rows are instead buffered in a table, untouched by unrelated
    batches, until their activity arrives and triggers a new batch.
    """

    def __init__(self, store: Store, path: str):
        self.store = store
        self.decisions = KeyedTable(store.spark, path, ACTIVITY_KEY)

    def start(
        self,
        samples: DataFrame,
        aggregate_samples: Callable[[DataFrame], DataFrame],
        process_matches: Callable[[DataFrame, int], None],
        output_dir: str,
        trigger: Trigger,
    ) -> StreamingQuery:
        """Aggregate each batch of samples by activity and pass matched rows to ``process_matches``.

        Each row is delivered once with its activity's columns, and redelivered only on a replay.
        """
        activity_events = self.store.stream(ACTIVITIES, ACTIVITY_KEY).withColumn(
            "is_activity", lit(True)
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            rows = aggregate_samples(
                batch_df.filter(col("is_activity").isNull()).drop("is_activity")
            )
            process_matches(
                self._match(rows, batch_df.filter("is_activity"), batch_id), batch_id
            )

        combined_stream = samples.unionByName(activity_events, allowMissingColumns=True)
        return for_each_batch(combined_stream, process_batch, output_dir, trigger)

    def _match(
        self, rows: DataFrame, new_activities: DataFrame, batch_id: int
    ) -> DataFrame:
        if self.decisions.exists():
            rows = checkpoint(rows)
            affected_keys = checkpoint(
                rows.select(*ACTIVITY_KEY).union(new_activities.select(*ACTIVITY_KEY))
            )
            unmatched = self.decisions.rows_of(affected_keys).filter(
                col("is_matched").isNull()
            )
            rows = rows.unionByName(unmatched.select(*rows.columns))
        rows, metrics = checkpoint_with_metrics(rows, extent=activity_bounds(rows))
        stored_activities = prune_by_bounds(
            self.store.activities, metrics["extent"]
        ).select(*ACTIVITIES.columns, lit(True).alias("is_matched"))
        self.decisions.upsert(
            rows.join(stored_activities, ACTIVITY_KEY, "left"), batch_id
        )
        return self.decisions.last_written().filter("is_matched")

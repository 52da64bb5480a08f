"""Incremental replication of a store by streaming its four tables.

The streams run independently to the same target position and stage their batches in the replica.
Once all have reached it, a single commit publishes the rows atomically, so replica readers also
never see an activity without its laps and records. A long history is copied in several steps of
whole months, oldest first, so an interruption affects only the step in progress.
"""

from collections import Counter
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame

from stridelake.plans.compaction import select_parts_to_merge
from stridelake.plans.revisions import get_logged_versions, revise
from stridelake.schemas import ACTIVITIES, REVISIONS, TRAINING_TABLES, Table
from stridelake.sources.commits import StreamPosition, month_of_part, part_path
from stridelake.sources.filing import preserve_partitioning
from stridelake.sources.folders import BATCH_BYTES, get_size_bytes, exists
from stridelake.sources.landing import ACTIVITY_KIND, SLEEP_KIND
from stridelake.sources.store import Change, Snapshot, Store
from stridelake.streaming.runner import Trigger, for_each_batch

_INITIAL_RECEIVED_STATE = {"batch": -1, "parts": []}


def replicate(
    store: Store,
    replica: Store,
    partitions: int | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Sync a replica to the store's latest commit, backfilling the full history on the first run.

    Each call resumes the streams from their checkpoints in the replica and copies only undelivered
    rows, even if the store has since been compacted or had retired files deleted. Revisions in the
    store are also applied to the replica. Each step reads about ``batch_bytes`` or one month,
    whichever is larger. No Spark job runs if the replica is already up to date.
    """
    latest_commit = store.commit.number
    replica.create()
    while target := replica.transact(
        _record_target_position, store.snapshot(), latest_commit, batch_bytes
    ):
        _copy_until(target, store, replica, partitions)
    _replicate_revisions(store.snapshot(), replica)


def _record_target_position(
    change: Change, source: Snapshot, newest: int, batch_bytes: int
) -> StreamPosition | None:
    """Record and return the next step's target position, or None if the replica is caught up.

    The target is persisted before copying because a stream cannot rewind once it has reached it.
    """
    notes = change.commit.notes
    if notes.get("aim") != notes.get("reached"):
        return StreamPosition(**notes["aim"])
    current = StreamPosition(**notes.get("reached", {}))
    if current.month is None and current.commit == newest:
        return None
    if current.commit > newest:
        raise RuntimeError(
            f"{change.path} is ahead of {source.path}, so it is not its replica"
        )
    # Version 0.2 did not record positions, so its replicas' streams may be at any commit.
    is_legacy = "reached" not in notes and exists(
        change.spark, _stream_folder(change, ACTIVITIES)
    )
    target = (
        StreamPosition(newest)
        if is_legacy
        else _next_position(current, source, newest, batch_bytes)
    )
    change.notes["aim"] = vars(target)
    return target


def _next_position(
    current: StreamPosition, source: Snapshot, newest: int, batch_bytes: int
) -> StreamPosition:
    """Return the next target position. All months reach a commit before any advances past it."""
    months_in_sync = current.month is None
    base_commit, target_commit = (
        (current.commit, newest) if months_in_sync else (current.base, current.commit)
    )
    pending_bytes = Counter()
    for table in TRAINING_TABLES:
        for part, (min_commit, max_commit) in source.parts(table).items():
            if max(min_commit, current.commit_in(part) + 1) <= min(
                max_commit, target_commit
            ):
                size = get_size_bytes(source.spark, part_path(source.path, part))
                pending_bytes[month_of_part(part)] += size
    # Externally written files are not partitioned by month until compacted; copy them in one step.
    months = [] if None in pending_bytes else sorted(pending_bytes)
    total_bytes = 0
    for month in months[:-1]:
        if (total_bytes := total_bytes + pending_bytes[month]) >= batch_bytes:
            return StreamPosition(target_commit, month, base_commit)
    return StreamPosition(target_commit)


def _copy_until(
    target: StreamPosition, store: Store, replica: Store, partitions: int | None
) -> None:
    with ExitStack() as stack:
        queries = []
        for table in TRAINING_TABLES:
            is_compact = not select_parts_to_merge(store, store.parts(table))
            process_batch = partial(_stage_batch, replica, table, is_compact)
            rows, trigger = store.stream(table, until=target), Trigger(
                partitions=partitions
            )
            queries.append(
                for_each_batch(
                    rows, process_batch, _stream_folder(replica, table), trigger
                )
            )
            stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()

    with replica.change() as change:
        for table in TRAINING_TABLES:
            received = change.commit.notes.get(
                _received_note_key(table), _INITIAL_RECEIVED_STATE
            )
            if received["parts"]:
                change.add(table, received["parts"])
                change.notes[_received_note_key(table)] = received | {"parts": []}
        change.notes["reached"] = vars(target)


def _stream_folder(replica: Store, table: Table) -> str:
    return f"{replica.path}/streams/replica_{table.name}"


def _received_note_key(table: Table) -> str:
    return f"received_{table.name}"


def _stage_batch(
    replica: Store, table: Table, is_compact: bool, rows: DataFrame, batch_id: int
) -> None:
    """Write a micro-batch to the replica without publishing it, skipping replayed batches.

    A compacted table already has the file layout the replica needs, so it is not shuffled.
    """
    with replica.change() as change:
        received = change.commit.notes.get(
            _received_note_key(table), _INITIAL_RECEIVED_STATE
        )
        if batch_id > received["batch"]:
            parts = received["parts"] + change.write(
                table, preserve_partitioning(rows) if is_compact else rows
            )
            change.notes[_received_note_key(table)] = {
                "batch": batch_id,
                "parts": parts,
            }


def _replicate_revisions(source: Snapshot, replica: Store) -> None:
    latest_revision_commit = max(
        (max_commit for _, max_commit in source.parts(REVISIONS).values()), default=0
    )
    with replica.change() as change:
        if latest_revision_commit > change.commit.notes.get("revisions_followed", 0):
            for kind in (ACTIVITY_KIND, SLEEP_KIND):
                versions = get_logged_versions(source.read(REVISIONS), kind)
                revise(
                    change,
                    kind,
                    versions,
                    lambda table, _, months: source.read(table, months),
                )
            change.notes["revisions_followed"] = latest_revision_commit

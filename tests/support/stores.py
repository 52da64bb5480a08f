"""Helpers to inspect stores and simulate crashes, concurrent writes and retention cleanup."""

import shutil
from collections.abc import Callable
from pathlib import Path

from stridelake.plans.compaction import compact_store
from stridelake.schemas import TRAINING_TABLES
from stridelake.sources.store import Change, Store
from tests.support.compare import collect_sorted_tuples


class SimulatedCrash(Exception):
    pass


class CrashingStore(Store):
    """A store that crashes after writing data files but before committing them."""

    def publish(self, change: Change) -> None:
        if any(added for _, _, added in change.edits):
            raise SimulatedCrash
        super().publish(change)


class ConcurrentWriteStore(Store):
    """A store that runs ``concurrent_job`` just before each of its first ``times`` data commits."""

    def __init__(
        self, store: Store, concurrent_job: Callable[[], object], times: int = 1
    ):
        super().__init__(store.spark, store.path)
        self._rivals = [concurrent_job] * times

    def publish(self, change: Change) -> None:
        if self._rivals and any(added for _, _, added in change.edits):
            self._rivals.pop()()
        super().publish(change)


def collect_training_tables(store: Store) -> list[list[tuple]]:
    return [
        collect_sorted_tuples(store.read(table), *table.columns)
        for table in TRAINING_TABLES
    ]


def compact_and_expire(store: Store) -> None:
    """Compact a test store and delete the superseded files and directories."""
    for report in compact_store(store):
        for path in map(Path, report.retired):
            shutil.rmtree(path) if path.is_dir() else path.unlink()


def drop_last_checkpoint_commit(output_dir) -> None:
    """Delete a stream's last checkpoint commit to simulate a crash just after the batch write."""
    commits_dir = Path(output_dir) / "checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

"""Incremental file discovery that lists only the athlete folders that have changed.

State is stored in a table next to the stream's checkpoint, with one row per folder: its
modification time, the arrival time of its latest file (the high-water mark), and a digest of its
files. Folders with an unchanged modification time are skipped. For the rest, the digest shows
whether the files up to the high-water mark are unchanged; if so, only later files count as new.
Each batch therefore lists only the root and the changed folders, regardless of how many files the
other folders contain.
"""

import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, isnull, lit, pmod, when, xxhash64

from stridelake.operators.lookups import left_join_salted
from stridelake.schemas import ATHLETE_KEY
from stridelake.sources.folders import checkpoint
from stridelake.sources.landing import (
    UNREADABLE_FOLDER,
    FILE_VERSION,
    LISTING_COLUMNS,
    LandingFolder,
)
from stridelake.sources.versions import VersionPointer

# Files that landed between ``first_open`` and ``last_open`` (inclusive) are retried.
_STATE_COLUMN_TYPES = {
    "athlete_id": "bigint",
    "listed_as_of": "bigint",
    "newest": "timestamp_ntz",
    "digest": "bigint",
    "first_open": "timestamp_ntz",
    "last_open": "timestamp_ntz",
}
_SALTS_PER_FOLDER = 256


class FileDiscoveryTracker:
    """Discovers new landing files, also relisting unchanged folders every ``recheck_seconds``."""

    def __init__(
        self, folder: LandingFolder, path: str, recheck_seconds: float | None = None
    ):
        self.folder = folder
        self.pointer = VersionPointer(folder.spark, path)
        self.recheck_seconds = recheck_seconds

    def is_blank(self) -> bool:
        """Return True if no state has been saved, so the next batch treats every file as new."""
        return not self.pointer.edition()

    def offer_news(self, process_files: Callable[[DataFrame], DataFrame]) -> None:
        """Pass potentially new files to ``process_files``, then save the discovery state.

        The callback receives the ``LISTING_COLUMNS`` of those files and returns the ones to retry.
        If an older file was added, removed or modified, it receives every file in that folder.
        If it fails, no state is saved.
        """
        manifest = self.pointer.read()
        period = time.time() // self.recheck_seconds if self.recheck_seconds else None
        folders = self._folders(
            manifest, is_recheck=period not in (None, manifest.get("period"))
        )
        due_folders = folders.filter("is_due")
        salt = pmod(xxhash64("file_name"), lit(_SALTS_PER_FOLDER))
        join_on_athlete = partial(left_join_salted, keys=ATHLETE_KEY, salt=salt)

        files = join_on_athlete(
            checkpoint(self.folder.files_of(due_folders)), due_folders
        )
        version_hash = xxhash64(*FILE_VERSION)
        is_old = col("landed_at") <= col("newest")
        summaries = checkpoint(
            files.groupBy(*ATHLETE_KEY).agg(
                (bit_xor(when(is_old, version_hash)) == F.max("digest")).alias(
                    "is_intact"
                ),
                F.max("landed_at").alias("newest"),
                bit_xor(version_hash).alias("digest"),
            )
        )
        is_known = (col("is_intact") & is_old).eqNullSafe(True)
        needs_retry = col("landed_at").between(col("first_open"), col("last_open"))
        flagged_files = join_on_athlete(
            files, summaries.select(*ATHLETE_KEY, "is_intact")
        )
        candidate_files = flagged_files.filter(
            self.folder.kind.has_name() & (~is_known | needs_retry)
        )
        retry_files = process_files(candidate_files.select(*LISTING_COLUMNS))

        unreadable_folders = files.filter(col("file_name") == UNREADABLE_FOLDER)
        retry_ranges = (
            retry_files.select(*LISTING_COLUMNS)
            .union(unreadable_folders.select(*LISTING_COLUMNS))
            .groupBy(*ATHLETE_KEY)
            .agg(
                F.min("landed_at").alias("first_open"),
                F.max("landed_at").alias("last_open"),
            )
        )
        state_updates = (
            due_folders.select(*ATHLETE_KEY, col("changed").alias("listed_as_of"))
            .join(summaries, ATHLETE_KEY, "left")
            .join(retry_ranges, ATHLETE_KEY, "left")
        )
        state = state_updates.select(*_STATE_COLUMN_TYPES).union(
            folders.filter("NOT is_due").select(*_STATE_COLUMN_TYPES)
        )
        version_dir = self.pointer.new_folder()
        state.hint("rebalance").write.parquet(f"{self.pointer.path}/{version_dir}")
        self.pointer.publish(folders=[version_dir], period=period)

    def _folders(self, manifest: dict, is_recheck: bool) -> DataFrame:
        """Return the current folders with their saved state; ``is_due`` marks those to list."""
        ddl = ", ".join(map(" ".join, _STATE_COLUMN_TYPES.items()))
        paths = [
            f"{self.pointer.path}/{version_dir}"
            for version_dir in manifest.get("folders", [])
        ]
        state = self.folder.spark.read.schema(ddl).parquet(*paths)
        is_up_to_date = (col("changed") == col("listed_as_of")) & isnull("first_open")
        is_due = lit(is_recheck) | ~is_up_to_date.eqNullSafe(True)
        current_folders = self.folder.athletes().join(state, ATHLETE_KEY, "left")
        return checkpoint(current_folders.withColumn("is_due", is_due))

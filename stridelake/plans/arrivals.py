"""Incremental detection of new files in a landing folder.

Each import records a digest of the files that landed on each day. A day whose digest is unchanged
on the next run is skipped. Only files from the remaining days are looked up in the import log,
which is partitioned by landing time, so the lookup cost doesn't grow with the history.
"""

from collections.abc import Collection
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count,
    lit,
    percentile_approx,
    to_date,
    xxhash64,
    zeroifnull,
)

from stridelake.functions.dates import epoch_second
from stridelake.schemas import FILE_KEY, IMPORT_LOG
from stridelake.sources.filing import FEW_ROWS, partition_month
from stridelake.sources.folders import checkpoint_with_metrics
from stridelake.sources.landing import FILE_VERSION, FileKind
from stridelake.sources.store import Change, Store

_MAX_BATCHES = 1_000


@dataclass(frozen=True)
class Lot:
    """A batch of listed files, with its approximate file count and size in bytes."""

    listed: DataFrame
    files: int
    size: int

    def oldest_first(self, batch_bytes: int | None) -> list["Lot"]:
        """Split into batches of about ``batch_bytes``, oldest first.

        Files that landed in the same second stay in the same batch.
        """
        num_batches = (
            min(-(-self.size // batch_bytes), self.files, _MAX_BATCHES)
            if batch_bytes
            else 1
        )
        if num_batches <= 1:
            return [self]
        second = epoch_second("landed_at")
        quantiles = [i / num_batches for i in range(1, num_batches)]
        boundaries = sorted(
            set(self.listed.agg(percentile_approx(second, quantiles)).first()[0])
        )
        return [
            Lot(
                self.listed.filter(second.between(low + 1, high)),
                self.files // num_batches,
                batch_bytes,
            )
            for low, high in pairwise([-(2**62), *boundaries, 2**62])
        ]


@dataclass(frozen=True)
class Arrivals:
    """A listing of one file kind, its ``new`` files and, for a full listing, per-day digests."""

    kind: FileKind
    everything: Lot
    new: Lot
    digests: dict[str, int] | None

    def days_missing_from(self, outcomes: DataFrame) -> set[str]:
        """Return the landing days of the new files that have no row in ``outcomes``."""
        unprocessed = self.new.listed.join(outcomes, FILE_KEY, "left_anti")
        return set(unprocessed.agg(collect_set(_landing_day())).first()[0])

    def settle(self, change: Change, open_days: Collection[str] = ()) -> None:
        """Record in ``change`` that every landing day except ``open_days`` is fully processed."""
        if self.digests is None:
            return
        processed_digests = {
            day: digest for day, digest in self.digests.items() if day not in open_days
        }
        if processed_digests != change.commit.notes.get(
            _settled_days_key(self.kind), {}
        ):
            change.notes[_settled_days_key(self.kind)] = processed_digests


def find_arrivals(
    store: Store, kind: FileKind, listing: DataFrame, is_whole: bool = True
) -> Arrivals:
    """Checkpoint a full or partial landing listing and find the files not yet in the import log."""
    files, listing_metrics = checkpoint_with_metrics(listing, files=count("*"))
    day = _landing_day()
    digest = bit_xor(xxhash64(*FILE_VERSION))
    totals = {"files": count("*"), "size": zeroifnull(F.sum("size_bytes"))}
    daily_stats = (
        (files.coalesce(1) if listing_metrics["files"] <= FEW_ROWS else files)
        .groupBy(day.alias("day"), partition_month(IMPORT_LOG).alias("month"))
        .agg(
            digest.alias("digest"),
            *[total.alias(name) for name, total in totals.items()],
        )
        .collect()
    )

    def build_batch(df: DataFrame, stats: list) -> Lot:
        return Lot(df, *[sum(row[name] for row in stats) for name in totals])

    digests = {row.day: row.digest for row in daily_stats}
    processed_digests = store.commit.notes.get(_settled_days_key(kind), {})
    changed_days = sorted(
        row for row in daily_stats if processed_digests.get(row.day) != row.digest
    )
    new_batch = build_batch(
        files.filter(day.isin([row.day for row in changed_days])), changed_days
    )
    if changed_days and (
        parts := store.parts(IMPORT_LOG, {row.month for row in changed_days})
    ):
        start, end = (
            lit(row.day).cast("date") for row in (changed_days[0], changed_days[-1])
        )
        log_filter = (col("kind") == kind.name) & to_date("landed_at").between(
            start, end
        )
        logged_files = store.scan(IMPORT_LOG, parts).filter(log_filter)
        new_files, metrics = checkpoint_with_metrics(
            new_batch.listed.join(logged_files, FILE_VERSION, "left_anti"), **totals
        )
        new_batch = Lot(new_files, **metrics)
    return Arrivals(
        kind, build_batch(files, daily_stats), new_batch, digests if is_whole else None
    )


def _landing_day() -> Column:
    return col("landed_at").cast("date").cast("string")


def _settled_days_key(kind: FileKind) -> str:
    return f"settled_{kind.name}_days"

"""The store's commit log: numbered JSON files, each listing the active parts of every table."""

from collections.abc import Callable
from dataclasses import dataclass, field

from stridelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

COMMITS_FOLDER = "commits"
# Column in rewritten parts that records the commit that originally added each row.
STORED_IN = "stored_in"

# Maps each Parquet file or folder to the [first, last] commit range its rows may come from.
PartsByTable = dict[str, list[int]]


class CommitConflictError(RuntimeError):
    """A concurrent job modified the state this change was based on, so nothing was committed."""


@dataclass(frozen=True)
class Commit:
    """A log entry. ``notes`` holds small job metadata, e.g. a counter, committed with the rows."""

    number: int = 0
    tables: dict[str, PartsByTable] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


@dataclass(frozen=True)
class StreamPosition:
    """A stream offset: read up to ``commit``, or only up to ``base`` for months after ``month``.

    Rows retain their month and commit, so an offset identifies the same rows after a rewrite.
    """

    commit: int = -1
    month: int | None = None
    base: int | None = None

    def commit_in(self, part: str) -> int:
        """Return the last commit consumed from the given part."""
        month = month_of_part(part)
        is_month_consumed = self.month is None or (
            month is not None and month <= self.month
        )
        return self.commit if is_month_consumed else self.base


def numbered_file_path(folder: str, number: int) -> str:
    return f"{folder}/{number:010d}.json"


def find_latest_file_number(
    folder: str, exists: Callable[[str], bool], last_known: int = 0
) -> int:
    """Find a folder's highest consecutive file number by exponential search from ``last_known``."""
    step = 1
    while step:
        found = exists(numbered_file_path(folder, last_known + step))
        last_known, step = (
            (last_known + step, step * 2) if found else (last_known, step // 2)
        )
    return last_known


def month_of_part(part: str) -> int | None:
    """Return a part's partition month, or None if it may contain any month."""
    partition_column, _, month = part.rpartition("/")[2].partition("=")
    return int(month) if partition_column.endswith("month") else None


def part_path(store_path: str, part: str) -> str:
    """Resolve a part against the store path, leaving URIs into other stores unchanged."""
    return part if ":/" in part else f"{store_path}/{part}"

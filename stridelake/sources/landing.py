"""Landing folders: ``<root>/athlete_id=<id>/<file>``, one root per kind of file.

Tasks list the folders and read the files, so neither names nor bytes gather in one place, and
empty files and names that start with ``_`` or ``.`` count like any other. Only what lies directly
in an athlete's folder, directly under the root, has landed.
"""

import hashlib
import json
import logging
import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    format_string,
    regexp_extract,
    substring_index,
    timestamp_millis,
    when,
)
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from stridelake.functions.dates import to_gmt_ntz
from stridelake.schemas import ACTIVITIES, FILE_KEY, LAPS, RECORDS, SLEEP, Table
from stridelake.session import read_stream_from, register_pickle_by_value
from stridelake.sources.file_systems import (
    Entry,
    get_file_system,
    read_bytes,
    entries,
    is_symlink_cycle,
)
from stridelake.sources.folders import (
    BATCH_BYTES,
    TASK_BYTES,
    checkpoint_with_metrics,
    resolve_path,
)

register_pickle_by_value(__name__)

# A file overwritten under the same name is treated as a new version and revalidated.
FILE_VERSION = [*FILE_KEY, "landed_at"]
LISTING_COLUMNS = [*FILE_VERSION, "size_bytes"]
# Sentinel file name for the placeholder row of a folder we lack permission to list.
UNREADABLE_FOLDER = ""

# Accept only canonical ids; otherwise two folders could yield the same athlete and file name.
_ATHLETE_FOLDER_PATTERN = r"athlete_id=(0|-?[1-9][0-9]*)"
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "nanos": pa.int64(),
    }
)
_ENTRIES_PER_BATCH = 10_000
_FILES_PER_TASK = 2_000
_MAX_CHUNK_BYTES = 1 << 20
# With whole-second mtimes, a folder can change again within _COARSEST_NS and keep the same mtime.
_SECOND_NS, _COARSEST_NS = 10**9, 2 * 10**9


@dataclass(frozen=True)
class FileKind:
    """A kind of landed file, with its naming pattern, target table and key column.

    ``details`` lists the child tables that share the same key.
    """

    name: str
    prefix: str
    suffix: str
    table: Table
    item: str
    details: tuple[Table, ...] = ()

    @property
    def key(self) -> list[str]:
        return ["athlete_id", self.item]

    def has_name(self) -> Column:
        """Check whether ``file_name`` has this kind's prefix and suffix (case-sensitive)."""
        return col("file_name").startswith(self.prefix) & col("file_name").endswith(
            self.suffix
        )


ACTIVITY_KIND = FileKind(
    "activity", "", ".fit", ACTIVITIES, "activity_id", (LAPS, RECORDS)
)
SLEEP_KIND = FileKind("sleep", "sleep_", ".json", SLEEP, "sleep_id")


class AthleteFolders:
    """Athlete folders under a root accessible to all executors. A missing root reads as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = resolve_path(spark, str(root))

    def listing(self) -> DataFrame:
        """Return ``LISTING_COLUMNS`` for files in athlete folders, without opening other folders."""
        return self.files_of(self.athletes()).filter(
            col("file_name") != UNREADABLE_FOLDER
        )

    def athletes(self) -> DataFrame:
        """Return each folder's ``athlete_id`` and ``changed``, when a file was last added or removed.

        ``changed`` is null if the folder has no mtime, or if the next change might not update it.
        """
        athlete_id = regexp_extract(
            "path", rf"\A{_ATHLETE_FOLDER_PATTERN}\z", 1
        ).try_cast("bigint")
        mtime_ns = col("nanos")
        is_reliable = (mtime_ns % _SECOND_NS != 0) | mtime_ns.between(
            1, time.time_ns() - _COARSEST_NS
        )
        folders = self._top_level().filter(col("is_folder") & athlete_id.isNotNull())
        reliable_mtime = when(is_reliable, mtime_ns).alias("changed")
        return folders.select(athlete_id.alias("athlete_id"), reliable_mtime)

    def files_of(self, athletes: DataFrame) -> DataFrame:
        """List the given athletes' files regardless of name, including ``UNREADABLE_FOLDER`` rows."""
        folders = athletes.select(
            format_string("athlete_id=%s", "athlete_id").alias("path")
        )
        entries_df = self._entries_of(folders.repartition(self._tasks(), "path"))
        return _files_with_athlete_id(entries_df).select(*LISTING_COLUMNS)

    def tree(self) -> DataFrame:
        """List files recursively with a root-relative ``path``. Misplaced files have a null athlete.

        Each folder level is repartitioned, so a large archive is listed in parallel.
        Symlinks are followed unless they form a cycle. ``UNREADABLE_FOLDER`` rows are included.
        """
        level_df, entries_df = self._top_level(), None
        while True:
            level_df, counts = checkpoint_with_metrics(
                level_df, folders=count_if("is_folder")
            )
            entries_df = level_df if entries_df is None else entries_df.union(level_df)
            if not counts["folders"]:
                return _files_with_athlete_id(entries_df).select(
                    "path", *LISTING_COLUMNS
                )
            num_partitions = min(self._tasks(), counts["folders"])
            level_df = self._entries_of(
                level_df.filter("is_folder").repartition(num_partitions, "path")
            )

    def read(self, listing_df: DataFrame, files: int, size: int) -> DataFrame:
        """Repartition a listing based on its file count and total size, then add ``content``."""
        return self.with_content(self.dealt(listing_df, files, size))

    def dealt(self, listing_df: DataFrame, files: int, size: int) -> DataFrame:
        """Repartition a listing into balanced tasks, given its file count and total size."""
        parallelism = self.spark.sparkContext.defaultParallelism
        num_partitions = max(parallelism, size // TASK_BYTES + files // _FILES_PER_TASK)
        return listing_df.repartition(max(min(num_partitions, files), 1), *FILE_KEY)

    def with_content(self, listing_df: DataFrame) -> DataFrame:
        """Add each listed file's ``content``, skipping it if missing or if permission is denied."""
        schema = f"{listing_df.schema.toNullable().toDDL()}, content binary"
        return listing_df.mapInArrow(self.content_reader(), schema)

    def content_reader(
        self,
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Return the Arrow reader behind ``with_content``, for steps that process bytes in Python."""
        root = self.root

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, base_path = get_file_system(root)
            for batch in batches:
                file_keys = zip(
                    batch["athlete_id"].to_pylist(), batch["file_name"].to_pylist()
                )
                paths = [
                    f"{base_path}/{relative_path(*file_key)}" for file_key in file_keys
                ]
                for chunk in _read_in_chunks(
                    paths, lambda path: read_bytes(file_system, path)
                ):
                    content = pa.array(chunk.values(), pa.binary())
                    yield batch.take(list(chunk)).append_column("content", content)

        return read_files

    def _tasks(self) -> int:
        return self.spark.sparkContext.defaultParallelism

    def _top_level(self) -> DataFrame:
        return self._entries_of(
            self.spark.range(1, numPartitions=1).selectExpr("'' AS path")
        )

    def _entries_of(self, folders: DataFrame) -> DataFrame:
        root = self.root

        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, base_path = get_file_system(root)
            entry_rows = (
                (f"{folder}/{name}" if folder else name, *metadata)
                for batch in batches
                for folder in batch["path"].to_pylist()
                for name, *metadata in _list_entries(file_system, base_path, folder)
            )
            for rows in batched(entry_rows, _ENTRIES_PER_BATCH):
                yield pa.record_batch(list(map(list, zip(*rows))), _ENTRY_SCHEMA)

        ddl = "path string, is_folder boolean, size_bytes bigint, nanos bigint"
        return folders.select("path").mapInArrow(list_folders, ddl)


class LandingFolder(AthleteFolders):
    """Athlete folders for a single kind of file."""

    def __init__(self, spark: SparkSession, root: str, kind: FileKind):
        super().__init__(spark, root)
        self.kind = kind

    def listing(self) -> DataFrame:
        return super().listing().filter(self.kind.has_name())

    def stream(
        self, batch_bytes: int = BATCH_BYTES, recheck_seconds: float | None = None
    ) -> "LandingStream":
        """Watch the folder for files to ingest, oldest first, in batches of ``batch_bytes``.

        A folder's mtime doesn't change when a file in it is completed, rewritten or made readable
        in place. A file that was just rejected or could not be opened is retried when any other
        file lands. Other in-place changes are detected when the folder's next file lands, or
        within ``recheck_seconds``.
        """
        settings = {"root": self.root, "recheck_seconds": recheck_seconds}
        changes_df = read_stream_from(
            self.spark, LandingSource, "state string", settings
        )
        return LandingStream(self, changes_df, batch_bytes, recheck_seconds)


@dataclass(frozen=True)
class LandingStream:
    """A watched folder. ``changes`` emits a batch only when files land or a recheck is due."""

    folder: LandingFolder
    changes: DataFrame
    batch_bytes: int
    recheck_seconds: float | None


class LandingSource(DataSource):
    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _ChangeReader(**json.loads(self.options["settings"]))


@dataclass
class _ChangeReader(DataSourceStreamReader):
    """Stream reader whose checkpointed offset is a hash of the athlete folders' mtimes.

    An idle trigger costs one listing of the root and no Spark job. Folder contents are listed
    only when folders have no mtime, as on object stores.
    """

    root: str
    recheck_seconds: float | None

    def initialOffset(self) -> dict:
        return {"state": ""}

    def latestOffset(self) -> dict:
        (file_system, base_path), digest = get_file_system(self.root), hashlib.sha256()
        for name, is_folder, _, mtime_ns in sorted(entries(file_system, base_path)):
            if is_folder and re.fullmatch(_ATHLETE_FOLDER_PATTERN, name):
                state = mtime_ns or sorted(_list_entries(file_system, base_path, name))
                is_coarse = mtime_ns and not mtime_ns % _SECOND_NS
                is_unreliable = is_coarse and time.time_ns() - mtime_ns < _COARSEST_NS
                digest.update(ascii((name, state, is_unreliable)).encode())
        if self.recheck_seconds:
            digest.update(ascii(time.time() // self.recheck_seconds).encode())
        return {"state": digest.hexdigest()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(end["state"])]

    def read(self, partition: InputPartition) -> Iterator[tuple[str]]:
        yield (partition.value,)


def relative_path(athlete_id: int, file_name: str) -> str:
    return f"athlete_id={athlete_id}/{file_name}"


def _list_entries(
    file_system: fs.FileSystem, root: str, folder: str
) -> Iterator[Entry]:
    """List a folder. An unreadable subfolder yields a placeholder; an unreadable root raises."""
    if not folder:
        yield from entries(file_system, root)
    elif not is_symlink_cycle(file_system, path := f"{root}/{folder}"):
        try:
            yield from entries(file_system, path)
        except PermissionError:
            logging.getLogger("stridelake").warning("%s may not be listed", path)
            yield Entry(UNREADABLE_FOLDER, False, None, None)


def _read_in_chunks(
    paths: list[str], read_file: Callable[[str], bytes]
) -> Iterator[dict[int, bytes]]:
    """Yield file contents in size-bounded chunks, keyed by each file's index in ``paths``."""
    chunk, chunk_bytes = {}, 0
    for index, path in enumerate(paths):
        try:
            chunk[index] = read_file(path)
        except (FileNotFoundError, PermissionError):
            continue
        if (chunk_bytes := chunk_bytes + len(chunk[index])) >= _MAX_CHUNK_BYTES:
            yield chunk
            chunk, chunk_bytes = {}, 0
    if chunk:
        yield chunk


def _files_with_athlete_id(found: DataFrame) -> DataFrame:
    """Filter entries to files, setting ``athlete_id`` for those directly in an athlete folder."""
    athlete_id = regexp_extract(
        "path", rf"\A{_ATHLETE_FOLDER_PATTERN}/[^/]*\z", 1
    ).try_cast("bigint")
    return found.filter(~col("is_folder")).withColumns(
        {
            "athlete_id": athlete_id,
            "file_name": substring_index("path", "/", -1),
            "landed_at": to_gmt_ntz(
                timestamp_millis(expr("coalesce(nanos, 0) div 1000000"))
            ),
        }
    )

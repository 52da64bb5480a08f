"""A store of plain Parquet tables under one path. Files are immutable and never deleted.

Rows are written to new folders under ``<table>.parts`` and become visible once a commit references
them, so changes are atomic across any number of tables. Until a commit references a table, it is
read from the externally written file or folder ``<table>.parquet``.
"""

import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull

from stridelake import schemas
from stridelake.operators.pruning import MONTH, SPORT
from stridelake.schemas import Table
from stridelake.session import Result
from stridelake.sources.commits import (
    COMMITS_FOLDER,
    STORED_IN,
    Commit,
    CommitConflictError,
    PartsByTable,
    StreamPosition,
    month_of_part,
    part_path,
)
from stridelake.sources.filing import partition_month, write_partitioned
from stridelake.sources.folders import (
    child_names,
    exists,
    has_child,
    qualify_path,
    new_scratch_path,
    build_stream_options,
)
from stridelake.sources.sql_clients import write_sql_client_files
from stridelake.sources.table_stream import read_table_stream
from stridelake.sources.versions import VersionPointer

_BATCH_PATH_INFIX = ".parts/batch="
_COMMIT_LOCK = threading.Lock()
_MAX_RETRIES = 4


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    columns = [
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in table.types.items()
    ]
    return spark.range(1).selectExpr(*columns).limit(0)


class Store:
    """The tables under one path, supporting a few concurrent writers and any number of readers.

    Every read sees the latest commit. Use ``snapshot`` for consistent reads across tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        inherited: dict[str, PartsByTable] | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.inherited = inherited
        self._commits = VersionPointer(spark, self.path, COMMITS_FOLDER)

    @property
    def activities(self) -> DataFrame:
        return self.read(schemas.ACTIVITIES)

    @property
    def laps(self) -> DataFrame:
        return self.read(schemas.LAPS)

    @property
    def records(self) -> DataFrame:
        return self.read(schemas.RECORDS)

    @property
    def sleep(self) -> DataFrame:
        return self.read(schemas.SLEEP)

    @property
    def profiles(self) -> DataFrame:
        """The athletes' zone profiles, including any edits applied so far."""
        has_edits = self.has(schemas.CURRENT_PROFILES)
        return self.read(
            schemas.CURRENT_PROFILES if has_edits else schemas.ZONE_PROFILES
        )

    @property
    def commit(self) -> Commit:
        return Commit(**self._commits.read())

    def snapshot(self) -> "Snapshot":
        return Snapshot(self)

    def branch(self, *tables: Table) -> "Store":
        """Create a shallow clone in scratch space, to try a job without modifying this store.

        The clone starts with the given tables, which are read in place rather than copied.
        """
        snapshot = self.snapshot()
        root = qualify_path(self.spark, self.path)
        inherited = {table.name: {} for table in schemas.TRAINING_TABLES}
        for table in tables:
            inherited[table.name] = {
                part_path(root, part): [0, 0] for part in snapshot.parts(table)
            }
        return Store(self.spark, new_scratch_path(self.spark, "store"), inherited)

    def location(self, table: Table) -> str:
        """Return the path where an external tool can write a table's initial data."""
        return f"{self.path}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        return self._parts_at(self.commit, table) is not None

    def parts(
        self, table: Table, months: Collection[int] | None = None
    ) -> PartsByTable:
        """Return a table's live parts, optionally pruned to ``months`` (see ``partition_month``)."""
        parts = self._parts_at(self.commit, table)
        if parts is None and not table.optional:
            raise FileNotFoundError(f"{self.path} has no table {table.name}")
        return {
            part: commit_range
            for part, commit_range in (parts or {}).items()
            if months is None or month_of_part(part) in (None, *months)
        }

    def read(self, table: Table, months: Collection[int] | None = None) -> DataFrame:
        """Read a table with its declared schema, plus partition columns for activity tables.

        If ``months`` is given, partitions for other months are neither listed nor read.
        """
        return self.scan(table, self.parts(table, months))

    def own_rows(self, table: Table) -> DataFrame:
        """Return the rows added by commits, excluding the table's initial data."""
        new_parts = {
            part: commit_range
            for part, commit_range in self.parts(table).items()
            if commit_range[1]
        }
        return (
            self.scan(table, new_parts, with_commit=True)
            .filter(col(STORED_IN) > 0)
            .drop(STORED_IN)
        )

    def scan(
        self, table: Table, parts: PartsByTable, with_commit: bool = False
    ) -> DataFrame:
        """Read the given parts, optionally with each row's commit number in ``STORED_IN``."""
        parts_by_folder = defaultdict(dict)
        for part, commit_range in parts.items():
            parts_by_folder[part.partition(_BATCH_PATH_INFIX)[0]][part] = commit_range
        scans = [
            self._scan_folder(table, folder_parts)
            for folder_parts in parts_by_folder.values()
        ]
        if any(MONTH in scan.columns for scan in scans):
            month = partition_month(table)
            scans = [
                scan if MONTH in scan.columns else scan.withColumn(MONTH, month)
                for scan in scans
            ]
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        df = reduce(union, scans) if scans else empty_table(self.spark, table)
        columns = [
            *table.columns,
            *[name for name in (MONTH, SPORT) if name in df.columns],
        ]
        if with_commit:
            commit_number = zeroifnull(STORED_IN) if STORED_IN in df.columns else lit(0)
            columns.append(commit_number.cast("bigint").alias(STORED_IN))
        return df.select(*columns)

    def stream(
        self,
        table: Table,
        columns: Sequence[str] = (),
        until: StreamPosition | None = None,
    ) -> DataFrame:
        """Stream a table's full history, followed by the rows that each new commit adds.

        If given, ``columns`` limits the columns read and ``until`` sets the end position.
        """
        types = _stored_types(table)
        ddl = ", ".join(f"{name} {types[name]}" for name in columns or types)
        return read_table_stream(
            self.spark, self.path, table.name, self.parts(table), ddl, until
        )

    def sql(self, text: str, **parameters) -> DataFrame:
        """Run Spark SQL with the store's tables as views. Use ``:name`` for named parameters."""
        snapshot = self.snapshot()
        for table in filter(snapshot.has, schemas.ALL_TABLES + schemas.DERIVED_TABLES):
            snapshot.read(table).createOrReplaceTempView(table.name)
        return self.spark.sql(text, args=parameters)

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Yield a ``Change`` and commit it if the ``with`` block exits without an error."""
        yield (change := Change(self))
        self.publish(change)

    def transact(self, operation: Callable[..., Result], *args) -> Result:
        """Run ``operation`` on a ``Change`` and commit it, retrying on ``CommitConflictError``."""
        for retries_left in range(_MAX_RETRIES, -1, -1):
            try:
                with self.change() as change:
                    return operation(change, *args)
            except CommitConflictError:
                if not retries_left:
                    raise

    def create(self) -> None:
        """Ensure the four training tables are registered in a commit. Missing ones start empty."""
        with self.change() as change:
            for table in schemas.TRAINING_TABLES:
                if table.name not in change.commit.tables:
                    change.add(table, [])

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table in a separate transaction."""
        with self.change() as change:
            change.append(table, df)

    def publish(self, change: "Change") -> None:
        """Commit a change on top of the latest commit.

        Raise ``CommitConflictError`` if a concurrent commit changed any of the same notes or
        removed any of the same parts.
        """
        if not (change.edits or change.notes):
            return
        with _COMMIT_LOCK:
            latest_commit = Commit(**self._commits.read())
            for name in change.notes:
                if latest_commit.notes.get(name) != change.commit.notes.get(name):
                    raise CommitConflictError(
                        f"another job has changed {name} in {self.path}"
                    )
            version = latest_commit.number + 1
            tables = dict(latest_commit.tables)
            for table in (
                *schemas.TRAINING_TABLES,
                *[edit[0] for edit in change.edits],
            ):
                if (parts := self._parts_at(latest_commit, table)) is not None:
                    tables[table.name] = parts
            for table, removed, added in change.edits:
                live_parts = tables.get(table.name, {})
                if removed.keys() - live_parts.keys():
                    raise CommitConflictError(
                        f"another job has rewritten {table.name} in {self.path}"
                    )
                retained_parts = {
                    part: commit_range
                    for part, commit_range in live_parts.items()
                    if part not in removed
                }
                new_parts = {
                    part: commit_range or [version, version]
                    for part, commit_range in added.items()
                }
                tables[table.name] = retained_parts | new_parts
            if version == 1 and self.inherited is None:
                write_sql_client_files(self.spark, self.path)
            commit = Commit(version, tables, latest_commit.notes | change.notes)
            try:
                self._commits.publish(version, **vars(commit))
            except FileExistsError as exc:
                raise CommitConflictError(*exc.args) from exc

    def _parts_at(self, commit: Commit, table: Table) -> PartsByTable | None:
        if table.name in commit.tables:
            return commit.tables[table.name]
        if self.inherited is not None:
            return self.inherited.get(table.name)
        # Legacy layout: version 0.1 stored appends and rewrites next to the table.
        rewrite = VersionPointer(
            self.spark, f"{self.path}/{table.name}.rewritten"
        ).read()
        names = [
            f"{table.name}.rewritten/{folder}" for folder in rewrite.get("folders", [])
        ]
        names += [] if rewrite else [f"{table.name}.parquet"]
        names += [f"{table.name}.parquet.added-{rewrite.get('number', 0)}"]
        parts = {
            name: [0, 0] for name in names if exists(self.spark, f"{self.path}/{name}")
        }
        return parts if parts or rewrite else None

    def _scan_folder(self, table: Table, parts: PartsByTable) -> DataFrame:
        paths = [part_path(self.path, part) for part in parts]
        ddl = ", ".join(map(" ".join, _stored_types(table).items()))
        if not is_filed(paths[0]):
            if has_child(self.spark, paths[0], "batch=*"):
                return self.spark.read.schema(ddl).parquet(
                    *paths, recursiveFileLookup=True
                )
            return self.spark.read.schema(table.ddl).parquet(*paths)
        reader = self.spark.read.schema(f"{ddl}, {STORED_IN} bigint, batch string")
        df = reader.option("basePath", paths[0].rpartition("/batch=")[0]).parquet(
            *paths
        )
        commit_ranges = {
            part.rpartition(_BATCH_PATH_INFIX)[2].partition("/")[0]: c
            for part, c in parts.items()
        }
        map_entries = [
            f"'{batch}', {last}"
            for batch, (first, last) in commit_ranges.items()
            if first == last
        ]
        commit_expr = (
            f"coalesce(map({', '.join(map_entries)})[batch], {STORED_IN})"
            if map_entries
            else STORED_IN
        )
        return df.withColumn(STORED_IN, expr(commit_expr))


class Snapshot(Store):
    """A view of a store pinned to one commit and unaffected by later commits."""

    def __init__(self, store: Store):
        super().__init__(store.spark, store.path, store.inherited)
        self._commit = store.commit

    @property
    def commit(self) -> Commit:
        return self._commit

    def stream(
        self, table: Table, columns: Sequence[str] = (), **options: str | int | None
    ) -> DataFrame:
        """Stream existing and new files in a table's parts. See ``build_stream_options``."""
        paths = [
            qualify_path(self.spark, part_path(self.path, part))
            for part in self.parts(table)
        ]
        ddl = ", ".join(map(" ".join, _stored_types(table).items()))
        reader = self.spark.readStream.schema(ddl).options(
            **build_stream_options(options)
        )
        return reader.parquet(_build_glob(paths or [self.location(table)])).select(
            *columns or "*"
        )


class Change(Snapshot):
    """An atomic multi-table transaction. Its reads don't see its own pending writes."""

    def __init__(self, store: Store):
        super().__init__(store)
        self.edits: list[tuple[Table, PartsByTable, dict]] = []
        self.notes: dict = {}

    def write(
        self, table: Table, df: DataFrame, row_count: int | None = None
    ) -> list[str]:
        """Write rows to uncommitted parts and return their relative paths.

        Each write gets its own folder. In a shared folder, Spark would commit a killed job's
        leftover task output together with the next job's.
        """
        batch = f"{table.name}{_BATCH_PATH_INFIX}{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        write_partitioned(table, df, folder := f"{self.path}/{batch}", row_count)
        if not table.filed_by:
            return [batch]
        return [
            f"{batch}/{name}" for name in child_names(self.spark, folder) if "=" in name
        ]

    def add(self, table: Table, new_parts: list[str]) -> None:
        self.edits.append((table, {}, dict.fromkeys(new_parts)))

    def append(self, table: Table, df: DataFrame, row_count: int | None = None) -> None:
        self.add(table, self.write(table, df, row_count))

    def rewrite(self, table: Table, parts: PartsByTable, df: DataFrame) -> None:
        """Replace ``parts`` with rows that keep their ``STORED_IN``, so streams don't replay them."""
        new_parts = dict.fromkeys(self.write(table, df), [0, self.commit.number])
        self.edits.append((table, parts, new_parts))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        removed = self.parts(table) if self.has(table) else {}
        self.edits.append((table, removed, dict.fromkeys(self.write(table, df))))

    def claim_keys(self, table: Table) -> None:
        """Take an optimistic lock on a table's keys. Only one concurrent holder can commit."""
        name = f"claims_on_{table.name}"
        self.notes[name] = self.commit.notes.get(name, 0) + 1

    def reserve_lap_ids(self, count: int) -> int:
        """Reserve ``count`` consecutive ids and return the first. Only the first call scans laps."""
        last_id = (self.commit.notes | self.notes).get("last_lap_id")
        if last_id is None and self.has(schemas.LAPS) and self.parts(schemas.LAPS):
            last_id = self.laps.agg(F.max("id")).first()[0]
        self.notes["last_lap_id"] = (last_id or 0) + count
        return (last_id or 0) + 1


def is_filed(part: str) -> bool:
    """Return whether a part was written by a ``Change`` rather than by an external tool."""
    return _BATCH_PATH_INFIX in part


def _stored_types(table: Table) -> dict[str, str]:
    return table.types | ({SPORT: "string"} if table == schemas.RECORDS else {})


def _build_glob(paths: list[str]) -> str:
    root = paths[0].rpartition("/")[0]
    while not all(path.startswith(f"{root}/") for path in paths):
        root = root.rpartition("/")[0]
    return f"{root}/{{{','.join(path.removeprefix(f'{root}/') for path in paths)}}}"

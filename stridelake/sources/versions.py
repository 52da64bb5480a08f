"""Versioned result tables stored as immutable Parquet files.

Parquet has no MERGE, and overwriting a folder exposes partial results to readers if the job fails.
Each change is therefore written to a new folder, which becomes visible only when a pointer file
references it. Superseded folders are left to the storage retention policy; pointer files must never
be deleted.
"""

import json
import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, year

from stridelake.functions.dates import month_from_activity_id
from stridelake.operators.lookups import broadcast_if_small
from stridelake.operators.pruning import bounds, in_bounds
from stridelake.sources.commits import find_latest_file_number, numbered_file_path
from stridelake.sources.folders import (
    child_names,
    create_file_atomically,
    exists,
    read_bytes,
)


class VersionPointer:
    """A small, single-writer JSON manifest that lists a result's live folders.

    Each version is a numbered file, so the latest is found by probing, without a directory listing.
    """

    def __init__(self, spark: SparkSession, path: str, editions: str = "_pointers"):
        self.spark = spark
        self.path = str(path)
        self._editions = f"{path}/{editions}"
        self._seen = 0

    def edition(self) -> int:
        """Return the latest version number, or 0 if nothing has been published."""
        self._seen = find_latest_file_number(
            self._editions, partial(exists, self.spark), self._seen
        )
        return self._seen

    def read(self) -> dict:
        """Return the latest manifest, or an empty dict if nothing has been published."""
        version = self.edition()
        return (
            json.loads(read_bytes(self.spark, self._file(version))) if version else {}
        )

    def publish(self, version: int | None = None, /, **content) -> None:
        """Write the next manifest. If ``version`` is given, fail if another job wrote it first."""
        manifest_path = self._file(version or self.edition() + 1)
        create_file_atomically(self.spark, manifest_path, json.dumps(content).encode())

    def new_folder(self) -> str:
        """Return a folder name under ``path`` that is unique to this write attempt."""
        return f"version=v{self.edition() + 1:010d}-{uuid.uuid4().hex[:12]}"

    def scan(self, schema: str, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders])

    def _file(self, version: int) -> str:
        return numbered_file_path(self._editions, version)


class KeyedTable:
    """A merge-on-read table whose upserts replace all rows of a key, writing only the new rows.

    Key columns must be non-null. Rows are partitioned by the month of the last key column, a date
    or an activity ID. Only months with more than ``compact_after`` deltas are compacted.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: list[str], compact_after: int = 16
    ):
        self.key = key
        self.pointer = VersionPointer(spark, path)
        self.compact_after = compact_after

    def exists(self) -> bool:
        return self.pointer.edition() > 0

    def read(self, months: list[str] | None = None) -> DataFrame:
        if not (state := self.pointer.read()):
            raise FileNotFoundError(
                f"nothing has been published in {self.pointer.path}"
            )
        partitions = [
            folders
            for month, folders in state["live"].items()
            if months is None or month in months
        ]
        base = self._scan(state, [folders[0] for folders in partitions]).drop("version")
        if not (
            delta_folders := [
                folder for folders in partitions for folder in folders[1:]
            ]
        ):
            return base
        deltas = self._scan(state, delta_folders)
        latest_versions = deltas.groupBy(*self.key).agg(
            F.max("version").alias("version")
        )
        latest_rows = deltas.join(
            latest_versions, [*self.key, "version"], "left_semi"
        ).select(base.columns)
        return latest_rows.unionByName(
            base.join(latest_versions, self.key, "left_anti")
        )

    def rows_of(
        self, lookup_keys: DataFrame, columns: list[str] | None = None
    ) -> DataFrame:
        """Return the rows that match ``lookup_keys`` on ``columns`` (the full key by default).

        ``columns`` must be a subset of the key that includes its last column.
        """
        columns = columns or self.key
        pruning_col = self.key[-1]
        months, key_bounds = lookup_keys.agg(
            collect_set(self._month()), bounds(pruning_col)
        ).first()
        pruned = self.read(months).filter(
            in_bounds(pruning_col, lookup_keys.schema[pruning_col].dataType, key_bounds)
        )
        distinct_keys = broadcast_if_small(lookup_keys.select(*columns).distinct())
        return pruned.join(distinct_keys, columns, "left_semi")

    def last_written(self) -> DataFrame:
        """Return the rows written by the latest ``upsert``."""
        state = self.pointer.read()
        return self._scan(state, state["written"]).drop("version")

    def upsert(self, rows: DataFrame, number: int | None = None) -> None:
        """Insert ``rows``, replacing all existing rows with the same keys.

        Streams pass their batch ID as ``number`` to make replays idempotent.
        """
        state = self.pointer.read() or {
            "live": {},
            "schema": rows.schema.toNullable().toDDL(),
        }
        if number is not None and number <= state.get("number", -1):
            return
        new_folders, live_folders = self._write(rows), state["live"]
        live_folders |= {
            month: [*live_folders.get(month, []), folder]
            for month, folder in new_folders.items()
        }
        state |= {"written": [*new_folders.values()]} | (
            {} if number is None else {"number": number}
        )
        self.pointer.publish(**state)
        if months_to_compact := [
            month
            for month in new_folders
            if len(live_folders[month]) > self.compact_after + 1
        ]:
            live_folders |= {
                month: [folder]
                for month, folder in self._write(self.read(months_to_compact)).items()
            }
            self.pointer.publish(**state)

    def _month(self) -> Column:
        key_col = col(self.key[-1])
        is_id = self.key[-1] == "activity_id"
        return (
            month_from_activity_id(key_col)
            if is_id
            else year(key_col) * 100 + F.month(key_col)
        ).cast("string")

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write rows to a new version folder and return each month's relative partition path."""
        version_dir = self.pointer.new_folder()
        rebalanced = rows.withColumn("month", self._month()).hint(
            "rebalance", col("month")
        )
        writer = rebalanced.sortWithinPartitions(
            "month", self.key[-1]
        ).write.partitionBy("month")
        writer.parquet(output_path := f"{self.pointer.path}/{version_dir}")
        partition_dirs = [
            child
            for child in child_names(self.pointer.spark, output_path)
            if "=" in child
        ]
        return {
            child.removeprefix("month="): f"{version_dir}/{child}"
            for child in partition_dirs
        }

    def _scan(self, state: dict, folders: list[str]) -> DataFrame:
        return self.pointer.scan(f"{state['schema']}, version string", folders).drop(
            "month"
        )

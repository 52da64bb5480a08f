"""Streaming data source for a store table, using the store's commit numbers as offsets.

A micro-batch contains the rows added by a range of commits, read from the currently live files.
Rewrites preserve each row's commit number, so a new or lagging stream reads every row exactly once
and never needs a retired file. A revised activity or night is also emitted only once, in the
version that is current at read time.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridelake.session import read_stream_from, register_pickle_by_value
from stridelake.sources.commits import (
    COMMITS_FOLDER,
    STORED_IN,
    PartsByTable,
    StreamPosition,
    find_latest_file_number,
    numbered_file_path,
    part_path,
)
from stridelake.sources.file_systems import get_file_system, read_bytes
from stridelake.sources.folders import TASK_BYTES, resolve_path

register_pickle_by_value(__name__)

_ROWS_PER_BATCH = 32_768


def read_table_stream(
    spark: SparkSession,
    store_path: str,
    table_name: str,
    parts: PartsByTable,
    ddl: str,
    until: StreamPosition | None,
) -> DataFrame:
    """Stream the ``ddl`` columns of a table, falling back to ``parts`` until a commit lists it."""
    settings = {
        "store": resolve_path(spark, store_path),
        "name": table_name,
        "given": parts,
    }
    settings["until"] = vars(until) if until else None
    return read_stream_from(spark, StoreTableSource, ddl, settings)


class StoreTableSource(DataSource):
    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _CommitReader(
            to_arrow_schema(schema), **json.loads(self.options["settings"])
        )


@dataclass
class _Stripe(InputPartition):
    """Input partition covering every ``count``-th row group of a file, with an optional filter."""

    file: ds.Fragment
    first: int
    count: int
    wanted: ds.Expression | None


@dataclass
class _CommitReader(DataSourceStreamReader):
    schema: pa.Schema
    store: str
    name: str
    given: PartsByTable
    until: dict | None
    newest: int = 0

    def initialOffset(self) -> dict:
        return {"commit": -1, "given_bytes": 0}

    def latestOffset(self) -> dict:
        external_parts = [
            part for part in self._live_parts() if part.endswith(".parquet")
        ]
        external_bytes = sum(
            size for part in external_parts for _, size in self._files(part)
        )
        return (self.until or {"commit": self.newest}) | {"given_bytes": external_bytes}

    def partitions(self, start: dict, end: dict) -> list[_Stripe]:
        if len({start["given_bytes"], end["given_bytes"]} - {0}) > 1:
            raise RuntimeError(
                f"{self.name} was changed without a commit; add rows through Store"
            )
        stripes = []
        for part, (min_commit, max_commit) in self._live_parts().items():
            after = _offset_to_position(start).commit_in(part)
            until = _offset_to_position(end).commit_in(part)
            if until < after:
                raise RuntimeError(
                    f"the stream of {self.name} is already beyond commit {until}"
                )
            if max(min_commit, after + 1) <= min(max_commit, until):
                in_batch = (ds.field(STORED_IN) > after) & (
                    ds.field(STORED_IN) <= until
                )
                row_filter = (
                    None if min_commit > after and max_commit <= until else in_batch
                )
                for fragment, size in self._files(part):
                    num_stripes = -(-size // TASK_BYTES)
                    stripes += [
                        _Stripe(fragment, index, num_stripes, row_filter)
                        for index in range(num_stripes)
                    ]
        return stripes

    def read(self, partition: _Stripe | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        row_groups = range(
            partition.first, partition.file.num_row_groups, partition.count
        )
        yield from partition.file.subset(row_group_ids=list(row_groups)).to_batches(
            schema=self._stored_schema(),
            columns=self.schema.names,
            filter=partition.wanted,
            batch_size=_ROWS_PER_BATCH,
            use_threads=False,
        )

    def _stored_schema(self) -> pa.Schema:
        return self.schema.append(pa.field(STORED_IN, pa.int64()))

    def _live_parts(self) -> PartsByTable:
        fs, root = get_file_system(self.store)
        commits_dir = f"{root}/{COMMITS_FOLDER}"
        self.newest = find_latest_file_number(
            commits_dir, lambda path: fs.get_file_info(path).is_file, self.newest
        )
        if not self.newest:
            return self.given
        commit = json.loads(
            read_bytes(fs, numbered_file_path(commits_dir, self.newest))
        )
        return commit["tables"].get(self.name, self.given)

    def _files(self, part: str) -> Iterator[tuple[ds.Fragment, int]]:
        fs, path = get_file_system(part_path(self.store, part))
        partitioning = ds.partitioning(self.schema, flavor="hive")
        dataset = ds.dataset(path, self._stored_schema(), "parquet", fs, partitioning)
        return zip(
            dataset.get_fragments(),
            [info.size for info in fs.get_file_info(dataset.files)],
        )


def _offset_to_position(offset: dict) -> StreamPosition:
    return StreamPosition(offset["commit"], offset.get("month"), offset.get("base"))

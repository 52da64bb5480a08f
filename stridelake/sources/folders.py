"""File system utilities for Spark-accessible paths and the cluster's shared scratch space."""

import json
import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager, suppress
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession

BATCH_BYTES = 2**30
TASK_BYTES = 2**27


def build_stream_options(
    overrides: dict[str, str | int | None],
) -> dict[str, str | int]:
    """Merge ``overrides`` into the default file stream options. A value of None unsets an option.

    ``maxBytesPerTrigger`` or ``maxFilesPerTrigger`` caps the batch size (default ``BATCH_BYTES``).
    The cap only defers newer files to later batches, so a backfill progresses incrementally.
    """
    # By default Spark ignores files a week older than the newest, which would drop backfilled data.
    defaults = {"maxFileAge": "36500d", "recursiveFileLookup": "true"}
    if "maxFilesPerTrigger" not in overrides:
        defaults["maxBytesPerTrigger"] = BATCH_BYTES
    return {
        name: value
        for name, value in (defaults | overrides).items()
        if value is not None
    }


def get_hadoop_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session's connectors."""
    path_class, file_system = _get_hadoop_connector(
        spark, re.match(r"([^:/]+:(//[^/]*)?)?", path).group()
    )
    return file_system, path_class(path)


@lru_cache(maxsize=16)
def _get_hadoop_connector(spark: SparkSession, scheme_and_host: str):
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return path_class, path_class(f"{scheme_and_host}/").getFileSystem(hadoop_conf)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and host so that every process resolves it the same way."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_path(spark: SparkSession, path: str) -> str:
    """Return the physical path, for readers that don't support mount tables such as ``viewfs://``.

    The path need not exist yet.
    """
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, path)
    hadoop_path = file_system.makeQualified(hadoop_path)
    suffix = ""
    while not (hadoop_path.isRoot() or file_system.exists(hadoop_path)):
        hadoop_path, suffix = (
            hadoop_path.getParent(),
            f"/{hadoop_path.getName()}{suffix}",
        )
    return file_system.resolvePath(hadoop_path).toString().rstrip("/") + suffix


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        child.getPath().getName() for child in file_system.listStatus(hadoop_path)
    )


def has_child(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether an existing folder contains an entry matching a glob pattern."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, folder)
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    is_folder = file_system.getFileStatus(hadoop_path).isDirectory()
    return is_folder and len(file_system.listStatus(hadoop_path, glob_filter)) > 0


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as source:
        return bytes(source.readAllBytes())


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file, raising ``FileExistsError`` if it already exists.

    On HDFS and on disks that support hard links, exactly one concurrent writer succeeds.
    """
    file_system, target_path = get_hadoop_fs_and_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as sink:
        sink.write(content)
    try:
        if not _publish_if_absent(file_system, temp_path, target_path):
            raise FileExistsError(f"another job has written {path}")
    finally:
        file_system.delete(temp_path, False)


def _publish_if_absent(file_system, temp_path, target_path) -> bool:
    """Publish a file if absent. Local disks use a hard link, since a rename could overwrite."""
    temp_uri = file_system.resolvePath(temp_path).toUri()
    if temp_uri.getScheme() == "file":
        with suppress(OSError):
            os.link(
                temp_uri.getPath(),
                f"{os.path.dirname(temp_uri.getPath())}/{target_path.getName()}",
            )
            return True
    return not file_system.exists(target_path) and file_system.rename(
        temp_path, target_path
    )


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave it unset, and gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="stridelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path in the shared scratch space."""
    return f"{get_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``rows`` and collect small aggregates in the same pass. Structs become tuples."""
    # Avoid Observation: once a session has used one, Spark 4.1 cannot serialize its MLlib models.
    observed_df = rows.observe(
        "figures", *[value.alias(name) for name, value in aggregates.items()]
    )
    checkpointed_df = checkpoint(observed_df)
    metrics_json = (
        observed_df._jdf.queryExecution().observedMetrics().apply("figures").json()
    )
    values = json.loads(
        metrics_json, object_pairs_hook=lambda fields: tuple(v for _, v in fields)
    )
    return checkpointed_df, dict(zip(aggregates, values))


def materialize_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and read it back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that stages large DataFrames as Parquet until the ``with`` block exits.

    Data is staged in a new scratch folder, which is the only folder this library ever deletes.
    """
    staging_path = new_scratch_path(spark, "staging")
    try:
        yield lambda rows: materialize_parquet(
            rows, f"{staging_path}/{uuid.uuid4().hex}"
        )
    finally:
        file_system, hadoop_path = get_hadoop_fs_and_path(spark, staging_path)
        file_system.delete(hadoop_path, True)

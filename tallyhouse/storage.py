"""Temporary directories and small durable metadata records on the cluster's shared file system."""

import json
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Directories created by `materialize` within the innermost `working_tables` block.
_CREATED_FOLDERS: ContextVar[list | None] = ContextVar("made", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the root directory that all executors can access and that survives executor loss.

    On a cluster, `spark.checkpoint.dir` must be set. A local session falls back to a temporary
    directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def unique_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dt%H%M%S}_{uuid.uuid4().hex[:12]}"


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return an unused temporary path under the shared root, without creating it."""
    return f"{shared_root(spark)}/{purpose}_{unique_name()}"


def materialize(
    rows: DataFrame, purpose: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write `rows` to a temporary directory with the given Parquet `options` and read them back.

    This truncates the lineage in a way that survives executor loss. Unlike an RDD checkpoint, the
    result also has size statistics and supports column pruning. The write creates the directory
    and fails if it already exists. The directory is deleted when the application or the enclosing
    `working_tables` block exits.
    """
    path = new_temp_path(rows.sparkSession, purpose)
    rows.write.options(**(options or {})).parquet(path, mode="errorifexists")
    fs, hadoop_path = _resolve_hadoop_path(rows.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    if (created_folders := _CREATED_FOLDERS.get()) is not None:
        created_folders.append((fs, hadoop_path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def working_tables() -> Iterator[None]:
    """On exit, delete everything this thread wrote with `materialize` inside the block."""
    token = _CREATED_FOLDERS.set(created_folders := [])
    try:
        yield
    finally:
        _CREATED_FOLDERS.reset(token)
        for fs, hadoop_path in created_folders:
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path, which support any storage Spark can write to."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def folder_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths matching `pattern`, sorted by name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


class Journal:
    """Append-only log of numbered JSON records in one directory. Each append is atomic.

    Supports a single writer at a time and any number of readers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._system, self._folder = _resolve_hadoop_path(spark, path)

    def append(self, record: dict[str, Any]) -> None:
        temp_path = self._folder.suffix(f"/{unique_name()}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        final_path = self._file(self._length() + 1)
        if not self._system.rename(temp_path, final_path):
            raise OSError(
                f"could not add {final_path.toString()}; is another writer active?"
            )

    def latest(self) -> dict[str, Any]:
        """Return the latest record, or an empty dict if the journal is empty."""
        last_seq_no = self._length()
        if not last_seq_no:
            return {}
        stream = self._system.open(self._file(last_seq_no))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _file(self, seq_no: int) -> Any:
        return self._folder.suffix(f"/{seq_no:012d}.json")

    def _length(self) -> int:
        """Count records by binary search; contiguous numbering from 1 avoids listing files."""

        def is_missing(seq_no: int) -> bool:
            return not self._system.exists(self._file(seq_no))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

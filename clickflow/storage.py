"""Utilities for directories and intermediate results on the cluster's shared file system."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager, suppress
from contextvars import ContextVar
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from clickflow.operators.columns import alias_columns

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_created_in_this_run: set[str] = set()
_scratch_roots: dict[str, str] = {}
_scratch_in_scope: ContextVar[list[Folder]] = ContextVar("scratch_in_scope")


@dataclass(frozen=True)
class Folder:
    """A path on any file system accessible to Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path) and file_system.getFileStatus(path).isFile()

    def names(self) -> list[str]:
        """Return the names of direct children, or an empty list if the directory is missing."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return [status.getPath().getName() for status in file_system.listStatus(path)]

    def numbers(self, column: str) -> list[int]:
        """Return the partition values of the ``<column>=N`` subdirectories in ascending order."""
        name_parts = (name.partition("=") for name in self.names())
        return sorted(int(value) for name, _, value in name_parts if name == column)

    def is_local(self) -> bool:
        """Return whether the path is on a local disk or mount, rather than HDFS or similar."""
        file_system, _ = self._resolve()
        return file_system.getUri().getScheme() == "file"

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def size_in_bytes(self) -> int:
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def make(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def new_child(self, label: str) -> Folder:
        """Create a uniquely named subdirectory."""
        child = self / f"{label}-{uuid.uuid4().hex}"
        child.make()
        _created_in_this_run.add(child.path)
        return child

    def fill(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write ``rows`` as Parquet to this new directory, which must not be read mid-write."""
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(self.path, mode="append", partitionBy=list(partition_by) or None)

    def add_file(self, name: str, content: bytes) -> str:
        """Create a small file in the directory and return its URI."""
        file_system, path = (self / name)._resolve()
        with closing(file_system.create(path, False)) as stream:
            stream.write(content)
        return (self / name).uri()

    def move_to(self, target: Folder) -> None:
        """Rename the directory, so that its files appear atomically at ``target``."""
        file_system, path = self._resolve()
        _, target_path = target._resolve()
        if file_system.exists(target_path):
            raise FileExistsError(target.path)
        file_system.mkdirs(target_path.getParent())
        if not file_system.rename(path, target_path):
            raise OSError(f"could not rename {self.path} to {target.path}")
        if self.path in _created_in_this_run:
            _created_in_this_run.remove(self.path)
            _created_in_this_run.add(target.path)

    def discard_if_own(self) -> None:
        """Delete the directory only if this run created it with ``new_child``."""
        if self.path in _created_in_this_run:
            file_system, path = self._resolve()
            file_system.delete(path, True)
            _created_in_this_run.remove(self.path)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create a scratch directory shared by all executors, deleted on scope or process exit."""
    shared_path = _get_shared_folder(spark)
    if shared_path not in _scratch_roots:
        root = Folder(spark, shared_path).new_child("clickflow")
        atexit.register(_cleanup_at_exit, root)
        _scratch_roots[shared_path] = root.path
    scratch_dir = Folder(spark, _scratch_roots[shared_path]).new_child(label)
    _scratch_in_scope.get([]).append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete scratch directories created in the block. Required for long-running jobs."""
    scratch_dirs: list[Folder] = []
    token = _scratch_in_scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scratch_in_scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.discard_if_own()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics.
    """
    scratch_dir = scratch_folder(rows.sparkSession, label)
    scratch_dir.fill(rows)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir.path)


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return aggregate metrics computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *alias_columns(metrics)), label
    )
    return materialized_df, observation.get


@contextmanager
def cached(rows: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed.

    Caching is eager by default, so later plans know the data size and do not race to compute it.
    A block that starts with a full aggregation fills the cache itself and can disable ``eager``.
    """
    rows.persist()
    try:
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_path:
        return configured_path
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _cleanup_at_exit(root: Folder) -> None:
    # The JVM may already have shut down if the process was terminated by a signal.
    with suppress(Py4JError, ConnectionError):
        root.discard_if_own()

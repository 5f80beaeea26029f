"""Hadoop file system utilities and scratch storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_active_scratch_dir: ContextVar[str | None] = ContextVar("scratch_in_use", default=None)


class Folder:
    """A folder accessed through the Hadoop FileSystem API, supporting any path Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, as required by non-Hadoop libraries."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the names of the folder's direct children, or an empty list if it does not exist."""
        if not self._files.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def file_sizes(self) -> dict[str, int]:
        return {
            status.getPath().getName(): status.getLen()
            for status in self._files.listStatus(self._path)
        }

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def write_note(self, name: str, text: str = "") -> None:
        self.write_file(name, f"{text}\n".encode("ascii"))

    def write_file(self, name: str, content: bytes) -> None:
        """Write a small file atomically by renaming a temporary file."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name))
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def read_note(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return stream.readLine()
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def _child(self, name: str):
        return self._to_path(self._path, name)


class ScratchFolder(Folder):
    """A temporary folder on shared cluster storage, deleted no later than application exit."""

    def __init__(self, spark: SparkSession, parent_dir: str | None = None):
        super().__init__(
            spark,
            f"{(parent_dir or _get_shared_folder(spark)).rstrip('/')}/millwright-{uuid.uuid4().hex}",
        )
        self.create()
        if not parent_dir:
            self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the cluster's shared checkpoint folder, retained until the application exits."""
    folder = _active_scratch_dir.get() or ScratchFolder(spark).path
    return f"{folder}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_in(folder: ScratchFolder) -> Iterator[None]:
    """Use ``folder`` as the root for ``scratch_path`` within this context."""
    token = _active_scratch_dir.set(folder.path)
    try:
        yield
    finally:
        _active_scratch_dir.reset(token)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data staged in this context on exit, so long-running jobs do not accumulate scratch files."""
    folder = ScratchFolder(spark)
    try:
        with scratch_in(folder):
            yield
    finally:
        folder.remove()


def _get_shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    return _get_local_folder(context)


@cache
def _get_local_folder(context: SparkContext) -> str:
    """Return a folder for local mode inside Spark's temporary directory, which Spark deletes on shutdown."""
    return "file://" + tempfile.mkdtemp(prefix="millwright-", dir=context._temp_dir)

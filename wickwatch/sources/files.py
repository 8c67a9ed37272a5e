"""Shared file system folders and file operations that the DataFrame API does not provide."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

_MAX_MARKER_BYTES = 1 << 24

_SCOPE_FOLDER: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def join_path(folder: str, *names: str) -> str:
    """Join path segments with forward slashes, which also works for URIs."""
    return "/".join([str(folder).rstrip("/"), *names])


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wickwatch-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared folder. It is deleted when the application or `scratch_scope` exits."""
    scope_folder = _SCOPE_FOLDER.get()
    folder = join_path(
        scope_folder or get_shared_folder(spark), f"wickwatch-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    if not scope_folder:
        fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch folder and delete it when the block exits."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created within the block."""
    with temporary_folder(spark) as folder:
        token = _SCOPE_FOLDER.set(folder)
        try:
            yield
        finally:
            _SCOPE_FOLDER.reset(token)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI, using the default file system's scheme and authority if the path has none."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; raise if that fails."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's entries, non-recursively."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file to persist state, such as job progress, across application runs."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the text last written by `write_marker`, or an empty string if the marker does not exist."""
    return (
        read_bytes(spark, path, _MAX_MARKER_BYTES).decode()
        if exists(spark, path)
        else ""
    )


def read_bytes(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read an entire file; raise if it is larger than `max_bytes`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    size = fs.getFileStatus(hadoop_path).getLen()
    if size > max_bytes:
        raise ValueError(f"{path} has {size} bytes, more than the limit of {max_bytes}")
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path`, which support local folders, HDFS and object stores."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

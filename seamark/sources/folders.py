"""Path and folder utilities for the cluster's shared file system."""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCRATCH_PROPERTY = "seamark.scratchFolder"
_HEAD_BYTES = 64 * 1024


def join(folder: str, *parts: str) -> str:
    """Join path components onto a folder path or URI."""
    return posixpath.join(str(folder), *parts)


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, where data survives executor loss."""
    return join(_shared_folder(spark), "seamark", f"{purpose}-{uuid.uuid4().hex}")


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a new folder for intermediate tables, deleted when its `scratch_scope` exits, or else at shutdown."""
    if scope_folder := spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY):
        return join(scope_folder, uuid.uuid4().hex)
    folder = new_run_folder(spark, "scratch")
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables written inside the block by this thread and its worker threads."""
    sc = spark.sparkContext
    folder = new_run_folder(spark, "scratch")
    outer_folder = sc.getLocalProperty(_SCRATCH_PROPERTY)
    sc.setLocalProperty(_SCRATCH_PROPERTY, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_PROPERTY, outer_folder)
        remove_run_folder(spark, folder)


def remove_run_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder that the caller created during this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


def read_file_head(spark: SparkSession, file_uri: str | None) -> bytes:
    """Read up to `_HEAD_BYTES` raw bytes from the start of a file. Return empty bytes if `file_uri` is None."""
    if file_uri is None:
        return b""
    file_system, hadoop_path = _resolve_hadoop_path(spark, unquote(file_uri))
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(_HEAD_BYTES))
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in any application."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, str(path))
    return file_system.makeQualified(hadoop_path).toString()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under a folder that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, join(re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", str(folder)), pattern)
    )
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="seamark-"))
    return sc.getCheckpointDir()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

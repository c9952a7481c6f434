"""Directory listing and small-file I/O on any filesystem Spark supports, such as ``hdfs://``."""

from __future__ import annotations

import itertools
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing

from pyspark.sql import SparkSession

# Spark writes this file last, so its presence marks an output directory as complete.
SUCCESS_MARKER = "_SUCCESS"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_output_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file or a directory with a success marker."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path) or exists(spark, f"{path}/{SUCCESS_MARKER}")


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or ``None`` if ``path`` is not a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str, max_bytes: int = 2**30) -> str:
    """Read up to ``max_bytes`` from the start of a file as UTF-8 text."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(max_bytes)).decode("utf-8", "replace")


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The path must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def real_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield a path and its glob matches as fully qualified URIs, resolving local symlinks."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = (entry.getPath() for entry in fs.globStatus(hadoop_path) or [])
    for path in itertools.chain([fs.makeQualified(hadoop_path)], matches):
        uri = path.toUri()
        yield (
            f"file:{os.path.realpath(uri.getPath())}"
            if uri.getScheme() == "file"
            else str(path)
        )


def make_temporary_folder(spark: SparkSession, folder: str) -> Callable[[], object]:
    """Create a directory that is deleted on application exit. It must not already exist.

    Returns a cleanup callback that deletes the directory early.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return lambda: fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import re
from collections.abc import Iterable
from itertools import accumulate
from typing import Any

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def exceed(spark: SparkSession, folders: Iterable[str], limit: int) -> bool:
    """Return whether the total size of ``folders`` exceeds ``limit`` bytes."""
    resolved_paths = (_resolve(spark, folder) for folder in folders)
    sizes = (
        fs.getContentSummary(hadoop_path).getLength()
        for fs, hadoop_path in resolved_paths
    )
    return any(running_total > limit for running_total in accumulate(sizes))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a scratch folder created by this run."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark would resolve ``path`` to."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def to_catalog_location(spark: SparkSession, path: str) -> str:
    """Like :func:`qualify_path`, but without percent-encoding, as Spark's catalog expects."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_on_executor(uri: str) -> tuple[FileSystem, str]:
    """Resolve a :func:`qualify_path` URI to a PyArrow file system and path, usable on executors."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    write_bytes_atomically(spark, path, text.encode())


def write_bytes_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file by writing to a staging path and renaming it."""
    folder, _, name = path.rpartition("/")
    staging_path = f"{folder}/_{name}.draft"
    fs, hadoop_path = _resolve(spark, staging_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, staging_path, path)


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

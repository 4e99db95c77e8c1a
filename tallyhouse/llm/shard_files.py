"""A manifest-based commit protocol for files that tasks write in custom formats.

A task writes to a temporary file and renames it on completion to include a content digest, so a
retried or speculative task never corrupts a file. The manifest lists only files from task attempts
that Spark accepted. It is published last and atomically, and readers only open the files it lists.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterator
from typing import Any, Self

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.llm.ordering import compute_range_bounds
from tallyhouse.operators.python_tasks import Batches, map_batches
from tallyhouse.session import parallelism
from tallyhouse.storage import files
from tallyhouse.storage.warehouse import Warehouse

MANIFEST = "manifest"
FILE_FIELDS = {"file": pa.string(), "bytes": pa.int64(), "sha256": pa.string()}

ManifestEntry = dict[str, Any]


class StagedFile:
    """A temporary file written by a task, deleted on context exit unless it was published."""

    def __init__(self, folder_uri: str):
        self._system, self._folder = files.resolve_on_executor(folder_uri)
        self._system.create_dir(self._folder)
        self._path = f"{self._folder}/_{uuid.uuid4().hex}.open"
        self._stream = self._system.open_output_stream(self._path, compression=None)
        self._digest = hashlib.sha256()
        self.size = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._stream.close()
        if self._exists(self._path):
            self._system.delete_file(self._path)

    def write(self, data: bytes) -> None:
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)

    def publish(self, shard: int, number: int, suffix: str) -> ManifestEntry:
        """Rename the file so it sorts by shard and number, and return its manifest entry."""
        self._stream.close()
        digest = self._digest.hexdigest()
        name = f"part-{shard:06}-{number:06}-{digest[:16]}{suffix}"
        if not self._exists(f"{self._folder}/{name}"):
            self._system.move(self._path, f"{self._folder}/{name}")
        return {"file": name, "bytes": self.size, "sha256": digest}

    def _exists(self, path: str) -> bool:
        return self._system.get_file_info(path).type != FileType.NotFound


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the output URI for tasks. Interrupted writes can be retried; committed ones raise."""
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds committed files")
    return files.qualify_path(spark, folder)


def commit(entries_df: DataFrame, folder: str) -> DataFrame:
    """Write the folder's manifest, one entry per published file, and return the stored table."""
    return Warehouse(entries_df.sparkSession, folder).publish(MANIFEST, entries_df)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per committed file. An unfinished write leaves no manifest to read."""
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def open_manifest_entry(folder_uri: str, entry: ManifestEntry) -> pa.NativeFile:
    """Open a file listed in the manifest, raising if it is missing or its size doesn't match."""
    filesystem, folder = files.resolve_on_executor(folder_uri)
    path = f"{folder}/{entry['file']}"
    if filesystem.get_file_info(path).size != entry["bytes"]:
        raise OSError(
            f"{path} is missing or doesn't have the size that the manifest lists"
        )
    return filesystem.open_input_file(path)


def scan_committed_files(
    spark: SparkSession,
    folder: str,
    read: Callable[[pa.NativeFile, ManifestEntry], Batches],
    schema: pa.Schema,
    wanted: Column | str = "true",
) -> DataFrame:
    """Load committed files into a DataFrame using ``read``, distributing the files across tasks.

    Files whose manifest entry doesn't match the ``wanted`` predicate are not opened.
    """
    uri = files.qualify_path(spark, folder)
    manifest_df = read_manifest(spark, folder).filter(wanted)

    def read_partition(batches: Batches) -> Batches:
        for entry in iter_entries(batches):
            with open_manifest_entry(uri, entry) as file:
                yield from read(file, entry)

    ranges = compute_range_bounds(manifest_df, ["file"], parallelism(spark))
    return map_batches(ranges.deal(ranges.assign(manifest_df)), read_partition, schema)


def iter_entries(batches: Batches) -> Iterator[ManifestEntry]:
    """Yield a partition's rows as dicts, converting them from Arrow in small chunks."""
    for batch in batches:
        for chunk in pa.Table.from_batches([batch]).to_batches(max_chunksize=256):
            yield from chunk.to_pylist()

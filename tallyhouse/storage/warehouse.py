"""Output folders and scratch space.

Jobs write named tables under a root folder. Only those tables are ever overwritten, using Spark's
own writer; the root folder and its other contents are left untouched.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.session import is_local
from tallyhouse.storage import files

_created_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_made")


class Warehouse:
    """A folder of Parquet tables. ``root`` defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else allocate_scratch_folder(spark)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the named table's folder exists."""
        return files.exists(self.spark, self.path(name))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table. A ``schema`` is required if the table has no data files."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table and return the full stored table."""
        rows.write.mode("append").parquet(self.path(name))
        return self.read(name, rows.schema)

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Atomically create a new table and return it as stored."""
        staging_path = self.path(f"_{name}-{uuid.uuid4().hex}")
        rows.write.parquet(staging_path)
        files.move(self.spark, staging_path, self.path(name))
        return self.read(name, rows.schema)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **options: str | int,
    ) -> DataFrame:
        """Overwrite a table and return it as stored."""
        writer = rows.write.mode("overwrite").options(
            partitionOverwriteMode="static", **options
        )
        writer.partitionBy(*partition_by).parquet(self.path(name))
        stored_df = self.read(name, rows.schema)
        return stored_df.select(*rows.columns) if partition_by else stored_df

    def replace_partitions(
        self, name: str, rows: DataFrame, partition_column: str
    ) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        writer = rows.write.mode("overwrite").options(partitionOverwriteMode="dynamic")
        writer.partitionBy(partition_column).parquet(self.path(name))


def allocate_scratch_folder(spark: SparkSession) -> str:
    """A new folder name that every executor can reach, below ``spark.checkpoint.dir``.

    Only a local session may do without that setting, and then uses the machine's temporary folder.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    return f"{base_dir.rstrip('/')}/tallyhouse-{sc.applicationId}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to scratch space and read them back. Unlike a cache, this survives executor loss."""
    scratch = Warehouse(rows.sparkSession)
    _created_scratch_folders.get([]).append(scratch.root)
    return scratch.append("rows", rows)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[list[str]]:
    """Track the folders that :func:`materialize` creates in this context and delete them on exit."""
    scratch_folders: list[str] = []
    token = _created_scratch_folders.set(scratch_folders)
    try:
        yield scratch_folders
    finally:
        _created_scratch_folders.reset(token)
        for folder in scratch_folders:
            files.remove(spark, folder)


def keeping_only_result[**P, R](steps: Callable[P, R]) -> Callable[P, R]:
    """Decorate a function to delete its intermediate scratch tables on exit.

    The function must return its last :func:`materialize` result. That table is kept, and its
    ownership passes to the caller's :func:`temporary_scratch` context, if there is one.
    """

    @wraps(steps)
    def wrapper(*args: P.args, **options: P.kwargs) -> R:
        caller_folders = _created_scratch_folders.get([])
        with temporary_scratch(SparkSession.active()) as scratch_folders:
            result = steps(*args, **options)
            caller_folders.append(scratch_folders.pop())
        return result

    return wrapper


def leaving_no_scratch[**P, R](steps: Callable[P, R]) -> Callable[P, R]:
    """Decorate a function to delete all its scratch tables. Its result must not depend on them."""

    @wraps(steps)
    def wrapper(*args: P.args, **options: P.kwargs) -> R:
        with temporary_scratch(SparkSession.active()):
            return steps(*args, **options)

    return wrapper

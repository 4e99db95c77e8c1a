"""Helpers to run this library's Python code on executors that may not have it installed."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tallyhouse.storage import files
from tallyhouse.storage.warehouse import allocate_scratch_folder

Batches = Iterator[pa.RecordBatch]

# Each batch has several off-heap copies, so Spark's 64 MB default is high for long strings.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 * 2**20


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a scalar UDF."""

    def on_batch(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    return make_single_eval_udf(on_batch, return_type)


def make_single_eval_udf(
    func: Callable, return_type: pa.DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF that is evaluated once, however often its result is referenced.

    The UDF type is inferred from the type hints of ``func``.
    """
    prepare_workers()
    # Marking it nondeterministic stops Catalyst from inlining it into later filters and projections.
    return F.arrow_udf(func, from_arrow_type(return_type)).asNondeterministic()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply a function to the Arrow batches of each partition."""
    prepare_workers()
    return df.mapInArrow(func, from_arrow_schema(schema))


def prepare_workers() -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured.

    The setting stays in the session because results are evaluated lazily, after the caller returns.
    """
    spark = SparkSession.active()
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _distribute_package_once(spark.sparkContext.applicationId)


@cache
def _distribute_package_once(application: str) -> None:
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        # The package was imported from an archive that spark-submit already distributes.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{allocate_scratch_folder(spark)}/{package_dir.name}-{application}.zip"
    files.write_bytes_atomically(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))

"""Read and write bucketed Parquet folders, which can be joined on their keys without a shuffle.

Spark keeps bucketing metadata only in its catalog, so each folder is temporarily registered as an
external table while it is written or its files are listed.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.storage import files


def write_buckets(
    df: DataFrame,
    folder: str,
    keys: Sequence[str],
    num_buckets: int,
    *,
    unique: bool = False,
) -> None:
    """Write ``df`` bucketed by ``keys``, splitting skewed buckets across multiple tasks.

    ``unique`` keys cannot skew a bucket. In that case, the shuffle is skipped if ``df`` is already
    hash-partitioned by exactly those keys into ``num_buckets`` partitions.
    """
    if unique:
        partitioned_df = df.repartition(num_buckets, *keys)
    else:
        bucket_id = F.pmod(F.hash(*keys), F.lit(num_buckets))
        partitioned_df = (
            df.withColumn("_bucket", bucket_id)
            .hint("rebalance", "_bucket")
            .drop("_bucket")
        )
    with _catalog_entry(df.sparkSession) as name:
        partitioned_df.write.bucketBy(num_buckets, *keys).saveAsTable(
            name,
            format="parquet",
            mode="overwrite",
            path=files.to_catalog_location(df.sparkSession, folder),
        )


def read_buckets(
    spark: SparkSession,
    folder_glob: str,
    schema: str,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read all :func:`write_buckets` output matching ``folder_glob`` as one bucketed table."""
    bucket_spec = f"CLUSTERED BY ({', '.join(keys)}) INTO {num_buckets:d} BUCKETS"
    location = (
        files.to_catalog_location(spark, folder_glob)
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    with _catalog_entry(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _catalog_entry(spark: SparkSession) -> Iterator[str]:
    name = f"tallyhouse_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")

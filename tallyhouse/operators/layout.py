"""Helpers to control and audit how rows are distributed across partitions and files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.hashing import file_row_index, salt_bucket
from tallyhouse.operators.hot_keys import get_slice_count
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import parallelism
from tallyhouse.storage.warehouse import materialize


def get_partition_count(df: DataFrame) -> int:
    """Return the number of partitions. This is free for a scan, but runs any shuffle in the plan."""
    return df.rdd.getNumPartitions()


def partition_audit(df: DataFrame, key: str) -> DataFrame:
    """Count rows per partition and key.

    The partition ID is captured before grouping; afterwards it would be the post-shuffle partition.
    """
    with_partition_id = df.select(F.spark_partition_id().alias("partition_no"), key)
    return with_partition_id.groupBy("partition_no", key).agg(
        F.count("*").alias("row_count")
    )


def keyed_partition_audit(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Compute a skew-safe :func:`partition_audit` of ``df.repartition(num_partitions, key)``.

    A row's partition depends only on its key, so per-key counts are shuffled instead of the rows.
    """
    counts = (
        df.groupBy(key)
        .agg(F.count("*").alias("row_count"))
        .repartition(num_partitions, key)
    )
    return counts.select(F.spark_partition_id().alias("partition_no"), key, "row_count")


def with_file_path(stored: DataFrame) -> DataFrame:
    """Add a ``file`` column with the source file path of each row of a stored table."""
    return stored.withColumn("file", F.col("_metadata.file_path"))


def repartition_for_write(
    df: DataFrame, key: str, max_rows: int, *, stored: bool
) -> DataFrame:
    """Repartition for a write partitioned by ``key`` with ``maxRecordsPerFile=max_rows``.

    A key that needs n files is spread across up to n tasks. Each task writes at most one partial
    file, so the key ends up with fewer than 2n files, and a small key with 1.
    If ``stored`` is set (``df`` is read directly from Parquet), identical rows are spread out too.
    """
    min_files = F.ceil(F.count("*") / max_rows)
    # With many writers of one file each, about half would randomly overflow into a tiny second
    # file. Beyond the first few writers, target just under two files per writer instead.
    num_writers = F.greatest(
        F.least(min_files, F.lit(8)), F.ceil(min_files / 1.9)
    ).alias("_writers")
    large_keys = materialize(
        df.groupBy(key).agg(num_writers).filter(F.col("_writers") > 1)
    )
    indexed = df.withColumn("_row", file_row_index()) if stored else df
    with_writers = lookup_join(indexed, large_keys, [key], "left", null_safe=True)
    num_partitions = max(2, parallelism(df.sparkSession))
    bucket = salt_bucket(indexed.columns, F.coalesce("_writers", F.lit(1)))
    return _repartition_round_robin(with_writers, key, bucket, num_partitions).select(
        *df.columns
    )


def count_rows_per_file(stored: DataFrame, key: str) -> DataFrame:
    """Count ``rows`` per key and ``file``, with the file's offset in the key as ``rows_before``."""
    file_counts = (
        with_file_path(stored).groupBy(key, "file").agg(F.count("*").alias("rows"))
    )
    running_total = F.sum("rows").over(Window.partitionBy(key).orderBy("file"))
    return file_counts.withColumn("rows_before", running_total - F.col("rows"))


def pack_into_files(
    stored: DataFrame, file_counts: DataFrame, key: str, max_rows: int
) -> DataFrame:
    """Repartition a stored table for compaction into the fewest files of ``max_rows`` rows per key.

    Rows are numbered without a sort, using :func:`count_rows_per_file` and their index in their
    file. Each range of ``max_rows`` numbers goes to one task, so all but one file per key are full.
    """
    indexed = with_file_path(stored).withColumn("_index", file_row_index())
    with_offsets = lookup_join(indexed, file_counts, [key, "file"], null_safe=True)
    target_file = F.expr(f"(rows_before + _index) div {max_rows:d}")
    num_partitions = get_slice_count(stored.sparkSession)
    return _repartition_round_robin(
        with_offsets, key, target_file, num_partitions
    ).select(*stored.columns)


def _repartition_round_robin(
    df: DataFrame, key: str, bucket: Column, num_partitions: int
) -> DataFrame:
    """Assign a key's consecutive buckets to consecutive partitions to avoid hash collisions."""
    partition_id = F.pmod(
        F.hash(key).cast("bigint") + bucket, F.lit(num_partitions)
    ).cast("int")
    return df.withColumn("_task", partition_id).repartitionById(num_partitions, "_task")

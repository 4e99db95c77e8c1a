"""Write tables partitioned by key and report partition skew."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.folders import safe_partition_value
from tallyhouse.operators.layout import (
    keyed_partition_audit,
    partition_audit,
    get_partition_count,
    repartition_for_write,
)
from tallyhouse.operators.reuse import run_concurrently
from tallyhouse.operators.skew import SKEW_FACTOR
from tallyhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ColocatedTable:
    """Result of :func:`write_colocated`.

    Holds the written data, row counts per partition and key, and the partition count at each step.
    """

    rows: DataFrame
    audit: DataFrame
    partitions: dict[str, int]


def write_colocated(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    key: str,
    partitions: int,
    max_files: int,
) -> ColocatedTable:
    """Hash-partition by ``key`` into ``partitions``, then write at most ``max_files`` files.

    Each key is written to one file by a single task, so this layout suits keys of similar size.
    Use :func:`write_balanced` for skewed keys.
    """
    repartitioned_df = df.repartition(partitions, key)
    written_df, audit = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(name, repartitioned_df.coalesce(max_files)),
        lambda: warehouse.replace(
            f"{name}_audit", keyed_partition_audit(df, key, partitions)
        ),
    )
    partition_counts = {
        "read": get_partition_count(df),
        "arranged": partitions,
        "written": len(written_df.inputFiles()),
    }
    log.info("partitions of %s: %s", name, partition_counts)
    return ColocatedTable(written_df, audit, partition_counts)


def write_balanced(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    key: str,
    max_rows: int,
    stored: bool = False,
) -> DataFrame:
    """Write a table partitioned by a string key, using few files of at most ``max_rows`` rows.

    The key column stays in the data files. The partition column is ``<key>_key``, a filesystem-safe
    form of the key. Null and empty strings share a partition and are read back as null. ``stored``
    is passed to :func:`tallyhouse.operators.layout.repartition_for_write`.
    """
    normalized_df = df.withColumn(key, F.nullif(key, F.lit("")))
    repartitioned_df = repartition_for_write(
        normalized_df, key, max_rows, stored=stored
    )
    output_df = repartitioned_df.withColumn(f"{key}_key", safe_partition_value(key))
    return warehouse.replace(
        name, output_df, [f"{key}_key"], maxRecordsPerFile=max_rows
    )


def build_balance_report(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Count rows and keys per partition under hash and round-robin partitioning.

    Empty partitions are included.
    """
    hash_layout = f"by_{key}"
    hash_sizes = _compute_partition_sizes(
        keyed_partition_audit(df, key, partitions), partitions, hash_layout
    )
    rebalanced_df = df.select(key).repartition(partitions)
    round_robin_sizes = _compute_partition_sizes(
        partition_audit(rebalanced_df, key), partitions, "balanced"
    )
    # These windows process only one row per layout and partition.
    layout_window = Window.partitionBy("layout")
    global_window = Window.partitionBy()
    hash_key_count = F.when(F.col("layout") == hash_layout, F.col("key_count"))
    return hash_sizes.unionByName(round_robin_sizes).withColumns(
        {
            "is_skewed": F.col("row_count")
            > SKEW_FACTOR * F.median("row_count").over(layout_window),
            "total_rows": F.sum("row_count").over(layout_window),
            "total_keys": F.sum(hash_key_count).over(global_window),
        }
    )


def _compute_partition_sizes(
    audit: DataFrame, partitions: int, layout: str
) -> DataFrame:
    all_partitions = audit.sparkSession.range(0, partitions, numPartitions=1).select(
        F.col("id").cast("int").alias("partition_no")
    )
    return (
        audit.unionByName(all_partitions, allowMissingColumns=True)
        .groupBy(F.lit(layout).alias("layout"), "partition_no")
        .agg(
            F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
            F.count("row_count").alias("key_count"),
        )
    )

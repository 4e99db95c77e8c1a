"""Stratified sharding: proportional interleaving gives each shard the corpus's source mix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.hashing import hash_fraction
from tallyhouse.llm.ordering import materialize_with_row_ids, with_offset
from tallyhouse.llm.rows import ROW, nest_row, stored, unnest_row
from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage.warehouse import Warehouse


def with_shards(
    df: DataFrame,
    num_shards: int,
    *,
    source: str = "source",
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (the position within the shard), both zero-based without gaps.

    The rows of each source are shuffled by a seeded hash of their key and spread evenly over
    [0, 1) by rank. Sorting globally by this fractional rank interleaves the sources, so any
    contiguous range preserves their proportions. The sorted rows are split into shards whose row
    counts differ by at most one. No task holds an entire source or shard.

    Null is treated as its own source. Rows with duplicate or null keys are ordered by content, and
    duplicate rows get separate slots. With fewer rows than shards, some shards are empty, and empty
    input produces empty output. Input columns are preserved unless named ``shard`` or ``slot``.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    hashed_df = nest_row(df, source=F.col(source), draw=F.xxhash64(F.lit(seed), key))
    indexed_df = materialize_with_row_ids(
        hashed_df.withColumn("content", F.xxhash64(F.col(ROW).cast("string"))), "row_no"
    )
    fractions_df = stored(_compute_fractional_ranks(indexed_df.drop(ROW), seed))
    interleaved_df = with_offset(fractions_df, ["fraction", "by_source"], "position")
    num_rows = max(fractions_df.count(), 1)
    assignments_df = interleaved_df.select(
        "row_no",
        F.expr(f"position * {num_shards} div {num_rows}").alias("shard"),
        F.expr(
            f"position - (shard * {num_rows} + {num_shards - 1}) div {num_shards}"
        ).alias("slot"),
    )
    sharded_df = indexed_df.join(assignments_df, "row_no")
    return unnest_row(sharded_df, shard=F.col("shard").cast("int"), slot=F.col("slot"))


def write_shards(sharded_df: DataFrame, warehouse: Warehouse, name: str) -> DataFrame:
    """Write a table partitioned by shard; reading a shard's files by name yields slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return warehouse.replace(name, sorted_df, partition_by=["shard"])


def _compute_fractional_ranks(hashed_df: DataFrame, seed: int) -> DataFrame:
    ranked_df = stored(
        with_offset(hashed_df, ["source", "draw", "content", "row_no"], "by_source")
    )
    source_stats_df = ranked_df.groupBy("source").agg(
        F.min("by_source").alias("first"), F.count("*").alias("rows")
    )
    # Add a per-source offset so that single-row sources don't all land in the same shard.
    rank = F.col("by_source") - F.col("first") + hash_fraction("source", seed)
    return lookup_join(ranked_df, source_stats_df, ["source"], null_safe=True).select(
        "row_no", "by_source", (rank / F.col("rows")).alias("fraction")
    )

"""Per-region totals used to verify that a write lost no data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.wide_money import to_wide, wide_sum
from tallyhouse.operators.joins import equi_join
from tallyhouse.operators.layout import with_file_path
from tallyhouse.plans.layout.writes import ColocatedTable


def aggregate_transactions_by_region(txns: DataFrame) -> DataFrame:
    """Return the transaction count, distinct customer count and total amount per region."""
    return txns.groupBy("region_code").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        wide_sum(to_wide("amount")).alias("total_amount"),
    )


def summarize_transaction_layout(table: ColocatedTable) -> DataFrame:
    """Return each region's partition and file numbers, file and row counts, and total amount."""
    file_no = F.regexp_extract(F.min("file"), r"/part-([0-9]+)[^/]*\z", 1).cast("int")
    region_stats = (
        with_file_path(table.rows)
        .groupBy("region_code")
        .agg(
            file_no.alias("file_no"),
            F.count_distinct("file").alias("file_count"),
            F.count("*").alias("row_count"),
            wide_sum(to_wide("amount")).alias("total_amount"),
        )
    )
    region_partitions = table.audit.select("region_code", "partition_no")
    return equi_join(region_partitions, region_stats, ["region_code"], "inner")


def summarize_sales_files(written_df: DataFrame, max_rows: int) -> DataFrame:
    """Return per-region totals, minimum and actual file counts, and the maximum rows per file."""
    file_stats = (
        with_file_path(written_df)
        .groupBy("region", "file")
        .agg(F.count("*").alias("rows"), wide_sum(to_wide("revenue")).alias("revenue"))
    )
    return file_stats.groupBy("region").agg(
        F.sum("rows").alias("row_count"),
        wide_sum("revenue").alias("total_revenue"),
        F.ceil(F.sum("rows") / max_rows).alias("min_files"),
        F.count("*").alias("file_count"),
        F.max("rows").alias("largest_file_rows"),
    )

"""Entry points for partitioning and writing ``region_txns`` and ``region_revenue``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.columns import cast_money_to_double
from tallyhouse.plans.layout import reports, writes
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.warehouse import Warehouse


def region_txn_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count, customer count and total amount per region to assess data skew."""
    return cast_money_to_double(
        reports.aggregate_transactions_by_region(
            read_table(spark, data_dir, "region_txns")
        )
    )


def region_layout_write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    partitions: int = 10,
    max_files: int = 5,
) -> DataFrame:
    """Colocate transactions by region in at most ``max_files`` files and report the layout."""
    txns = read_table(spark, data_dir, "region_txns")
    warehouse = Warehouse(spark, output_dir)
    table = writes.write_colocated(
        warehouse, "txns_by_region", txns, "region_code", partitions, max_files
    )
    return cast_money_to_double(reports.summarize_transaction_layout(table))


def region_balanced_write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_rows: int = 50_000,
) -> DataFrame:
    """Write skewed sales partitioned by region, avoiding oversized files and many small files."""
    sales = read_table(spark, data_dir, "region_revenue")
    warehouse = Warehouse(spark, output_dir)
    written_df = writes.write_balanced(
        warehouse, "sales_by_region", sales, "region", max_rows, stored=True
    )
    return cast_money_to_double(reports.summarize_sales_files(written_df, max_rows))


def partition_balance_report(
    spark: SparkSession, data_dir: str, *, partitions: int = 10
) -> DataFrame:
    """Compare partition sizes for skewed sales when partitioned by region and when rebalanced."""
    sales = read_table(spark, data_dir, "region_revenue")
    report = writes.build_balance_report(sales, "region", partitions)
    return report.withColumnsRenamed(
        {"key_count": "region_count", "total_keys": "total_regions"}
    )

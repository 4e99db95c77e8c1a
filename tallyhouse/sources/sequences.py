"""Synthetic tables of any size, for testing layouts and skew mitigation without real data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Value ranges that the synthetic transaction columns cycle through.
TXN_CUSTOMERS = range(1000)
TXN_REGIONS = range(10)
TXN_AMOUNTS = range(1, 201)

# The hot key for synthetic sales, and the ranges that the remaining values cycle through.
HOT_REGION = "REGION-WEST"
SALE_COLD_REGIONS = range(4)
SALE_PRODUCTS = range(50)
SALE_REVENUES = range(20, 320)


def generate_transactions(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate a uniformly distributed ``region_txns`` table."""
    columns = {
        "txn_id": F.col("id"),
        "customer_id": _cycle_values(TXN_CUSTOMERS).cast("string"),
        "region_code": _cycle_values(TXN_REGIONS),
        "amount": _cycle_values(TXN_AMOUNTS).cast("double"),
    }
    return spark.range(num_rows).withColumns(columns).drop("id")


def generate_skewed_sales(
    spark: SparkSession, num_rows: int, hot_share: float = 0.9
) -> DataFrame:
    """Generate a skewed ``region_revenue`` table with ``hot_share`` of the rows in one region."""
    cold_region = F.format_string("REGION-%d", _cycle_values(SALE_COLD_REGIONS))
    columns = {
        "region": F.when(
            F.col("id") < round(num_rows * hot_share), HOT_REGION
        ).otherwise(cold_region),
        "product_id": _cycle_values(SALE_PRODUCTS).cast("string"),
        "revenue": _cycle_values(SALE_REVENUES).cast("double"),
    }
    return spark.range(num_rows).withColumns(columns).drop("id")


def _cycle_values(values: range) -> Column:
    return values.start + F.col("id") % len(values)

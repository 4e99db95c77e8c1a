"""Build gold tables from silver events.

Each is built in two steps: compute totals that are additive across loads, then derive the final
table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import safe_divide, sum_where
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.medallion.layers import is_purchase, is_refund


def user_totals(silver: DataFrame) -> DataFrame:
    """Aggregate purchases and refunds per user in one pass, excluding refunds with no user ID."""
    is_user_refund = is_refund() & F.col("user_id").isNotNull()
    return (
        silver.filter(is_purchase() | is_user_refund)
        .groupBy("user_id")
        .agg(
            sum_where(is_purchase(), "amount").alias("total_purchases"),
            F.count(F.when(is_purchase(), F.col("event_id"))).alias("purchase_count"),
            sum_where(is_refund(), "amount").alias("total_refunds"),
            F.count(F.when(is_refund(), F.col("event_id"))).alias("refund_count"),
        )
        .withColumn("net_spend", F.col("total_purchases") - F.col("total_refunds"))
    )


def buyers(totals: DataFrame) -> DataFrame:
    """Build the gold user table by filtering :func:`user_totals` to users with purchases."""
    return totals.filter(F.col("total_purchases") > 0)


def product_totals(silver: DataFrame) -> DataFrame:
    """Aggregate purchases per product. ``order_count`` excludes events with a null ID."""
    return (
        silver.filter(is_purchase())
        .groupBy("product")
        .agg(
            F.sum("amount").alias("total_revenue"),
            F.count("event_id").alias("order_count"),
            F.count("*").alias("purchase_events"),
        )
    )


def compute_product_performance(totals: DataFrame) -> DataFrame:
    """Build the gold product table by adding the average price to :func:`product_totals`."""
    with_avg_price = totals.withColumn(
        "avg_price", safe_divide("total_revenue", "purchase_events")
    )
    return with_avg_price.drop("purchase_events")


def enriched(silver: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Enrich events with category and brand, dropping those with no match in the catalogue."""
    matched_df = lookup_join(silver, catalogue, ["product"])
    return matched_df.select(
        "event_id", "user_id", "product", "category", "brand", "amount"
    )

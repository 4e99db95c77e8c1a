"""Reports that join silver events with the product catalogue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import safe_divide, sum_where
from tallyhouse.functions.times import month_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.windows import with_rank
from tallyhouse.plans.medallion.layers import is_purchase, is_refund

# A sketch of 2^14 registers takes at most 16 kB and has a standard error below 1%.
SKETCH_BITS = 14


def find_unmatched_products(silver: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return event count, total amount and time range per uncatalogued product, including null."""
    totals = silver.groupBy("product").agg(
        F.count("*").alias("event_count"),
        F.sum("amount").alias("total_amount"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )
    return lookup_join(totals, catalogue.select("product"), ["product"], "left_anti")


def rank_products_by_month(silver: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return revenue, its change and category rank per catalogue product and month with sales."""
    monthly_revenue = (
        silver.filter(is_purchase())
        .groupBy("product", month_name(F.col("event_ts")).alias("event_month"))
        .agg(F.sum("amount").alias("revenue"))
    )
    enriched = lookup_join(
        monthly_revenue, catalogue.select("product", "category"), ["product"]
    )
    ranked = with_rank(
        enriched, ["category", "event_month"], "revenue", "rank_in_category"
    )
    prev_revenue = F.lag("revenue").over(
        Window.partitionBy("product").orderBy("event_month")
    )
    return ranked.select(
        "product",
        "event_month",
        "category",
        "revenue",
        "rank_in_category",
        prev_revenue.alias("prev_revenue"),
        (F.col("revenue") - prev_revenue).alias("revenue_change"),
    )


def summarize_brands(silver: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Aggregate purchases, refunds and buyers per category and brand (null if uncatalogued)."""
    txns = lookup_join(
        silver.filter(is_purchase() | is_refund()), catalogue, ["product"], "left"
    )
    purchases = sum_where(is_purchase(), "amount")
    refunds = sum_where(is_refund(), "amount")
    return txns.groupBy("category", "brand").agg(
        purchases.alias("total_purchases"),
        refunds.alias("total_refunds"),
        (purchases - refunds).alias("net_revenue"),
        safe_divide(refunds, purchases).alias("refund_ratio"),
        F.count_distinct(F.when(is_purchase(), F.col("user_id"))).alias("buyer_count"),
    )


def buyer_sketches(silver: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the purchase count and a HyperLogLog sketch of buyers per category and month."""
    purchases = silver.filter(is_purchase() & F.col("user_id").isNotNull())
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS)
    return (
        lookup_join(
            purchases, catalogue.select("product", "category"), ["product"], "left"
        )
        .groupBy("category", month_name(F.col("event_ts")).alias("period"))
        .agg(F.count("*").alias("purchase_count"), sketch.alias("buyers"))
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category from sketches, by month and for the period ``all``."""
    all_months = sketches.groupBy("category").agg(
        F.lit("all").alias("period"),
        F.sum("purchase_count").alias("purchase_count"),
        F.hll_union_agg("buyers").alias("buyers"),
    )
    periods = sketches.unionByName(all_months)
    return periods.withColumn("approx_buyers", F.hll_sketch_estimate("buyers")).drop(
        "buyers"
    )

"""Skew-tolerant sales reports that never process all of a region's rows in a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import is_finite, safe_divide
from tallyhouse.functions.wide_money import as_double, to_wide, wide_sum
from tallyhouse.operators.aggregates import overall, salted_aggregate
from tallyhouse.operators.columns import with_columns_evaluated_once
from tallyhouse.operators.joins import equi_join, lookup_join
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.top import top_per_group
from tallyhouse.operators.windows import with_rank

REVENUE_PERCENTILES = {"p50_revenue": 50, "p90_revenue": 90, "p99_revenue": 99}


def build_region_report(
    sales_df: DataFrame, high_above: float, salt_buckets: int
) -> DataFrame:
    """Compute row count, revenue and rank per region, plus a global summary of high-value sales.

    The summary holds the count, sum and mean of sales above ``high_above``. These sales are
    aggregated in the same pass as the totals, so no caching is needed.
    """
    revenue_df = sales_df.select("region", to_wide("revenue").alias("revenue"))
    high_value_revenue = F.when(as_double("revenue") > high_above, F.col("revenue"))
    measures = {
        "row_count": F.count("*"),
        "total_revenue": wide_sum("revenue"),
        "high_rows": F.count("high"),
        "high_revenue": wide_sum("high"),
    }
    merge_funcs = dict.fromkeys(["total_revenue", "high_revenue"], wide_sum)
    totals_df = salted_aggregate(
        revenue_df.withColumn("high", high_value_revenue),
        ["region"],
        measures,
        merge=merge_funcs,
        buckets=salt_buckets,
    )
    ranked_df = with_rank(totals_df, [], "total_revenue", "revenue_rank")
    summary = F.struct(
        F.sum("high_rows").alias("high_count"),
        wide_sum("high_revenue").alias("high_sum"),
        safe_divide(as_double(wide_sum("high_revenue")), F.sum("high_rows")).alias(
            "high_avg"
        ),
    )
    return ranked_df.withColumn("summary", overall(ranked_df, summary)).select(
        "region", "row_count", "total_revenue", "revenue_rank", "summary.*"
    )


def aggregate_high_value_sales(sales_df: DataFrame, threshold: float) -> DataFrame:
    """Compute the count and revenue of sales above ``threshold``, per region and product."""
    amounts_df = with_columns_evaluated_once(sales_df, amount=to_wide("revenue"))
    return (
        amounts_df.filter(as_double("amount") > threshold)
        .groupBy("region", "product_id")
        .agg(
            F.count("*").alias("sale_count"), wide_sum("amount").alias("total_revenue")
        )
    )


def roll_up_totals(totals_df: DataFrame, *group_keys: str) -> DataFrame:
    """Roll up :func:`aggregate_high_value_sales` output and add the mean revenue per sale.

    With no ``group_keys``, returns the grand total.
    """
    sale_count = F.zeroifnull(F.sum("sale_count"))
    total_revenue = wide_sum("total_revenue")
    return totals_df.groupBy(*group_keys).agg(
        sale_count.alias("sale_count"),
        total_revenue.alias("total_revenue"),
        safe_divide(as_double(total_revenue), sale_count).alias("avg_revenue"),
    )


def compute_region_quantiles(sales_df: DataFrame) -> DataFrame:
    """Compute exact quantiles of finite revenues and exact distinct product counts per region."""
    finite_df = sales_df.filter(is_finite(F.col("revenue")))
    quantiles_df = exact_quantiles(
        finite_df, ["region"], "revenue", REVENUE_PERCENTILES
    )
    product_counts_df = sales_df.groupBy("region").agg(
        F.count_distinct("product_id").alias("product_count")
    )
    return (
        equi_join(product_counts_df, quantiles_df, ["region"], "left")
        .fillna(0, ["value_count"])
        .select("region", "value_count", *REVENUE_PERCENTILES, "product_count")
    )


def get_top_products(sales_df: DataFrame, catalogue: DataFrame, k: int) -> DataFrame:
    """Return each region's top ``k`` products by revenue, enriched with catalogue attributes."""
    totals_df = (
        sales_df.filter(F.col("product_id").isNotNull())
        .withColumn("revenue", to_wide("revenue"))
        .groupBy("region", "product_id")
        .agg(
            F.count("revenue").alias("sale_count"),
            wide_sum("revenue").alias("total_revenue"),
        )
        .filter(F.col("sale_count") > 0)
    )
    top_products_df = top_per_group(
        totals_df, ["region"], [F.desc("total_revenue"), "product_id"], k
    )
    product_lookup_df = catalogue.withColumnRenamed("product", "product_id")
    return lookup_join(
        top_products_df, product_lookup_df, ["product_id"], "left"
    ).select(
        "region",
        "place",
        "product_id",
        "category",
        "brand",
        "sale_count",
        "total_revenue",
    )

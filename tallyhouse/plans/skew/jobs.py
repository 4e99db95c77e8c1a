"""Entry points for key skew profiling and skew-tolerant reports on ``region_revenue``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import skew
from tallyhouse.operators.aggregates import SALT_BUCKETS
from tallyhouse.operators.columns import cast_money_to_double
from tallyhouse.operators.reuse import cached
from tallyhouse.plans.skew import revenue
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.warehouse import Warehouse

EVENT_KEYS = ("user_id", "product")


def key_skew_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = EVENT_KEYS,
    factor: float = skew.SKEW_FACTOR,
) -> DataFrame:
    """Profile the join and grouping keys of raw events, flagging counts far above the median."""
    return skew.profile_skew(read_table(spark, data_dir, "raw_events"), columns, factor)


def approx_hot_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = EVENT_KEYS,
    min_share: float = 0.01,
) -> DataFrame:
    """Detect hot keys in raw events without maintaining a count for every key."""
    hot_keys_df = skew.find_heavy_hitters(
        read_table(spark, data_dir, "raw_events"), columns, min_share
    )
    return hot_keys_df.withColumnRenamed("row_count", "approx_rows")


def region_skew_profile(
    spark: SparkSession, data_dir: str, *, factor: float = skew.SKEW_FACTOR
) -> DataFrame:
    """Count sales per region, highest count first, to identify the skewed region."""
    profile_df = skew.profile_skew(
        read_table(spark, data_dir, "region_revenue"), ["region"], factor
    )
    regions_df = profile_df.drop("key_column").withColumnRenamed("key_value", "region")
    return regions_df.orderBy(F.desc("row_count"), "region")


def sampled_region_skew(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Estimate region skew from a random sample of sales."""
    sales_df = read_table(spark, data_dir, "region_revenue")
    return skew.estimate_key_distribution(sales_df, "region", fraction, seed)


def skewed_revenue_report(
    spark: SparkSession,
    data_dir: str,
    *,
    high_above: float = 100,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Sum and rank revenue per region with salted keys, and summarise the high-value sales."""
    sales_df = read_table(spark, data_dir, "region_revenue")
    return cast_money_to_double(
        revenue.build_region_report(sales_df, high_above, salt_buckets)
    )


def high_value_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    above: float = 100,
) -> DataFrame:
    """Write the count, sum and mean of high-value sales overall, by region and by product.

    Sales are scanned once: all three tables are rolled up from the same cached totals, which are
    unpersisted afterwards. Returns the per-product table.
    """
    sales_df = read_table(spark, data_dir, "region_revenue")
    warehouse = Warehouse(spark, output_dir)
    rollup_levels = {
        "overall": [],
        "by_region": ["region"],
        "by_product": ["product_id"],
    }
    with cached(revenue.aggregate_high_value_sales(sales_df, above)) as totals_df:
        for level, group_keys in rollup_levels.items():
            rollup_df = cast_money_to_double(
                revenue.roll_up_totals(totals_df, *group_keys)
            )
            stored_df = warehouse.replace(f"high_value_{level}", rollup_df)
    return stored_df


def region_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact revenue quantiles and product counts per region, including the skewed one."""
    return revenue.compute_region_quantiles(
        read_table(spark, data_dir, "region_revenue")
    )


def top_products_per_region(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Return each region's top ``k`` products by revenue, with their category and brand."""
    sales_df = read_table(spark, data_dir, "region_revenue")
    catalogue_df = read_table(spark, data_dir, "product_catalogue")
    return cast_money_to_double(revenue.get_top_products(sales_df, catalogue_df, k))

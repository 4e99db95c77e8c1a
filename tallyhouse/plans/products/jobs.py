"""Entry points that report on the products in ``raw_events`` and ``product_catalogue``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.columns import cast_money_to_double
from tallyhouse.plans.medallion.layers import clean_events
from tallyhouse.plans.products import reports
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.warehouse import Warehouse


def unmatched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the events and amounts dropped by enrichment, per product not in the catalogue."""
    return cast_money_to_double(
        reports.find_unmatched_products(*_load_silver_and_catalogue(spark, data_dir))
    )


def product_monthly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products within their category each month and report the change in revenue."""
    return cast_money_to_double(
        reports.rank_products_by_month(*_load_silver_and_catalogue(spark, data_dir))
    )


def category_brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases, refunds, net revenue and distinct buyers per category and brand."""
    return cast_money_to_double(
        reports.summarize_brands(*_load_silver_and_catalogue(spark, data_dir))
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate monthly and overall distinct buyers per category from stored, mergeable sketches."""
    sketches = reports.buyer_sketches(*_load_silver_and_catalogue(spark, data_dir))
    return reports.estimate_distinct_buyers(
        Warehouse(spark, output_dir).replace("buyer_sketches", sketches)
    )


def _load_silver_and_catalogue(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    silver = clean_events(read_table(spark, data_dir, "raw_events"))
    return silver, read_table(spark, data_dir, "product_catalogue")

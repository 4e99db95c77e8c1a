"""Write the medallion layers. Each step is idempotent and safe to rerun after an interruption."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.operators.quality import require_min_rows
from tallyhouse.operators.reuse import run_concurrently
from tallyhouse.operators.top import SortOrder
from tallyhouse.plans.medallion import gold, layers
from tallyhouse.plans.medallion.layers import Stamp
from tallyhouse.sources.literals import create_small_df
from tallyhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

MIN_SILVER_ROWS = 5


def write_bronze(warehouse: Warehouse, raw_df: DataFrame, stamp: Stamp) -> DataFrame:
    """Append arrivals that have not been ingested yet and return the full bronze table."""
    incoming_df = stamp.on(raw_df, "ingested_at")
    if warehouse.exists("bronze"):
        existing_ids = warehouse.read("bronze", "arrival_id bigint")
        incoming_df = incoming_df.join(existing_ids, "arrival_id", "left_anti")
    return warehouse.append("bronze", incoming_df)


def write_quarantine(
    warehouse: Warehouse, bronze: DataFrame, stamp: Stamp
) -> DataFrame:
    """Write rejected rows with their rejection reason and the run timestamp."""
    return warehouse.replace(
        "quarantine", layers.select_rejected_rows(layers.validate_events(bronze), stamp)
    )


def write_silver(
    warehouse: Warehouse,
    bronze: DataFrame,
    stamp: Stamp,
    order: SortOrder = layers.ARRIVAL_ORDER,
    *,
    by_day: bool = False,
) -> DataFrame:
    """Write cleaned events with the run timestamp.

    ``by_day`` partitions the table by ``event_date`` to enable partition pruning. This adds a
    shuffle, in which Spark splits large partitions and coalesces small ones.
    """
    cleaned_df = stamp.on(layers.clean_events(bronze, order), "cleaned_at")
    if not by_day:
        return warehouse.replace("silver", cleaned_df)
    dated_df = cleaned_df.withColumn("event_date", F.col("event_ts").cast("date"))
    return warehouse.replace(
        "silver", dated_df.hint("rebalance", "event_date"), ["event_date"]
    )


def write_gold_users(warehouse: Warehouse, silver: DataFrame) -> DataFrame:
    """Write purchases, refunds and net spend per buyer."""
    return warehouse.replace("gold_user_summary", gold.buyers(gold.user_totals(silver)))


def write_gold_products(warehouse: Warehouse, silver: DataFrame) -> DataFrame:
    """Write revenue, order count and average price per product."""
    performance_df = gold.compute_product_performance(gold.product_totals(silver))
    return warehouse.replace("gold_product_performance", performance_df)


def refine_bronze_to_silver(
    warehouse: Warehouse,
    bronze: DataFrame,
    stamp: Stamp,
    *,
    order: SortOrder = layers.ARRIVAL_ORDER,
    min_rows: int = MIN_SILVER_ROWS,
    by_day: bool = False,
) -> tuple[DataFrame, dict[str, int]]:
    """Write quarantine and silver from bronze, reconcile row counts and enforce ``min_rows``.

    Returns silver and the row counts of bronze, quarantine, duplicates and silver.
    """
    quarantine, silver = run_concurrently(
        warehouse.spark,
        lambda: write_quarantine(warehouse, bronze, stamp),
        lambda: write_silver(warehouse, bronze, stamp, order, by_day=by_day),
    )
    bronze_count, quarantine_count, silver_count = run_concurrently(
        warehouse.spark, bronze.count, quarantine.count, silver.count
    )
    counts = {
        "bronze": bronze_count,
        "quarantine": quarantine_count,
        "duplicates": bronze_count - quarantine_count - silver_count,
        "silver": silver_count,
    }
    log.info("rows per layer: %s", counts)
    require_min_rows("silver", silver_count, min_rows)
    return silver, counts


def run_medallion(
    warehouse: Warehouse,
    raw_df: DataFrame,
    catalogue: DataFrame,
    stamp: Stamp,
    *,
    min_rows: int = MIN_SILVER_ROWS,
    by_day: bool = False,
) -> DataFrame:
    """Write all layers and return one row per layer with its row count and total amount."""
    bronze = write_bronze(warehouse, raw_df, stamp)
    silver, counts = refine_bronze_to_silver(
        warehouse, bronze, stamp, min_rows=min_rows, by_day=by_day
    )
    with_catalogue = gold.enriched(silver, catalogue)
    users, products, enriched = run_concurrently(
        warehouse.spark,
        lambda: write_gold_users(warehouse, silver),
        lambda: write_gold_products(warehouse, silver),
        lambda: warehouse.replace("enriched_events", with_catalogue),
    )
    count_only_rows = [
        (layer, counts[layer]) for layer in ("bronze", "quarantine", "duplicates")
    ]
    report = create_small_df(
        warehouse.spark, count_only_rows, "layer string, row_count bigint"
    )
    for layer, table, amount_column in (
        ("silver", silver, "amount"),
        ("gold_users", users, "net_spend"),
        ("gold_products", products, "total_revenue"),
        ("enriched", enriched, "amount"),
    ):
        layer_summary = table.agg(
            F.lit(layer).alias("layer"),
            F.count("*").alias("row_count"),
            F.sum(amount_column).cast(TOTAL_TYPE).alias("amount_total"),
        )
        report = report.unionByName(layer_summary, allowMissingColumns=True)
    return report

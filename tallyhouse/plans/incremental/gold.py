"""Load steps that update gold incrementally from the events each load inserts into silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL_TYPE, sum_where
from tallyhouse.plans.incremental.feed import month_from_load_name
from tallyhouse.plans.incremental.silver import insert_new_events, seen_events
from tallyhouse.plans.medallion.gold import product_totals
from tallyhouse.plans.medallion.layers import is_purchase, is_refund, select_valid_rows
from tallyhouse.session import parallelism
from tallyhouse.sources.literals import create_empty_df
from tallyhouse.storage.loads import Load, LoadStore, Table

# Includes refund-only users, since their first purchase may arrive in a later load.
USER_TOTALS = Table(
    "gold_users",
    f"user_id string, total_purchases {TOTAL_TYPE}, purchase_count bigint, total_refunds {TOTAL_TYPE}, "
    f"refund_count bigint, net_spend {TOTAL_TYPE}",
    keys=("user_id",),
    summed=(
        "total_purchases",
        "purchase_count",
        "total_refunds",
        "refund_count",
        "net_spend",
    ),
)
PRODUCT_TOTALS = Table(
    "gold_products",
    f"product string, total_revenue {TOTAL_TYPE}, order_count bigint, purchase_events bigint, "
    "last_load string",
    keys=("product",),
    summed=("total_revenue", "order_count", "purchase_events"),
)

_DAILY_METRICS = ("event_count", "total_purchases", "total_refunds")
_DAILY_SCHEMA = f"event_date date, event_count bigint, total_purchases {TOTAL_TYPE}, total_refunds {TOTAL_TYPE}"

# Increments per load and day. Days are restated from this small table to avoid rescanning silver.
DAILY_INCREMENTS = Table("day_additions", _DAILY_SCHEMA)
GOLD_DAILY = "gold_daily"
_GOLD_DAILY_SCHEMA = f"{_DAILY_SCHEMA}, last_load string, last_added bigint"


def upsert_products(load: Load, raw: DataFrame) -> None:
    """Add the load's new purchases to the stored product totals."""
    new_events = insert_new_events(
        load, select_valid_rows(raw), seen_events("event_type", "product", "amount")
    )
    increments = product_totals(new_events).withColumn(
        "last_load", month_from_load_name(load)
    )
    load.upsert(PRODUCT_TOTALS, increments, source=new_events)


def restate_days(load: Load, raw: DataFrame) -> None:
    """Overwrite only the date partitions for which the load has new purchases or refunds.

    Existing partitions are never read, so retrying an interrupted load is idempotent.
    """
    new_events = insert_new_events(
        load, select_valid_rows(raw), seen_events("event_type", "amount", "event_ts")
    )
    increments = load.append(DAILY_INCREMENTS, _aggregate_daily_totals(new_events))
    # There are few rows, but each writes a partition directory, so spread them across tasks.
    restated = (
        increments.withColumn("last_added", F.col("event_count"))
        .unionByName(load.store.read(DAILY_INCREMENTS), allowMissingColumns=True)
        .repartition(parallelism(raw.sparkSession), "event_date")
        .groupBy("event_date")
        .agg(*(F.sum(name).alias(name) for name in (*_DAILY_METRICS, "last_added")))
        .filter(F.col("last_added") > 0)
        .withColumn("last_load", F.lit(load.name))
    )
    load.store.warehouse.replace_partitions(GOLD_DAILY, restated, "event_date")


def daily_gold(store: LoadStore) -> DataFrame:
    """Return the daily totals, marked ``new``, ``restated`` or ``untouched`` by the last load."""
    last_load = store.marks.get("last_name")
    if store.warehouse.exists(GOLD_DAILY):
        daily_totals = store.warehouse.read(GOLD_DAILY, _GOLD_DAILY_SCHEMA)
    else:
        daily_totals = create_empty_df(store.spark, _GOLD_DAILY_SCHEMA)
    added_count = F.when(
        F.col("last_load") == last_load, F.col("last_added")
    ).otherwise(0)
    status = (
        F.when(added_count == 0, "untouched")
        .when(added_count == F.col("event_count"), "new")
        .otherwise("restated")
    )
    return daily_totals.select(
        "event_date",
        *_DAILY_METRICS,
        added_count.alias("added_events"),
        status.alias("day_status"),
    )


def _aggregate_daily_totals(silver: DataFrame) -> DataFrame:
    return (
        silver.filter(is_purchase() | is_refund())
        .groupBy(F.col("event_ts").cast("date").alias("event_date"))
        .agg(
            F.count("*").alias("event_count"),
            sum_where(is_purchase(), "amount").alias("total_purchases"),
            sum_where(is_refund(), "amount").alias("total_refunds"),
        )
    )

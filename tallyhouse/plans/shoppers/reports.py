"""Per-user reports built from silver events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import safe_divide
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.top import top_k, top_per_group
from tallyhouse.operators.windows import Lag, RunningSum, with_window_measures
from tallyhouse.plans.medallion.gold import buyers, user_totals
from tallyhouse.plans.medallion.layers import is_purchase, is_refund
from tallyhouse.storage.warehouse import materialize


def get_top_spenders(silver_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` buyers by net spend, breaking ties by ascending user ID."""
    spend_df = buyers(_aggregate_known_user_totals(silver_df)).select(
        "user_id", "net_spend"
    )
    return top_k(spend_df, [F.desc("net_spend"), "user_id"], k)


def find_over_refunded_users(silver_df: DataFrame) -> DataFrame:
    """Return users whose refunds exceed their purchases, including users with no purchases."""
    over_refunded_df = _aggregate_known_user_totals(silver_df).filter(
        F.col("net_spend") < 0
    )
    refund_only = (F.col("total_purchases") == 0).alias("refund_only")
    return over_refunded_df.select(
        "user_id", "total_purchases", "total_refunds", "net_spend", refund_only
    )


def enrich_with_user_totals(silver_df: DataFrame) -> DataFrame:
    """Add the user's net spend and purchase total to events, and each purchase's share of it."""
    events_df = materialize(
        silver_df.select("arrival_id", "event_id", "user_id", "event_type", "amount")
    )
    user_totals_df = buyers(_aggregate_known_user_totals(events_df)).select(
        "user_id",
        F.col("total_purchases").alias("user_purchases"),
        F.col("net_spend").alias("user_net_spend"),
    )
    joined_df = salted_join(
        events_df.drop("event_id"), user_totals_df, ["user_id"], "left"
    )
    purchase_share = F.when(is_purchase(), safe_divide("amount", "user_purchases"))
    return joined_df.withColumn("purchase_share", purchase_share)


def compute_running_balances(silver_df: DataFrame) -> DataFrame:
    """Compute each user's running net spend and seconds since their previous purchase or refund."""
    signed_amount = F.when(is_purchase(), F.col("amount")).when(
        is_refund(), -F.col("amount")
    )
    transactions_df = silver_df.select(
        "arrival_id", "user_id", "event_ts", signed_amount.alias("net_effect")
    )
    balances_df = with_window_measures(
        transactions_df.dropna(subset=["user_id", "net_effect"]),
        ["user_id"],
        ["event_ts", "arrival_id"],
        {"running_net": RunningSum("net_effect"), "previous_ts": Lag("event_ts")},
    )
    elapsed_seconds = (F.col("event_ts") - F.col("previous_ts")).cast("bigint")
    return balances_df.withColumn("seconds_since_previous", elapsed_seconds).drop(
        "previous_ts"
    )


def recent_products(silver_df: DataFrame, k: int) -> DataFrame:
    """Return each user's ``k`` most recently purchased products. Array size is bounded by ``k``."""
    user_products_df = materialize(
        silver_df.filter(is_purchase())
        .dropna(subset=["user_id", "product"])
        .groupBy("user_id", "product")
        .agg(F.count("*").alias("events"), F.max("event_ts").alias("latest"))
    )
    counts_df = user_products_df.groupBy("user_id").agg(
        F.sum("events").alias("purchase_events"), F.count("*").alias("product_count")
    )
    latest_df = top_per_group(
        user_products_df, ["user_id"], [F.desc("latest"), "product"], k
    )
    sorted_products = F.sort_array(F.collect_list(F.struct("place", "product")))
    product_lists_df = latest_df.groupBy("user_id").agg(
        sorted_products["product"].alias("recent_products")
    )
    return counts_df.join(product_lists_df, "user_id")


def _aggregate_known_user_totals(silver_df: DataFrame) -> DataFrame:
    return user_totals(silver_df.filter(F.col("user_id").isNotNull()))

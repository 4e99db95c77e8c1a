"""Build point-in-time features and return labels from silver events, avoiding data leakage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import DAY, epoch_seconds
from tallyhouse.operators.joins import lookup_join, salted_join
from tallyhouse.operators.windows import RunningSum, with_window_measures
from tallyhouse.plans.medallion.layers import is_purchase, is_refund
from tallyhouse.storage.warehouse import materialize


def label_purchases(
    silver: DataFrame, catalogue: DataFrame, return_days: int
) -> DataFrame:
    """Return each purchase by a known user with their prior refund count and a return label.

    A purchase counts as returned if the user had the same product refunded at most ``return_days``
    later. To avoid a range join, events are bucketed into periods of that length, so each purchase
    is compared only with the last refund in its own period and the first refund in the next.
    """
    if return_days < 1:
        raise ValueError(f"return_days must be at least 1, not {return_days}")
    window_secs = return_days * DAY
    event_secs = epoch_seconds(F.col("event_ts"))
    txns = materialize(
        silver.filter(F.col("user_id").isNotNull() & (is_purchase() | is_refund()))
        .withColumn("refund", is_refund().cast("int"))
        .select("arrival_id", "user_id", "product", "amount", "event_ts", "refund")
    ).withColumn("period", F.floor(event_secs / window_secs))
    # Purchases sort first on timestamp ties, so only strictly earlier refunds are counted.
    measures = {"prior_returns": RunningSum("refund")}
    history = with_window_measures(
        txns, ["user_id"], ["event_ts", "refund"], measures, stored=True
    )
    purchases = salted_join(
        history.filter(F.col("refund") == 0),
        _aggregate_nearby_refunds(txns.filter(F.col("refund") == 1)),
        ["user_id", "product", "period"],
        "left",
        source=txns,
    )
    returned = (F.col("last_in_period") >= event_secs) | (
        F.col("first_in_next") <= event_secs + window_secs
    )
    labelled = purchases.withColumn(
        "returned", F.when(returned, 1).otherwise(0).cast("bigint")
    )
    enriched = lookup_join(
        labelled, catalogue.select("product", "category"), ["product"], "left"
    )
    return enriched.withColumnRenamed("amount", "order_amount").select(
        "arrival_id",
        "user_id",
        "event_ts",
        "category",
        "order_amount",
        "prior_returns",
        "returned",
    )


def _aggregate_nearby_refunds(refunds: DataFrame) -> DataFrame:
    periods_ahead = F.col("periods_ahead")
    refund_secs = epoch_seconds(F.col("event_ts"))
    return (
        refunds.withColumn("periods_ahead", F.explode(F.lit([0, 1])))
        .groupBy(
            "user_id", "product", (F.col("period") - periods_ahead).alias("period")
        )
        .agg(
            F.max(F.when(periods_ahead == 0, refund_secs)).alias("last_in_period"),
            F.min(F.when(periods_ahead == 1, refund_secs)).alias("first_in_next"),
        )
    )

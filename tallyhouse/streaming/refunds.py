"""Match each refund to its original purchase, regardless of arrival order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.money import AMOUNT
from tallyhouse.operators.windows import RunningMax, with_window_measures
from tallyhouse.plans.medallion.layers import is_purchase, is_refund
from tallyhouse.storage.loads import Load, Table
from tallyhouse.storage.warehouse import materialize
from tallyhouse.streaming.layers import start_on_new_events
from tallyhouse.streaming.runtime import StreamConfig

_JOIN_KEYS = ("user_id", "product")
_EVENT_SCHEMA = f"arrival_id bigint, user_id string, product string, event_ts timestamp_ntz, amount {AMOUNT}"

PURCHASES = Table("purchases", _EVENT_SCHEMA, found_by=_JOIN_KEYS, large=True)
REFUNDS = Table(
    "refunds",
    f"{_EVENT_SCHEMA}, purchase_arrival_id bigint, purchase_amount {AMOUNT}, "
    "seconds_since_purchase bigint",
    keys=(*_JOIN_KEYS, "arrival_id"),
    found_by=_JOIN_KEYS,
    large=True,
)


def start_refund_matching(setup: StreamConfig, return_days: int = 30) -> StreamingQuery:
    """Left as-of join refunds to purchases on user and product, looking back ``return_days``."""
    columns = [*PURCHASES.columns.names, "event_type"]
    return start_on_new_events(
        setup, REFUNDS.name, columns, partial(_match_refunds, return_days)
    )


def _match_refunds(return_days: int, load: Load, events: DataFrame) -> None:
    """Match new refunds, and rematch stored refunds that a new purchase could affect."""
    store = load.store
    return_period = F.make_dt_interval(F.lit(return_days))
    event_ts = F.col("event_ts")
    new_purchases_df = load.append(
        PURCHASES, events.filter(is_purchase()).dropna(subset=_JOIN_KEYS)
    )
    is_affected = event_ts.between(F.col("earliest"), F.col("latest") + return_period)
    affected_refunds_df = store.read(
        REFUNDS, _compute_time_ranges(new_purchases_df), is_affected
    ).withColumn("is_new", F.lit(False))
    new_refunds_df = PURCHASES.conform(events.filter(is_refund())).withColumn(
        "is_new", F.lit(True)
    )
    refunds_df = materialize(
        affected_refunds_df.dropna(subset=_JOIN_KEYS).unionByName(new_refunds_df, True)
    )

    is_eligible = event_ts.between(F.col("earliest") - return_period, F.col("latest"))
    purchases_df = load.outcome(
        PURCHASES, _compute_time_ranges(refunds_df), is_eligible
    )
    candidates_df = purchases_df.select(
        "*", F.struct("event_ts", "arrival_id", "amount").alias("offer")
    )
    # Purchases have a null ``is_new``, so they sort before refunds with the same timestamp.
    timeline_df = refunds_df.unionByName(candidates_df, allowMissingColumns=True)
    asof_df = with_window_measures(
        timeline_df, _JOIN_KEYS, ["event_ts", "is_new"], {"last": RunningMax("offer")}
    )
    matched_purchase = F.when(
        event_ts - F.col("last.event_ts") <= return_period, F.col("last")
    )
    match_changed = ~F.col("purchase_arrival_id").eqNullSafe(
        matched_purchase["arrival_id"]
    )
    updates_df = asof_df.filter(
        F.col("offer").isNull() & (F.col("is_new") | match_changed)
    )
    purchase_cols = {
        "purchase_arrival_id": matched_purchase["arrival_id"],
        "purchase_amount": matched_purchase["amount"],
        "seconds_since_purchase": (event_ts - matched_purchase["event_ts"]).cast(
            "bigint"
        ),
    }
    load.upsert(REFUNDS, updates_df.withColumns(purchase_cols))


def _compute_time_ranges(events: DataFrame) -> DataFrame:
    time_bounds = F.min("event_ts").alias("earliest"), F.max("event_ts").alias("latest")
    return events.groupBy(*_JOIN_KEYS).agg(*time_bounds)

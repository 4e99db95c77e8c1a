"""Sessionization of user events by inactivity gap.

A late event can extend a session or merge two, so no session is ever final. This rules out Spark's
session windows, which need a watermark to emit output. Instead, each batch is merged with the
stored sessions of its users.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.money import TOTAL_TYPE, sum_where
from tallyhouse.functions.times import MINUTE, floor_time
from tallyhouse.plans.medallion.layers import is_purchase
from tallyhouse.storage.loads import Load, LoadStore, Table
from tallyhouse.streaming.layers import start_on_new_events
from tallyhouse.streaming.runtime import StreamConfig

STORE = "visits"

# A session merged into an earlier one is overwritten with a tombstone (an event count of 0).
SESSIONS = Table(
    "sessions",
    "user_id string, session_start timestamp_ntz, last_event_ts timestamp_ntz, "
    f"event_count bigint, purchase_amount {TOTAL_TYPE}",
    keys=("user_id", "session_start"),
    found_by=("user_id",),
    large=True,
)


def start_sessions(
    setup: StreamConfig, gap_seconds: int = 10 * MINUTE
) -> StreamingQuery:
    """Maintain sessions for non-null user IDs. Inactivity beyond ``gap_seconds`` ends a session."""
    columns = ["user_id", "event_type", "amount", "event_ts"]
    return start_on_new_events(
        setup, STORE, columns, partial(add_events, gap_seconds=gap_seconds)
    )


def read_sessions(store: LoadStore) -> DataFrame:
    """Return all sessions, including open ones, as of the last committed batch."""
    return _filter_nonempty_sessions(store.read(SESSIONS))


def add_events(load: Load, events: DataFrame, gap_seconds: int) -> None:
    """Upsert the sessions that new events create, extend or merge."""
    # A session's end never decreases across versions, so filtering on it can't return a stale one.
    users_df = events.groupBy("user_id").agg(F.min("event_ts").alias("earliest"))
    session_expiry = F.col("last_event_ts") + F.make_dt_interval(
        secs=F.lit(gap_seconds)
    )
    existing_df = _filter_nonempty_sessions(
        load.store.read(SESSIONS, users_df, session_expiry >= F.col("earliest"))
    )
    partial_sessions_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
        _pre_aggregate_events(events, gap_seconds).withColumn("is_new", F.lit(True))
    )
    load.upsert(SESSIONS, _compute_session_changes(partial_sessions_df, gap_seconds))


def _filter_nonempty_sessions(sessions_df: DataFrame) -> DataFrame:
    return sessions_df.filter(F.col("event_count") > 0)


def _pre_aggregate_events(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate each user's events into gap-sized time buckets, which never span two sessions.

    This bounds the rows per user by the time range, so even the most active user fits in one task.
    """
    return (
        events.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", floor_time(F.col("event_ts"), gap_seconds).alias("period"))
        .agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("last_event_ts"),
            F.count("*").alias("event_count"),
            sum_where(is_purchase(), "amount").alias("purchase_amount"),
        )
        .drop("period")
    )


def _compute_session_changes(
    partial_sessions_df: DataFrame, gap_seconds: int
) -> DataFrame:
    original_start = F.col("session_start")
    merged_start = F.col("joint_start")
    user_window = Window.partitionBy("user_id").orderBy(original_start, "is_new")
    prev_end = F.max("last_event_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = original_start <= prev_end + F.make_dt_interval(
        secs=F.lit(gap_seconds)
    )
    boundaries_df = partial_sessions_df.withColumn(
        "opens_at", F.when(is_within_gap, None).otherwise(original_start)
    )
    sessionized_df = boundaries_df.withColumn(
        "joint_start", F.max("opens_at").over(user_window)
    )
    # Each partial session contributes to its merged session. A stored session whose start has
    # changed also emits a tombstone for its old key.
    is_superseded = ~F.col("is_new") & (original_start != merged_start)
    target_starts = F.when(
        is_superseded, F.array(merged_start, original_start)
    ).otherwise(F.array(merged_start))
    is_merged_row = F.col("row_start") == merged_start
    return (
        sessionized_df.withColumn("row_start", F.explode(target_starts))
        .groupBy("user_id", "row_start")
        .agg(
            F.max("last_event_ts").alias("last_event_ts"),
            sum_where(is_merged_row, "event_count").alias("event_count"),
            sum_where(is_merged_row, "purchase_amount").alias("purchase_amount"),
            F.bool_or(F.col("is_new") | is_superseded).alias("changed"),
        )
        .filter("changed")
        .withColumnRenamed("row_start", "session_start")
    )

"""Entry points that replay a stored table through a streaming job and return its output.

The stream is restarted after every delivery. To stream from a live directory instead, pass a
:class:`tallyhouse.streaming.runtime.StreamConfig` to the job's ``start_*`` function.
"""

import logging
import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import DAY, HOUR, MINUTE
from tallyhouse.operators.columns import cast_money_to_double
from tallyhouse.plans.incremental.bronze import arrival_counts
from tallyhouse.plans.incremental.silver import (
    EVENT_COLUMNS,
    QUARANTINE,
    get_arrival_range,
)
from tallyhouse.plans.returns.flow import Settings, train_and_publish
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming import lateness, layers, refunds, scoring, sessions, totals
from tallyhouse.streaming.replay import (
    StreamJob,
    by_arrival_month,
    by_arrival_period,
    by_round_robin,
    replay,
)
from tallyhouse.streaming.runtime import StreamConfig

log = logging.getLogger(__name__)


def stream_medallion_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream events through all medallion layers, maintaining gold users across restarts."""
    setup = _replay_events(
        Warehouse(spark, output_dir), "layers", data_dir, layers.start_medallion
    )
    return cast_money_to_double(layers.gold_users(setup))


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest event files as they land and append them to bronze exactly once."""
    raw_df = read_table(spark, data_dir, "raw_events")
    setup = replay(
        Warehouse(spark, output_dir),
        "bronze",
        raw_df,
        by_round_robin(),
        layers.start_bronze,
    )
    return setup.appended(layers.BRONZE)


def stream_quarantine_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route streaming events to the accepted or quarantine table, and count both by day."""
    warehouse = Warehouse(spark, output_dir)
    setup = _replay_events(warehouse, "split", data_dir, layers.start_quarantine_split)
    store = setup.store(layers.SPLIT_STORE)
    arrival_cols = [
        F.col("arrived_at").cast("date").alias("arrival_date"),
        "arrival_id",
    ]
    accepted_df = store.read(layers.ACCEPTED).select(
        *arrival_cols, F.lit("accepted").alias("outcome")
    )
    rejected_df = store.read(QUARANTINE).select(
        *arrival_cols, F.col("rejection_reason").alias("outcome")
    )
    return (
        accepted_df.unionByName(rejected_df)
        .groupBy("arrival_date", "outcome")
        .agg(*arrival_counts())
    )


def stream_silver_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    memory_days: int | None = None,
) -> DataFrame:
    """Deduplicate valid streaming events. By default, state is retained for the whole replay."""
    raw_df = read_table(spark, data_dir, "raw_events")
    warehouse = Warehouse(spark, output_dir)
    arrival_range = get_arrival_range(raw_df)
    if memory_days is None:
        memory_days = math.ceil(len(arrival_range) / DAY)
    setup = replay(
        warehouse,
        "silver",
        raw_df,
        by_arrival_period(arrival_range),
        layers.start_silver,
        memory_days,
    )
    return cast_money_to_double(setup.current(layers.SILVER).select(*EVENT_COLUMNS))


def stream_late_accounting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    allowance_seconds: int = HOUR,
) -> DataFrame:
    """Replay monthly batches, route late events to a separate table and reconcile row counts."""
    raw_df = read_table(spark, data_dir, "raw_events")
    job = partial(lateness.start_late_routing, allowance_seconds=allowance_seconds)
    setup = replay(
        Warehouse(spark, output_dir), "lateness", raw_df, by_arrival_month(), job
    )
    return lateness.reconcile_batches(setup)


def stream_daily_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain streaming daily totals per event type, counting late events on their event date."""
    warehouse = Warehouse(spark, output_dir)
    setup = _replay_events(warehouse, "days", data_dir, totals.start_daily_totals)
    return cast_money_to_double(setup.current(totals.DAILY_TOTALS))


def stream_sliding_category_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain revenue per category over 24-hour sliding windows starting at midnight and noon."""
    catalogue_df = read_table(spark, data_dir, "product_catalogue")
    job = partial(totals.start_category_windows, catalogue=catalogue_df)
    setup = _replay_events(Warehouse(spark, output_dir), "windows", data_dir, job)
    return cast_money_to_double(setup.current(totals.CATEGORY_WINDOWS))


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    gap_seconds: int = 10 * MINUTE,
) -> DataFrame:
    """Sessionize streaming events by user. Late events may extend or merge sessions."""
    job = partial(sessions.start_sessions, gap_seconds=gap_seconds)
    setup = _replay_events(Warehouse(spark, output_dir), "sessions", data_dir, job)
    return cast_money_to_double(sessions.read_sessions(setup.store(sessions.STORE)))


def stream_server_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor error counts and error response times per server and hour on a stream of logs."""
    logs_df = read_table(spark, data_dir, "server_logs")
    warehouse = Warehouse(spark, output_dir)
    setup = replay(
        warehouse, "errors", logs_df, by_round_robin(), totals.start_hourly_errors
    )
    hourly_df = setup.current(totals.HOURLY_ERRORS)
    has_timestamp = F.col("hour_start").isNotNull()
    if (
        invalid_ts_count := hourly_df.filter(~has_timestamp)
        .agg(F.sum("error_count"))
        .first()[0]
    ):
        log.warning("%d error lines have no readable time", invalid_ts_count)
    return hourly_df.filter(has_timestamp)


def stream_refund_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    return_days: int = 30,
) -> DataFrame:
    """Match each streaming refund to its original purchase, even if the purchase arrives later."""
    job = partial(refunds.start_refund_matching, return_days=return_days)
    setup = _replay_events(Warehouse(spark, output_dir), "refunds", data_dir, job)
    return cast_money_to_double(setup.current(refunds.REFUNDS))


def stream_order_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    memory_days: int = 30,
) -> DataFrame:
    """Train and publish the return model, then use it to score each new streaming order once."""
    warehouse = Warehouse(spark, output_dir)
    training_config = Settings(test_share=0)
    training_data = training_config.split(read_table(spark, data_dir, "return_orders"))
    train_and_publish(warehouse, training_data, training_config.classifier())
    job = partial(scoring.start_scoring, model_dir=warehouse.root)
    new_orders_df = read_table(spark, data_dir, "new_orders")
    return replay(
        warehouse, "scores", new_orders_df, by_round_robin(), job, memory_days
    ).current(scoring.SCORES)


def _replay_events(
    warehouse: Warehouse, name: str, data_dir: str, job: StreamJob
) -> StreamConfig:
    raw_df = read_table(warehouse.spark, data_dir, "raw_events")
    return replay(
        warehouse, name, raw_df, by_arrival_period(get_arrival_range(raw_df)), job
    )

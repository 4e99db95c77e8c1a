"""Event-time aggregations. No watermark is used, so late events are always counted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.operators.joins import fits_broadcast, lookup_join
from tallyhouse.plans.medallion.layers import is_purchase
from tallyhouse.plans.server_logs.reports import hourly_errors, is_error
from tallyhouse.storage.loads import Load, Table
from tallyhouse.streaming.layers import start_on_new_events
from tallyhouse.streaming.runtime import StreamConfig

DAILY_TOTALS = Table(
    "daily_totals",
    f"event_date date, event_type string, event_count bigint, total_amount {TOTAL_TYPE}",
    keys=("event_date", "event_type"),
    summed=("event_count", "total_amount"),
)
CATEGORY_WINDOWS = Table(
    "category_windows",
    "window_start timestamp_ntz, window_end timestamp_ntz, category string, "
    f"purchase_count bigint, revenue {TOTAL_TYPE}",
    keys=("window_start", "category"),
    summed=("purchase_count", "revenue"),
)
# Errors with an unparseable timestamp are counted per server under a null ``hour_start``.
HOURLY_ERRORS = Table(
    "hourly_errors",
    "server string, hour_start timestamp_ntz, error_count bigint, total_response_time_ms bigint, "
    "max_response_time_ms bigint",
    keys=("server", "hour_start"),
    summed=("error_count", "total_response_time_ms"),
    largest=("max_response_time_ms",),
)


def start_daily_totals(setup: StreamConfig) -> StreamingQuery:
    """Maintain the count and total amount of valid, deduplicated events per day and type."""

    def upsert_daily_totals(load: Load, events_df: DataFrame) -> None:
        dated_df = events_df.withColumn("event_date", F.col("event_ts").cast("date"))
        batch_totals_df = dated_df.groupBy(*DAILY_TOTALS.keys).agg(
            F.count("*").alias("event_count"), F.sum("amount").alias("total_amount")
        )
        load.upsert(DAILY_TOTALS, batch_totals_df, source=dated_df)

    columns = ["event_type", "amount", "event_ts"]
    return start_on_new_events(setup, DAILY_TOTALS.name, columns, upsert_daily_totals)


def start_category_windows(
    setup: StreamConfig,
    catalogue: DataFrame,
    length: str = "24 hours",
    slide: str = "12 hours",
) -> StreamingQuery:
    """Maintain purchase count and revenue of catalogue products per category and sliding window."""
    categories_df = catalogue.select("product", "category")
    can_broadcast = fits_broadcast(categories_df)

    def upsert_window_totals(load: Load, events_df: DataFrame) -> None:
        batch_totals_df = (
            lookup_join(
                events_df.filter(is_purchase()),
                categories_df,
                ["product"],
                is_small=can_broadcast,
            )
            .groupBy(F.window("event_ts", length, slide), "category")
            .agg(F.count("*").alias("purchase_count"), F.sum("amount").alias("revenue"))
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
        )
        load.upsert(CATEGORY_WINDOWS, batch_totals_df)

    columns = ["event_type", "product", "amount", "event_ts"]
    return start_on_new_events(
        setup, CATEGORY_WINDOWS.name, columns, upsert_window_totals
    )


def start_hourly_errors(setup: StreamConfig) -> StreamingQuery:
    """Maintain hourly error counts and response times per server, writing only changed hours."""

    def upsert_hourly_errors(load: Load, batch_df: DataFrame) -> None:
        load.upsert(HOURLY_ERRORS, hourly_errors(batch_df))

    errors_df = setup.read("server_logs").filter(is_error())
    return setup.start_loading(HOURLY_ERRORS.name, errors_df, upsert_hourly_errors)

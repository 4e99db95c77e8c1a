"""Per-server reports built from log records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import sum_where
from tallyhouse.functions.times import HOUR, floor_time, parse_timestamp
from tallyhouse.operators.aggregates import sum_by_group
from tallyhouse.operators.columns import with_columns_evaluated_once
from tallyhouse.operators.windows import with_rank

# The rank error of an approximate quantile is at most 1 / accuracy of the group's row count.
PERCENTILE_ACCURACY = 10_000
LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def is_error() -> Column:
    """Check whether the log level is exactly ``ERROR``. A null level evaluates to false."""
    return F.col("log_level").eqNullSafe("ERROR")


def sum_error_response_time(logs_df: DataFrame) -> DataFrame:
    """Sum the response time of error records per server, highest total first."""
    errors_df = logs_df.filter(is_error())
    return sum_by_group(
        errors_df, ["server"], "response_time_ms", "total_response_time_ms"
    )


def compute_daily_error_trend(logs_df: DataFrame) -> DataFrame:
    """Compute each server's daily error rate and error time, with the latter's change and rank."""
    daily_df = (
        with_columns_evaluated_once(
            logs_df, log_date=parse_timestamp(F.col("log_ts")).cast("date")
        )
        .filter(F.col("log_date").isNotNull())
        .groupBy("server", "log_date")
        .agg(
            F.count("*").alias("log_count"),
            F.count_if(is_error()).alias("error_count"),
            (F.count_if(is_error()) / F.count("*")).alias("error_rate"),
            sum_where(is_error(), "response_time_ms").alias("error_time_ms"),
        )
    )
    previous_error_time = F.lag("error_time_ms").over(
        Window.partitionBy("server").orderBy("log_date")
    )
    trend_df = daily_df.withColumn(
        "change_ms", F.col("error_time_ms") - previous_error_time
    )
    return with_rank(trend_df, ["log_date"], "error_time_ms", "day_rank")


def hourly_errors(logs_df: DataFrame) -> DataFrame:
    """Aggregate errors per server and hour, for batch or streaming input.

    Records with unparseable timestamps are grouped under a null hour.
    """
    errors_df = with_columns_evaluated_once(
        logs_df.filter(is_error()), logged_at=parse_timestamp(F.col("log_ts"))
    )
    return errors_df.groupBy(
        "server", floor_time(F.col("logged_at"), HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("error_count"),
        F.sum("response_time_ms").alias("total_response_time_ms"),
        F.max("response_time_ms").alias("max_response_time_ms"),
    )


def estimate_latency_percentiles(logs_df: DataFrame) -> DataFrame:
    """Estimate median and tail latency per server, separately for error and non-error records."""
    percentiles = F.percentile_approx(
        "response_time_ms", list(LATENCY_QUANTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        logs_df.filter(F.col("response_time_ms").isNotNull())
        .groupBy("server", is_error().alias("is_error"))
        .agg(
            F.count("*").alias("value_count"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(LATENCY_QUANTILES)
            ),
        )
    )

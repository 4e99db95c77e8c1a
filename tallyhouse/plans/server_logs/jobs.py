"""Entry points that report on ``server_logs``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.server_logs import reports
from tallyhouse.sources.tables import read_table


def error_time_by_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the response time of failed requests per server, highest total first."""
    return reports.sum_error_response_time(read_table(spark, data_dir, "server_logs"))


def server_daily_error_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily errors per server, with the change in error time and its rank across servers."""
    return reports.compute_daily_error_trend(read_table(spark, data_dir, "server_logs"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per server using bounded-size quantile sketches."""
    return reports.estimate_latency_percentiles(
        read_table(spark, data_dir, "server_logs")
    )

"""Entry points that report on the users in ``raw_events``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.columns import cast_money_to_double
from tallyhouse.plans.medallion.layers import clean_events
from tallyhouse.plans.shoppers import reports
from tallyhouse.sources.tables import read_table


def top_users_by_net_spend(
    spark: SparkSession, data_dir: str, *, k: int = 20
) -> DataFrame:
    """Return the top ``k`` buyers by spend net of refunds."""
    silver_df = clean_events(read_table(spark, data_dir, "raw_events"))
    return cast_money_to_double(reports.get_top_spenders(silver_df, k))


def over_refunded_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose refunds exceed their purchases, including those not in the gold table."""
    silver_df = clean_events(read_table(spark, data_dir, "raw_events"))
    return cast_money_to_double(reports.find_over_refunded_users(silver_df))


def skewed_user_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich events with user totals, joining two large tables on a key skewed by one user."""
    silver_df = clean_events(read_table(spark, data_dir, "raw_events"))
    return cast_money_to_double(reports.enrich_with_user_totals(silver_df))


def user_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's running net spend in event-time order, including late-arriving events."""
    silver_df = clean_events(read_table(spark, data_dir, "raw_events"))
    return cast_money_to_double(reports.compute_running_balances(silver_df))


def user_recent_products(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """List each user's ``k`` most recently purchased products, newest first."""
    return reports.recent_products(
        clean_events(read_table(spark, data_dir, "raw_events")), k
    )

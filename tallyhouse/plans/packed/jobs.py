"""Entry points that parse the descriptions in ``packed_txns``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.columns import cast_money_to_double
from tallyhouse.operators.external import TextParser, TextRoutine
from tallyhouse.plans.packed import codes, descriptions, free_text, routines
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.warehouse import Warehouse


def parse_packed_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``TYPE-CATEGORY-AMOUNT`` into typed columns and a signed net effect."""
    return descriptions.parse_transactions(read_table(spark, data_dir, "packed_txns"))


def parse_variable_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse variable-length descriptions, preserving every field."""
    return descriptions.split_variable_fields(
        read_table(spark, data_dir, "packed_txns")
    )


def parse_pattern_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract voucher mentions, which have a fixed pattern but no fixed position."""
    return descriptions.extract_vouchers(read_table(spark, data_dir, "packed_txns"))


def parse_dependent_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fields whose meaning depends on the preceding tag."""
    return codes.extract_tagged_values(read_table(spark, data_dir, "packed_txns"))


def parse_with_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse surcharges and discounts, interpreting values via the ``txn_codes`` lookup table."""
    txns = read_table(spark, data_dir, "packed_txns")
    return codes.parse_adjustments(txns, read_table(spark, data_dir, "txn_codes"))


def parse_notes_external(
    spark: SparkSession,
    data_dir: str,
    *,
    routine: TextRoutine = routines.normalise_text
) -> DataFrame:
    """Apply a text routine to every note; the default is Unicode normalisation."""
    return free_text.clean_notes(read_table(spark, data_dir, "packed_txns"), routine)


def parse_addresses_external(
    spark: SparkSession, data_dir: str, *, parser: TextParser | None = None
) -> DataFrame:
    """Split delivery addresses into house, street, town and zone by regex or a custom parser."""
    return free_text.parse_addresses(read_table(spark, data_dir, "packed_txns"), parser)


def packed_reject_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rejected transactions (null net effect) and count all transactions by status."""
    txns = read_table(spark, data_dir, "packed_txns")
    rejects = descriptions.with_status(txns).filter(F.col("status") != "ok")
    Warehouse(spark, output_dir).replace("rejected_txns", rejects)
    return descriptions.count_by_status(txns)


def customer_net_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each customer's purchases, refunds and net effect per category."""
    txns = read_table(spark, data_dir, "packed_txns")
    return cast_money_to_double(descriptions.compute_net_effect_by_customer(txns))

"""Parse a description's fixed fields, ``TYPE-CATEGORY-AMOUNT``, and patterns at any position.

Malformed descriptions never fail a job: missing or unparseable values become null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fields import get_field, fields_after, split_fields
from tallyhouse.functions.money import parse_number
from tallyhouse.functions.wide_money import (
    parse_wide,
    to_wide,
    wide_difference,
    wide_sum,
)
from tallyhouse.operators.aggregates import overall
from tallyhouse.operators.columns import with_columns_evaluated_once
from tallyhouse.operators.quality import first_failed_rule

DELIMITER = "-"
FIXED_FIELDS = ("transaction_type", "category", "amount_text")

# Sign of the amount for each transaction type that has a net effect.
SIGNS = {"PURCHASE": 1, "REFUND": -1}

_VOUCHER_PATTERN = "#([A-Z]{2,4})/([0-9]+)"


def with_fields(txns: DataFrame) -> DataFrame:
    """Add the ``fields`` array (empty for a null description) and a column per fixed field."""
    fields = F.coalesce(split_fields(F.col("raw_description"), DELIMITER), F.array())
    return with_columns_evaluated_once(txns, fields=fields).withColumns(
        {
            name: get_field(F.col("fields"), pos)
            for pos, name in enumerate(FIXED_FIELDS, start=1)
        }
    )


def parse_transactions(txns: DataFrame) -> DataFrame:
    """Add the type, category, amount and signed net effect (null for types not in ``SIGNS``)."""
    return (
        with_fields(txns)
        .withColumn("amount", parse_number(F.col("amount_text")))
        .withColumn("net_effect", _get_transaction_sign() * F.col("amount"))
        .drop("fields", "amount_text")
    )


def split_variable_fields(txns: DataFrame) -> DataFrame:
    """Split variable-length descriptions into fixed string columns and an array of extra fields."""
    field_count = F.size("fields")
    fixed_count = len(FIXED_FIELDS)
    shape = (
        F.when(field_count == 0, "missing")
        .when(field_count < fixed_count, "short")
        .when(field_count == fixed_count, "plain")
        .otherwise("extended")
    )
    return with_fields(txns).select(
        "txn_id",
        field_count.alias("field_count"),
        shape.alias("shape"),
        *FIXED_FIELDS,
        fields_after(F.col("fields"), fixed_count).alias("extra_fields"),
    )


def extract_vouchers(txns: DataFrame) -> DataFrame:
    """Extract each description's first voucher (e.g. ``#VX/00417``) and count all mentions."""
    description = F.coalesce("raw_description", F.lit(""))
    return txns.select(
        "txn_id",
        F.nullif(F.regexp_extract(description, _VOUCHER_PATTERN, 1), F.lit("")).alias(
            "voucher_series"
        ),
        F.nullif(F.regexp_extract(description, _VOUCHER_PATTERN, 2), F.lit("")).alias(
            "voucher_number"
        ),
        F.regexp_count(description, F.lit(_VOUCHER_PATTERN)).alias("mention_count"),
    )


def with_status(txns: DataFrame) -> DataFrame:
    """Add ``status``: ``ok`` if the transaction has a net effect, else the first failed rule."""
    rules = {
        "no_description": F.coalesce("raw_description", F.lit("")) == "",
        "too_few_fields": F.size("fields") < len(FIXED_FIELDS),
        "bad_amount": parse_number(F.col("amount_text")).isNull(),
        "unknown_type": _get_transaction_sign().isNull(),
    }
    status = F.coalesce(first_failed_rule(rules), F.lit("ok"))
    return with_fields(txns).select(*txns.columns, status.alias("status"))


def count_by_status(txns: DataFrame) -> DataFrame:
    """Return the row count, share of all rows and distinct customer count per status."""
    counts = (
        with_status(txns)
        .groupBy("status")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    return counts.select(
        "status",
        "row_count",
        (F.col("row_count") / overall(txns, F.count("*"))).alias("row_share"),
        F.col("customers").alias("customer_count"),
    )


def compute_net_effect_by_customer(txns: DataFrame) -> DataFrame:
    """Sum purchases, refunds and net effect per customer and category, exact to the cent."""
    signed_txns = (
        with_fields(txns)
        .withColumn("sign", _get_transaction_sign())
        .filter(F.col("sign").isNotNull())
    )
    parsed_txns = with_columns_evaluated_once(
        signed_txns, amount=parse_wide(F.col("amount_text"))
    )
    total_purchases, total_refunds = (
        F.coalesce(
            wide_sum(F.when(F.col("sign") == sign, F.col("amount"))),
            to_wide(F.lit(0.0)),
        )
        for sign in (1, -1)
    )
    return (
        parsed_txns.filter(F.col("amount").isNotNull())
        .groupBy("customer_id", "category")
        .agg(
            F.count("*").alias("txn_count"),
            total_purchases.alias("total_purchases"),
            total_refunds.alias("total_refunds"),
        )
        .withColumn("net_effect", wide_difference("total_purchases", "total_refunds"))
    )


def _get_transaction_sign() -> Column:
    txn_type = F.col("transaction_type")
    return F.coalesce(*(F.when(txn_type == name, sign) for name, sign in SIGNS.items()))

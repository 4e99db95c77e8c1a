from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import fields, hashing, money, times, wide_money
from tallyhouse.sources.literals import create_small_df


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_parse_cents_rounds_half_up(spark):
    expected = {
        "1.005": "1.01",
        " +7 ": "7.00",
        "-0.004": "0.00",
        ".5": "0.50",
        "5.": "5.00",
        "9.505E+01": "95.05",
        "5e-3": "0.01",
        "0e99": "0.00",
        "1e-999999999": "0.00",
        "9999999999999999.99": "9999999999999999.99",
    }
    assert evaluate(spark, money.parse_cents, expected) == list(
        map(Decimal, expected.values())
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_amounts_parse_to_null(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    invalid_amounts = [
        None,
        "",
        ".",
        "NaN",
        "inf",
        "9,50",
        "$1",
        "1d",
        "1 2",
        "1\n",
        "１",
        "1e999",
    ]
    invalid_amounts.append("1" * 99_999)
    assert evaluate(spark, money.parse_cents, invalid_amounts) == [None] * len(
        invalid_amounts
    )
    assert evaluate(spark, money.parse_number, invalid_amounts) == [None] * len(
        invalid_amounts
    )


def test_doubles_are_rounded_from_their_string_representation(spark):
    values = [1.005, -1.005, 1e20, float("nan"), float("-inf"), None]
    expected = [Decimal("1.01"), Decimal("-1.01"), Decimal(10**20), None, None, None]
    assert (
        evaluate(spark, lambda x: wide_money.to_wide(x)["cents"], values, "double")
        == expected
    )


def test_parse_timestamp_requires_exact_format_and_valid_date(spark):
    values = ["2024-02-29 23:59:59", "2025-02-29 00:00:00", "0000-01-01 00:00:00"]
    values.append("2025-01-01T00:00:00")
    expected = [datetime(2024, 2, 29, 23, 59, 59), None, None, None]
    assert evaluate(spark, times.parse_timestamp, values) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamp_arithmetic_ignores_session_time_zone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    timestamps = [datetime(2025, 3, 9, 2, 30), datetime(1969, 12, 31, 23, 59, 59)]

    def evaluate_timestamps(column_fn):
        return evaluate(spark, column_fn, timestamps, "timestamp_ntz")

    hours = evaluate_timestamps(lambda ts: times.floor_time(ts, times.HOUR))
    assert hours == [datetime(2025, 3, 9, 2), datetime(1969, 12, 31, 23)]
    assert evaluate_timestamps(times.month_name) == ["2025-03", "1969-12"]
    assert evaluate_timestamps(
        lambda ts: F.unix_seconds(times.to_zoned_timestamp(ts))
    ) == [1741487400, -1]


def test_month_number_is_consecutive_across_year_boundary(spark):
    values = ["2023-12", "2024-01", "2024-13", "2024/01", "2024-1"]
    december, january, *invalid_months = evaluate(spark, times.month_number, values)
    assert january - december == 1
    assert invalid_months == [None] * 3


def test_split_fields_treats_delimiter_as_literal_not_regex(spark):
    actual = evaluate(
        spark, lambda text: fields.split_fields(text, "|"), ["a||b|", "", None]
    )
    assert actual == [["a", "", "b", ""], [""], None]


def test_code_positions_match_reference_for_all_short_sequences(spark):
    def iter_expected_positions(arities):
        position = 1
        while position <= len(arities):
            yield position
            if arities[position - 1] == fields.CONSUMES_REST:
                return
            position += 2 if arities[position - 1] == fields.CONSUMES_NEXT else 1

    all_arities = [fields.CONSUMES_NONE, fields.CONSUMES_NEXT, fields.CONSUMES_REST]
    sequences = [
        list(arities)
        for size in range(7)
        for arities in product(all_arities, repeat=size)
    ]
    actual = evaluate(spark, fields.code_positions, sequences, "array<string>")
    assert actual == [list(iter_expected_positions(sequence)) for sequence in sequences]


def test_salting_distributes_identical_rows_across_buckets(spark):
    duplicates_df = spark.range(0, 640, numPartitions=64).select(
        F.lit("same").alias("key")
    )
    assert {
        row[0]
        for row in duplicates_df.select(hashing.salt_bucket(["key"], 4)).collect()
    } == {0, 1, 2, 3}

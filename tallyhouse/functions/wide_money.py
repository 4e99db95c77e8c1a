"""Monetary amounts of any finite magnitude, for unbounded inputs.

A wide amount is a struct with at most one non-zero field: ``cents`` is an exact decimal for
magnitudes below 10^26, and ``huge`` is a double for the rest. These structs compare and sort in the
same order as the amounts they represent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL_TYPE, is_finite, parse_cents, parse_number

WIDE_FIELDS = ["huge", "cents"]

_CENTS, _LIMIT = "decimal(28,2)", 1e26


def to_wide(number: Column | str) -> Column:
    """Convert a double to a wide amount, rounding half up to cents. NaN and infinities become null."""
    value = _to_column(number)
    decimal_case = F.when(
        F.abs(value) < _LIMIT, _wide_from_cents(value.try_cast(_CENTS))
    )
    return decimal_case.when(is_finite(value), _wide_from_huge(value))


def parse_wide(text: Column) -> Column:
    """Parse a wide amount, rounding half up to cents. Return null if it is not a finite number."""
    cents = parse_cents(text, _CENTS)
    return F.when(cents.isNotNull(), _wide_from_cents(cents)).otherwise(
        to_wide(parse_number(text))
    )


def wide_from_sums(huge: Column | str, cents: Column | str) -> Column:
    """Combine per-field sums into a wide amount, or return null if the sums are null."""
    huge, cents = _to_column(huge), _to_column(cents)
    decimal_total = F.try_add(cents, huge.try_cast(TOTAL_TYPE)).try_cast(_CENTS)
    decimal_case = F.when(decimal_total.isNotNull(), _wide_from_cents(decimal_total))
    return decimal_case.when(
        cents.isNotNull(), _wide_from_huge(huge + cents.cast("double"))
    )


def wide_sum(amount: Column | str) -> Column:
    """Sum wide amounts, ignoring nulls. Return null if there are no non-null amounts."""
    return wide_from_sums(*(F.sum(_to_column(amount)[field]) for field in WIDE_FIELDS))


def wide_difference(left: Column | str, right: Column | str) -> Column:
    """Return ``left`` minus ``right``, or null if either is null."""
    return wide_from_sums(
        *(_to_column(left)[field] - _to_column(right)[field] for field in WIDE_FIELDS)
    )


def as_double(amount: Column | str) -> Column:
    """Convert a wide amount to the nearest double."""
    return _to_column(amount)["huge"] + _to_column(amount)["cents"].cast("double")


def _wide_from_cents(cents: Column) -> Column:
    return F.struct(F.lit(0.0).alias("huge"), cents.alias("cents"))


def _wide_from_huge(value: Column) -> Column:
    return F.struct(value.alias("huge"), F.lit(0).cast(_CENTS).alias("cents"))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value

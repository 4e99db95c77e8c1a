"""Monetary amounts as exact decimals, so totals do not depend on summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An event's amount is below the limit, but may be rounded up to it.
AMOUNT, AMOUNT_LIMIT = "decimal(19,2)", 10**16
TOTAL_TYPE = "decimal(38,2)"

# Possessive quantifiers keep matching linear on very long malformed input.
_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER_PATTERN = rf"\A *+{_DECIMAL_PATTERN} *+\z"
_NUMBER_PATTERN = rf"\A *+{_DECIMAL_PATTERN}(?:[eE][+-]?+[0-9]++)?+ *+\z"


def is_finite(number: Column) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(number) < float("inf")


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, or return null if it is invalid.

    Surrounding spaces, a sign, a fraction and an exponent are accepted. ``NaN``, ``Infinity``,
    ``9,50``, ``$9.50`` and ``9.5d`` are rejected, although a plain cast would accept some of them.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & is_finite(number), number)


def parse_cents(text: Column, money_type: str = AMOUNT) -> Column:
    """Parse a decimal string, rounding half up to cents. Return null if invalid or on overflow."""
    decimal_value = text.try_cast(money_type)
    magnitude = F.abs(parse_number(text))
    # Text like 1e-999999999 must not reach the decimal cast, which would expand the exponent.
    return (
        F.when(text.rlike(_PLAIN_NUMBER_PATTERN), decimal_value)
        .when(magnitude < 0.001, F.lit(0).cast(money_type))
        .when(magnitude.isNotNull(), decimal_value)
    )


def null_if_out_of_range(amount: Column, text: Column) -> Column:
    """Return ``amount`` if its unrounded magnitude in ``text`` is below the limit, else null."""
    was_rounded_up = (F.abs(amount) == AMOUNT_LIMIT) & text.rlike(r"\A *+[+-]?+[0.]*+9")
    return F.when((F.abs(amount) < AMOUNT_LIMIT) | was_rounded_up, amount)


def sum_where(condition: Column, value_col: str) -> Column:
    """Sum ``value_col`` over the rows matching ``condition``, defaulting to 0."""
    return F.coalesce(F.sum(F.when(condition, F.col(value_col))), F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    dividend, divisor = (
        F.col(c) if isinstance(c, str) else c for c in (numerator, denominator)
    )
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))

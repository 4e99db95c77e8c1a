"""DuckDB SQL expressions for numbers, amounts and timestamps, used in test reference queries."""

_NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def parse_double_sql(text: str) -> str:
    """Build SQL that parses a string as a finite double, or null if invalid."""
    number = f"try_cast(trim({text}) AS DOUBLE)"
    is_valid = f"regexp_full_match({text}, {_NUMBER_PATTERN}) AND isfinite({number})"
    return f"CASE WHEN {is_valid} THEN {number} END"


def round_to_cents_sql(number: str) -> str:
    """Build SQL that rounds a double to cents via its string form, so 1.005 becomes 1.01."""
    return f"CASE WHEN isfinite({number}) THEN {parse_amount_sql(f'{number}::VARCHAR', 28)} END"


def parse_amount_sql(text: str, precision: int = 18) -> str:
    """Build SQL that parses a string as a decimal amount, or null if invalid."""
    return f"""CASE WHEN NOT regexp_full_match({text}, {_NUMBER_PATTERN}) THEN NULL
        WHEN abs(try_cast({text} AS DOUBLE)) < 0.001 THEN 0
        ELSE try_cast(trim({text}) AS DECIMAL({precision}, 2)) END"""


def parse_timestamp_sql(text: str) -> str:
    """Build SQL that parses a timestamp, or null unless it round-trips to the same string."""
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return f"""CASE WHEN year({parsed}) > 0
        AND strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text} THEN {parsed} END"""

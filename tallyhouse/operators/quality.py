"""Row-level validation rules and table-level quality gates.

A rule set maps each rule name to the condition that detects a violation, in order of precedence.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.hashing import content_checksum


class QualityGateFailed(RuntimeError):
    """Raised when a table fails a quality check and must not be used downstream."""


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule that a row fails, or null for a valid row."""
    return F.coalesce(*_rule_violations(rules))


def all_failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all rules that a row fails, or null for a valid row."""
    return F.nullif(F.concat_ws(",", *_rule_violations(rules)), F.lit(""))


def require_min_rows(table_name: str, row_count: int, min_rows: int) -> None:
    """Raise :class:`QualityGateFailed` if a table has fewer than ``min_rows`` rows."""
    if row_count < min_rows:
        raise QualityGateFailed(
            f"{table_name} has {row_count} rows, but at least {min_rows} are required"
        )


def compute_table_fingerprint(df: DataFrame) -> str:
    """Return an order-independent fingerprint of a table's rows, including duplicates."""
    count, digest = df.agg(F.count("*"), content_checksum(df.columns)).first()
    return f"{count} rows with digest {digest}"


def row_count_from_fingerprint(fingerprint: str) -> int:
    """Extract the row count from a :func:`compute_table_fingerprint` result."""
    return int(fingerprint.partition(" ")[0])


def _rule_violations(rules: Mapping[str, Column]) -> list[Column]:
    return [F.when(is_violated, name) for name, is_violated in rules.items()]

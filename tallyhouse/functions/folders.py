"""Build safe partition directory names from arbitrary values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark ignores names that start with "_" or "." or end with "._COPYING_".
_SAFE_NAME_PATTERN = r"\A[A-Za-z0-9](?:[A-Za-z0-9 ._-]{0,98}[A-Za-z0-9])?\z"


def safe_partition_value(col_name: str) -> Column:
    """Return the value if it is a safe directory name, else a sanitized prefix plus its hash."""
    prefix = F.regexp_replace(F.left(col_name, F.lit(40)), "[^A-Za-z0-9]+", "-")
    hashed_name = F.concat(prefix, F.lit("~"), F.sha2(col_name, 256))
    return F.when(F.col(col_name).rlike(_SAFE_NAME_PATTERN), F.col(col_name)).otherwise(
        hashed_name
    )

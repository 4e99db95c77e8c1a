"""Deterministic row hashes. Unlike random numbers, these are stable across task retries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_fraction(key: str, seed: int | str) -> Column:
    """Return a pseudorandom number in [0, 1) determined only by the key and seed."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / float(2**53)


def salt_bucket(columns: Sequence[str], num_buckets: Column | int) -> Column:
    """Assign each row a salt from 0 to ``num_buckets - 1``.

    The hash includes the input partition id, so duplicate rows from different partitions stay
    spread out. It does not depend on row order within a partition, which may change on retry.
    """
    return F.pmod(
        F.xxhash64(F.spark_partition_id(), *columns), F.lit(num_buckets)
    ).cast("int")


def content_checksum(columns: Sequence[str]) -> Column:
    """Aggregate rows into an order-independent checksum that accounts for duplicates.

    The checksum of a union is the sum of its inputs' checksums.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*columns, *(F.col(column).isNull() for column in columns))
    return F.zeroifnull(F.sum(row_hash.cast("decimal(28,0)")))


def file_row_index() -> Column:
    """Return the row's index in its Parquet file, a stable tiebreaker for duplicate rows."""
    return F.col("_metadata.row_index")


def prepend_key_hash(keys: Sequence[str]) -> list[Column | str]:
    """Prefix the grouping keys with their hash to speed up sorting.

    The groups are unchanged. Where possible, Spark uses the first eight bytes of the first key as
    a sort prefix, which is far more selective for hashes than for ids with a common prefix.
    """
    return [F.hash(*keys), *keys] if keys else []

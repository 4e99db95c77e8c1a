"""Deduplicate rows and select the latest version by key. Null is treated as a regular key value."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.hashing import prepend_key_hash
from tallyhouse.operators.top import SortOrder, top_per_group


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Keep the first row per key by ``order``, rather than an arbitrary one like ``dropDuplicates``.

    Each task deduplicates locally before the shuffle, so a key can have any number of duplicates.
    """
    return top_per_group(df, prepend_key_hash(keys), order, 1, "_place").drop("_place")


def deduplicate_new_keys(
    df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    source: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`deduplicate_by_key`, but exclude keys in ``existing_df``, with no extra shuffle.

    Rows are partitioned by the key columns alone, to match bucketing. ``existing_df`` is read
    twice; if it is expensive to compute, pass a cheap ``source`` with the same null-containing keys.
    """
    # A null-safe join would add a shuffle, so existing keys containing nulls are ranked first in
    # their window instead. Plain null checks push down to Parquet, which skips row groups without
    # such keys.
    has_null = reduce(or_, map(F.isnull, keys))
    null_keys_df = (
        (existing_df if source is None else source).filter(has_null).select(*keys)
    )
    candidates_df = df.withColumn("_offered", F.lit(True)).unionByName(
        null_keys_df, True
    )
    deduped_df = top_per_group(
        candidates_df, keys, [F.asc_nulls_first("_offered"), *order], 1, "_place"
    )
    # Use a sort-merge join: rows are already sorted, and keys that look small on disk are large
    # when broadcast.
    new_df = deduped_df.filter("_offered").join(
        existing_df.select(*keys).hint("merge"), [*keys], "left_anti"
    )
    return new_df.select(*df.columns)


def version_window(keys: Sequence[str], version_col: str) -> WindowSpec:
    """Return a window over each key's versions, oldest first. Assumes few versions per key."""
    return Window.partitionBy(*prepend_key_hash(keys)).orderBy(version_col)


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the latest version of each key.

    Uses one fewer sort than :func:`deduplicate_by_key`, but assumes few versions per key.
    """
    is_latest = F.lead(version_col).over(version_window(keys, version_col)).isNull()
    return (
        df.withColumn("_is_latest", is_latest).filter("_is_latest").drop("_is_latest")
    )

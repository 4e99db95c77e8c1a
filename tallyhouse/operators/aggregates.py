"""Grouped aggregations, with and without salting."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.hashing import salt_bucket

SALT_BUCKETS = 15


def sum_by_group(
    df: DataFrame, keys: Sequence[str], measure: str, output_col: str
) -> DataFrame:
    """Sum a measure per group, sorted by descending total with nulls last."""
    totals_df = df.groupBy(*keys).agg(F.sum(measure).alias(output_col))
    return totals_df.orderBy(F.desc_nulls_last(output_col), *keys)


def overall(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery, usable in other DataFrames without a join."""
    return df.agg(aggregate).scalar()


def salted_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    *,
    merge: Mapping[str, Callable[[str], Column]] | None = None,
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Aggregate in two stages, using a salt to spread a hot key across several reducers.

    ``measures`` are computed per key and salt bucket. The partial results are then summed, or
    combined with the measure's function in ``merge``. The salt is a separate column, so keys are
    never modified and the result matches a plain ``groupBy``.
    """
    merge = merge or {}
    partials_df = (
        df.withColumn("_salt", salt_bucket(df.columns, buckets))
        .groupBy(*keys, "_salt")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return partials_df.groupBy(*keys).agg(
        *(merge.get(name, F.sum)(name).alias(name) for name in measures)
    )

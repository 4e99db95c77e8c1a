"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.windows import GroupSum, RunningSum, with_window_measures


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``value_count`` and one column per percentile for each group with a non-null value.

    The p-th percentile is the value at position ceil(p% of the count), with no interpolation.
    Spark's ``percentile`` holds all distinct values of a group in one task's memory; this counts
    each value and finds the positions from the cumulative count instead.
    """
    counts = df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    measures = {"_reached": RunningSum("count"), "_size": GroupSum("count")}
    cumulative_counts = with_window_measures(counts, keys, [value_col], measures)
    quantiles = [
        F.min(
            F.when(
                F.col("_reached") * 100 >= F.col("_size") * percent, F.col(value_col)
            )
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("count").alias("value_count"), *quantiles
    )

"""Global ordering of a table without moving all rows through a single task.

Rows are range-partitioned at split points taken from a sample. Sampling is hash-based, so the same
rows produce the same ranges regardless of input partitioning. The sample only affects how work is
distributed across tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import sqrt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.hashing import hash_fraction
from tallyhouse.llm.rows import stored
from tallyhouse.operators.hot_keys import ENDS_SLICE, MAX_SLICES, SLICE, SplitPoints
from tallyhouse.session import parallelism
from tallyhouse.sources.literals import create_small_df

RANGE, OPENS_RANGE = "_range", "_opens_range"

_SAMPLES_PER_RANGE = 32


@dataclass(frozen=True)
class RangeBounds:
    """Contiguous sort key ranges. Each one after the first starts at a split point in ``cuts``."""

    cuts: SplitPoints | None

    @property
    def count(self) -> int:
        return self.cuts.count + 1 if self.cuts else 1

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a 0-based ``RANGE`` id and an ``OPENS_RANGE`` flag for rows on a split point."""
        if not self.cuts:
            return df.withColumns({RANGE: F.lit(0), OPENS_RANGE: F.lit(False)})
        is_boundary = F.col(ENDS_SLICE)
        range_columns = {
            RANGE: F.col(SLICE) + is_boundary.cast("int"),
            OPENS_RANGE: is_boundary,
        }
        return (
            self.cuts.with_slice(df).withColumns(range_columns).drop(SLICE, ENDS_SLICE)
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition the output of :meth:`assign` into one partition per range."""
        return df.repartitionById(self.count, RANGE)


def compute_range_bounds(
    df: DataFrame,
    sort_keys: Sequence[str],
    num_ranges: int,
    weight: Column | None = None,
    max_weight: int | None = None,
) -> RangeBounds:
    """Compute up to ``num_ranges`` ranges of roughly equal weight (row count by default).

    More ranges are used if needed to keep each near ``max_weight``, capped at ``MAX_SLICES`` to
    bound the sample size. Equal keys fall in the same range. ``df`` is scanned twice.
    """
    weighted = df.select(
        *sort_keys, (F.lit(1) if weight is None else weight).alias("_weight")
    )
    total = weighted.agg(F.sum("_weight")).first()[0] or 0
    num_ranges = min(
        max(num_ranges, -(-total // max_weight) if max_weight else 1), MAX_SLICES
    )
    if not total or num_ranges == 1:
        return RangeBounds(None)
    weight_per_sample = total / (num_ranges * _SAMPLES_PER_RANGE)
    uniform_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit("range"), *sort_keys), 11
    ) / float(2**53)
    sampled_df = weighted.filter(uniform_hash * weight_per_sample < F.col("_weight"))
    estimated_weight = F.sum(F.greatest("_weight", F.lit(weight_per_sample))).alias(
        "_weight"
    )
    sample = sampled_df.groupBy(*sort_keys).agg(estimated_weight).toArrow()
    sample = sample.sort_by(
        [(key, "ascending") for key in sort_keys], null_placement="at_start"
    )
    weights = sample["_weight"].to_numpy()
    range_ids = (np.cumsum(weights) - weights) * num_ranges // max(weights.sum(), 1)
    split_points = sample.select(sort_keys).take(np.flatnonzero(np.diff(range_ids)) + 1)
    if not split_points.num_rows:
        return RangeBounds(None)
    split_points_df = df.sparkSession.createDataFrame(
        split_points, df.select(*sort_keys).schema
    )
    return RangeBounds(SplitPoints(split_points_df.coalesce(1), split_points.num_rows))


def hash_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return up to ``size`` rows with the smallest key hashes, in hash order. Keys must be unique.

    A prefilter keeps only slightly more than ``size`` rows, so the combined task output stays small
    regardless of the number of tasks.
    """
    uniform_hash = hash_fraction(key, "sample")
    oversample_size = size + 10 * sqrt(size) + 50
    return (
        df.filter(uniform_hash * df.count() < oversample_size)
        .orderBy(uniform_hash, key)
        .limit(size)
    )


def materialize_with_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Materialize ``df`` with row ids that are unique even for duplicates and stable across reads."""
    return stored(df.withColumn(id_col, F.monotonically_increasing_id()))


def with_offset(
    df: DataFrame,
    sort_keys: Sequence[str],
    offset_col: str,
    weight: Column | None = None,
) -> DataFrame:
    """Add the cumulative weight (row count by default) of all preceding rows in ``sort_keys`` order.

    The ordering must have no ties. ``df`` is scanned several times, so it should be materialized.
    """
    spark = df.sparkSession
    weight = F.lit(1) if weight is None else weight
    ranges = compute_range_bounds(df, sort_keys, parallelism(spark))
    assigned = ranges.assign(df)
    totals = dict(assigned.groupBy(RANGE).agg(F.sum(weight)).collect())
    prefix_sums = accumulate(
        (totals.get(range_id, 0) for range_id in range(ranges.count)), initial=0
    )
    range_offsets = create_small_df(
        spark, enumerate(prefix_sums), f"{RANGE} int, _before bigint"
    )
    window = (
        Window.partitionBy(RANGE)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_offsets = ranges.deal(assigned).withColumn(
        offset_col, F.sum(weight).over(window) - weight
    )
    joined = local_offsets.join(F.broadcast(range_offsets), RANGE, "left")
    return joined.select(
        *df.columns, (F.col("_before") + F.col(offset_col)).alias(offset_col)
    )

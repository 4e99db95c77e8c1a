"""Split hot keys, which have too many rows for a single task, into slices.

Hot keys are detected by sampling. The sample only affects how work is distributed: every row is
processed, and results never depend on which rows were sampled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.session import parallelism

# Up to this many rows, a single task is faster than redistributing the work.
MIN_PORTION_ROWS = 50_000
# Caps the sample size and everything broadcast from it. At 100 TB, this gives 1 GB per slice.
MAX_SLICES = 100_000

SLICE, ENDS_SLICE = "_slice", "_ends_slice"

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class SplitPoints:
    """Slice boundaries for hot keys: ``points`` holds each slice's inclusive upper bound.

    ``count`` is at most about :func:`get_slice_count`, which scales with cluster size rather than
    data size, so the points are safe to broadcast.
    """

    points: DataFrame
    count: int

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Add the ``SLICE`` and ``ENDS_SLICE`` columns.

        ``SLICE`` is the number of split points below the row, and ``ENDS_SLICE`` flags rows equal
        to a split point. All rows of a key with no split points fall in the same slice.
        """
        split_struct = F.struct(*self.points.columns)
        points = self.points.agg(F.sort_array(F.collect_list(split_struct))).scalar()
        sort_key = F.col("_cut_columns")
        slice_index = F.col(SLICE)
        # Binary search over the split points, with one projection per step.
        sliced_df = rows.withColumns({"_cut_columns": split_struct, SLICE: F.lit(0)})
        for power in reversed(range(self.count.bit_length())):
            step = 2**power
            is_after_point = F.get(points, slice_index + (step - 1)) < sort_key
            sliced_df = sliced_df.withColumn(
                SLICE, slice_index + F.when(is_after_point, step).otherwise(0)
            )
        return sliced_df.withColumn(
            ENDS_SLICE, sort_key.eqNullSafe(F.get(points, slice_index))
        ).drop(sort_key)


def get_slice_count(spark: SparkSession) -> int:
    """Return the target slice count: several per task, to keep hash partitions balanced."""
    return min(_SLICES_PER_TASK * parallelism(spark), MAX_SLICES)


def find_split_points(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    *,
    min_rows: int | None = None,
) -> SplitPoints | None:
    """Return split points in ascending ``order`` for keys that fill a slice, or None if none do.

    ``rows`` is counted and then sampled, so it should be cheap to read.
    """
    spark = rows.sparkSession
    total_rows = rows.count()
    slice_size = max(min_rows or MIN_PORTION_ROWS, total_rows // get_slice_count(spark))
    if total_rows <= slice_size:
        return None
    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_size)
    sample_df = rows.select(*keys, *order).sample(
        samples_per_slice / slice_size, seed=0
    )
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*sample_df.columns)
    )
    bounds_df = (
        sample_df.withColumn("_place", row_number)
        .filter(F.col("_place") % samples_per_slice == 0)
        .drop("_place")
    )
    # Collect the split points once so that every branch of the query plan uses the same ones.
    points = bounds_df.toArrow()
    if not points.num_rows:
        return None
    return SplitPoints(
        spark.createDataFrame(points, bounds_df.schema).coalesce(1), points.num_rows
    )

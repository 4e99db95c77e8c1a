"""Skew-safe running totals, lags and ranks over groups of any size.

A standard window processes each group in one task. Here, oversized groups are split into slices of
consecutive rows. The window is partitioned by group and slice, and values carried over from other
slices come from a broadcast table with one row per slice. Rows are shuffled once either way, and
if no group is oversized the plan is that of a standard window.

A standard window is fine when the calendar bounds group size, e.g. one row per employee and month.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.hashing import prepend_key_hash, file_row_index, salt_bucket
from tallyhouse.operators.hot_keys import (
    ENDS_SLICE,
    SLICE,
    SplitPoints,
    find_split_points,
    get_slice_count,
)
from tallyhouse.operators.joins import equi_join
from tallyhouse.session import parallelism
from tallyhouse.storage.warehouse import materialize


class WindowMeasure(Protocol):
    """A window function that can be computed from per-slice partial aggregates."""

    def per_slice(self) -> Column:
        """Return the partial aggregate that summarizes a slice for the other slices."""

    def carry(self, slice_agg: Column, slices_window: WindowSpec) -> Column:
        """Return the value carried into a slice, given a window over the slices of its group."""

    def result(self, carry: Column, rows: WindowSpec) -> Column:
        """Return a row's value, given a window over its slice. ``carry`` is null in unsplit groups."""


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sum through the current row. Ignores nulls; null until the first value."""

    value: str

    def per_slice(self) -> Column:
        return F.sum(self.value)

    def carry(self, slice_agg: Column, slices_window: WindowSpec) -> Column:
        return F.sum(slice_agg).over(
            slices_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def result(self, carry: Column, rows: WindowSpec) -> Column:
        local_sum = F.sum(self.value).over(
            rows.rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.coalesce(carry + local_sum, carry, local_sum)


@dataclass(frozen=True)
class RunningMax:
    """Cumulative maximum through the current row. Ignores nulls; null until the first value."""

    value: str

    def per_slice(self) -> Column:
        return F.max(self.value)

    def carry(self, slice_agg: Column, slices_window: WindowSpec) -> Column:
        return F.max(slice_agg).over(
            slices_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def result(self, carry: Column, rows: WindowSpec) -> Column:
        local_max = F.max(self.value).over(
            rows.rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.greatest(carry, local_max)


@dataclass(frozen=True)
class GroupSum:
    """Sum over a row's whole group. Ignores nulls; null if all values are null."""

    value: str

    def per_slice(self) -> Column:
        return F.sum(self.value)

    def carry(self, slice_agg: Column, slices_window: WindowSpec) -> Column:
        return F.sum(slice_agg).over(_unbounded_frame(slices_window))

    def result(self, carry: Column, rows: WindowSpec) -> Column:
        return F.coalesce(carry, F.sum(self.value).over(_unbounded_frame(rows)))


@dataclass(frozen=True)
class Lag:
    """Value from the previous row in the group; null for the first row."""

    value: str

    def per_slice(self) -> Column:
        return F.max(F.when(F.col(ENDS_SLICE), F.col(self.value)))

    def carry(self, slice_agg: Column, slices_window: WindowSpec) -> Column:
        return F.lag(slice_agg).over(slices_window)

    def result(self, carry: Column, rows: WindowSpec) -> Column:
        return F.call_function("lag", F.col(self.value), F.lit(1), carry).over(rows)


@dataclass(frozen=True)
class _RankFromEnd:
    """Reverse weighted rank: 1 plus the total weight of the following rows, excluding ties."""

    weight: Column

    def per_slice(self) -> Column:
        return F.sum(self.weight)

    def carry(self, slice_agg: Column, slices_window: WindowSpec) -> Column:
        return _sum_following(slice_agg, slices_window)

    def result(self, carry: Column, rows: WindowSpec) -> Column:
        return 1 + F.zeroifnull(carry) + _sum_following(self.weight, rows)


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, WindowMeasure],
    *,
    stored: bool = False,
    sort: bool = False,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` in ascending ``order_by``, nulls first.

    The input is scanned several times, so it is materialized first unless ``stored`` is set (it is
    read directly from Parquet). With ``sort``, the result is sorted by ``keys`` and ``order_by``.
    Rows that tie on ``order_by`` should have equal measured values, as their order is undefined.
    """
    source = (rows if stored else materialize(rows)).withColumn(
        "_row", file_row_index()
    )
    partition_cols, carries = [*keys], dict.fromkeys(measures, F.lit(None))
    if splits := find_split_points(source, keys, [*order_by, "_row"]):
        source = _with_carry_values(
            source, keys, splits, SplitPoints.with_slice, measures
        )
        partition_cols, carries = [*keys, SLICE], {
            name: F.col(name) for name in measures
        }
    if not sort:
        partition_cols = prepend_key_hash(partition_cols)
    elif splits:
        # Identical rows compress very well. Set the partition count so AQE won't coalesce the slices.
        source = source.repartitionByRange(
            parallelism(rows.sparkSession), *partition_cols
        )
    elif partition_cols:
        source = source.repartitionByRange(*partition_cols)
    window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    measure_cols = (
        measures[name].result(carries[name], window).alias(name) for name in measures
    )
    return source.select(*rows.columns, *measure_cols)


def with_rank(
    rows: DataFrame,
    keys: Sequence[str],
    score_col: str,
    rank_col: str,
    *,
    weight: str | None = None,
) -> DataFrame:
    """Rank within each group by descending score: ties share a rank and null scores come last.

    The rank is 1 plus the number of rows with a higher score, or 1 plus their total ``weight``.
    """
    source = materialize(rows)
    rank = _RankFromEnd(F.col(weight) if weight else F.lit(1))
    partition_cols, carry = [*keys], F.lit(0)
    if splits := find_split_points(source, keys, [score_col]):
        # Tied rows can be ranked independently, so even a very large tie can be salted across tasks.
        salt = F.when(
            F.col(ENDS_SLICE),
            salt_bucket(rows.columns, get_slice_count(rows.sparkSession)),
        )
        sliced = _with_carry_values(
            source, keys, splits, _isolate_boundary_ties, {rank_col: rank}
        )
        source = sliced.withColumn("_part", salt)
        partition_cols = [*keys, SLICE, "_part"]
        carry = F.col(rank_col)
    window = Window.partitionBy(*partition_cols).orderBy(score_col)
    return source.select(*rows.columns, rank.result(carry, window).alias(rank_col))


def _isolate_boundary_ties(cuts: SplitPoints, rows: DataFrame) -> DataFrame:
    """Put rows equal to a split point in their own slice. Every large tie contains a split point."""
    slice_id = 2 * F.col(SLICE) + F.col(ENDS_SLICE).cast("int")
    return cuts.with_slice(rows).withColumn(SLICE, slice_id)


def _with_carry_values(
    rows: DataFrame,
    keys: Sequence[str],
    cuts: SplitPoints,
    with_slice: Callable[[SplitPoints, DataFrame], DataFrame],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Add each row's slice ID and that slice's carry values, in columns named after the measures."""
    hot_rows = (
        equi_join(rows, F.broadcast(cuts.points.select(*keys)), keys, "left_semi")
        if keys
        else rows
    )
    slices_window = Window.partitionBy(*keys).orderBy(SLICE)
    # Safe to broadcast: at most three rows per split point (the slices before, at and after it).
    carries = (
        with_slice(cuts, hot_rows)
        .groupBy(*keys, SLICE)
        .agg(*(measures[name].per_slice().alias(name) for name in measures))
        .withColumns(
            {
                name: measures[name].carry(F.col(name), slices_window)
                for name in measures
            }
        )
    )
    return equi_join(
        with_slice(cuts, rows), F.broadcast(carries), [*keys, SLICE], "left"
    )


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _sum_following(value: Column, window: WindowSpec) -> Column:
    """Sum ``value`` over the following rows, excluding ties.

    Uses total minus running sum, because Spark recomputes an unbounded-following frame per row.
    """
    return F.sum(value).over(_unbounded_frame(window)) - F.sum(value).over(window)

"""Load raw events into a store in arrival order, batched by month.

A month can be loaded before it is complete. Each later run then loads only its new rows.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.hashing import content_checksum
from tallyhouse.functions.times import month_name, month_start, timestamp_ntz_literal
from tallyhouse.session import default_settings
from tallyhouse.storage.loads import Load, LoadStore, Step

# Spark splits a small table into one scan task per core before filtering out other months, which
# would leave most cores idle. Large tables have many more tasks anyway.
_SCAN_TASKS_PER_CORE = 4


class PendingMonth(NamedTuple):
    """A month's (``yyyy-MM``) pending rows, past the optional (time, ID) watermark ``after``."""

    name: str
    row_count: int
    digest: int
    lowest_id: int
    highest_id: int
    latest: str
    loaded_rows: int
    after: Sequence | None

    @property
    def load_name(self) -> str:
        """The month, suffixed with the number of rows already loaded, if any."""
        return f"{self.name}+{self.loaded_rows:018d}" if self.loaded_rows else self.name


def month_from_load_name(load: Load) -> Column:
    """Return the month in the load name, or the full name for a load not named by this module."""
    return F.lit(load.name and load.name.partition("+")[0]).cast("string")


def load_pending_by_month(store: LoadStore, raw: DataFrame, step: Step) -> None:
    """Apply ``step`` to each pending month as a separate load, oldest first."""
    for month in find_pending_months(store, raw):
        load_months(store, raw, [month], step)


def load_all_pending(store: LoadStore, raw: DataFrame, step: Step) -> None:
    """Apply ``step`` to all pending months in a single load."""
    load_months(store, raw, find_pending_months(store, raw), step)


def find_pending_months(
    store: LoadStore, raw: DataFrame, until: datetime | None = None
) -> list[PendingMonth]:
    """Summarize the rows after the watermark and up to ``until`` by month, oldest first.

    To avoid silently skipping rows or applying them out of order, raise ``ValueError`` if a month's
    rows up to the watermark differ from those loaded. ``raw`` may omit those rows entirely.
    """
    loaded_months = store.marks.get("months", {})
    watermark = store.marks.get("last_arrival")
    is_new = _is_after_arrival(watermark)
    eligible = (
        raw
        if until is None
        else raw.filter(~is_new | (F.col("arrived_at") <= timestamp_ntz_literal(until)))
    )
    grouped = eligible.groupBy(
        month_start(F.col("arrived_at")).alias("month"), is_new.alias("is_new")
    )
    stats = grouped.agg(
        F.count("*"),
        content_checksum(raw.columns),
        F.min("arrival_id"),
        F.max("arrival_id"),
        F.max("arrived_at").cast("string"),
    )
    monthly_stats = stats.withColumn("month", month_name(F.col("month")))
    months = []
    for name, is_pending, row_count, checksum, *bounds in sorted(
        monthly_stats.collect()
    ):
        loaded_rows, loaded_checksum = loaded_months.get(name, (0, 0))
        if is_pending:
            months.append(
                PendingMonth(
                    name, row_count, int(checksum), *bounds, loaded_rows, watermark
                )
            )
        elif (row_count, checksum) != (loaded_rows, loaded_checksum):
            raise ValueError(
                f"{name} was loaded with {loaded_rows} rows, not these {row_count}"
            )
    return months


def load_months(
    store: LoadStore,
    raw: DataFrame,
    months: Sequence[PendingMonth],
    step: Step,
    name: str | None = None,
) -> None:
    """Apply ``step`` to the given months in one load, named after the last month by default.

    If ``months`` is empty, run an empty load when ``name`` is given and do nothing otherwise.
    """
    if not months and not name:
        return

    def track_and_run_step(load: Load) -> None:
        loaded_months = dict(store.marks.get("months", {}))
        for month in months:
            row_count, checksum = loaded_months.get(month.name, (0, 0))
            loaded_months[month.name] = (
                row_count + month.row_count,
                checksum + month.digest,
            )
            load.mark(
                months=loaded_months, last_arrival=(month.latest, month.highest_id)
            )
        load.report(offered_rows=sum(month.row_count for month in months))
        step(load, filter_to_months(raw, months))

    scan_tasks = _SCAN_TASKS_PER_CORE * store.spark.sparkContext.defaultParallelism
    with default_settings(
        store.spark, {"spark.sql.files.minPartitionNum": str(scan_tasks)}
    ):
        store.apply(name or months[-1].load_name, track_and_run_step)


def filter_to_months(raw: DataFrame, months: Sequence[PendingMonth]) -> DataFrame:
    """Return the pending rows of the given consecutive months.

    Spark doesn't push ``timestamp_ntz`` predicates down to Parquet. The ID range filter doesn't
    affect the result, but enables row group pruning wherever IDs follow arrival order.
    """
    if not months:
        return raw.limit(0)
    min_id = min(m.lowest_id for m in months)
    max_id = max(m.highest_id for m in months)
    start_ts, end_ts = map(
        _timestamp_literal, (f"{months[0].name}-01", months[-1].latest)
    )
    in_time_range = F.col("arrived_at").between(start_ts, end_ts) & _is_after_arrival(
        months[0].after
    )
    return raw.filter(F.col("arrival_id").between(min_id, max_id) & in_time_range)


def _is_after_arrival(watermark: Sequence | None) -> Column:
    if watermark is None:
        return F.lit(True)
    watermark_ts = _timestamp_literal(watermark[0])
    is_later_id = F.col("arrival_id") > watermark[1]
    return (F.col("arrived_at") > watermark_ts) | (
        (F.col("arrived_at") == watermark_ts) & is_later_id
    )


def _timestamp_literal(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")

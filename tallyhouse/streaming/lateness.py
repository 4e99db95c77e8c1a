"""Late-data handling without silent data loss.

A Spark watermark would silently drop late rows. This module tracks the equivalent cutoff in the
ledger and routes late rows to a separate table.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import (
    HOUR,
    epoch_seconds,
    from_epoch_seconds,
    month_name,
)
from tallyhouse.operators.reuse import cached, run_concurrently
from tallyhouse.plans.incremental import silver
from tallyhouse.plans.medallion.layers import accepted, is_valid, validate_events
from tallyhouse.storage.loads import Load, Table
from tallyhouse.streaming.runtime import StreamConfig

STORE = "lateness"
LATE = Table("late", silver.ARRIVAL_SCHEMA)

_COUNTS = (
    "input_rows",
    "quarantined_rows",
    "late_rows",
    "duplicate_rows",
    "accepted_rows",
)


def start_late_routing(
    setup: StreamConfig, allowance_seconds: int = HOUR
) -> StreamingQuery:
    """Route each row to quarantine, the late table or, unless it is a duplicate, silver.

    A row is late if it is over ``allowance_seconds`` behind the max event time of earlier batches.
    """
    step = partial(_route_by_lateness, allowance_seconds=allowance_seconds)
    return setup.start_loading(STORE, validate_events(setup.read("raw_events")), step)


def reconcile_batches(setup: StreamConfig) -> DataFrame:
    """Return each committed batch's first arrival month, cutoff and row counts by outcome."""
    counts_schema = ", ".join(f"{name} bigint" for name in _COUNTS)
    metrics_df = setup.store(STORE).figures(
        f"batch_month string, cutoff bigint, {counts_schema}"
    )
    cutoff = from_epoch_seconds(F.col("cutoff")).alias("cutoff_ts")
    return metrics_df.select("batch_month", cutoff, *_COUNTS)


def _route_by_lateness(load: Load, screened: DataFrame, allowance_seconds: int) -> None:
    max_event_seconds = load.store.marks.get("newest")
    cutoff = (
        None if max_event_seconds is None else max_event_seconds - allowance_seconds
    )
    event_seconds = F.when(is_valid(), epoch_seconds(F.col("typed_ts")))
    is_late = F.coalesce(event_seconds < F.lit(cutoff), F.lit(False))
    with cached(screened):
        metrics = screened.agg(
            month_name(F.min("arrived_at")).alias("batch_month"),
            F.greatest(F.max(event_seconds), F.lit(max_event_seconds)).alias("newest"),
            F.count("*").alias("input_rows"),
            F.count_if(~is_valid()).alias("quarantined_rows"),
            F.count_if(is_late).alias("late_rows"),
        ).first()
        accepted_count, *_ = run_concurrently(
            load.store.spark,
            lambda: silver.insert_new_events(
                load, accepted(screened.filter(~is_late))
            ).count(),
            lambda: load.append(LATE, accepted(screened.filter(is_late))),
            lambda: silver.quarantine_invalid(load, screened),
        )
    on_time_count = metrics.input_rows - metrics.quarantined_rows - metrics.late_rows
    load.mark(newest=metrics.newest)
    load.report(**metrics.asDict(), cutoff=cutoff)
    load.report(
        duplicate_rows=on_time_count - accepted_count, accepted_rows=accepted_count
    )

"""Load steps for a bronze table partitioned by arrival month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.hashing import salt_bucket
from tallyhouse.functions.times import month_name
from tallyhouse.operators import hot_keys
from tallyhouse.operators.layout import count_rows_per_file, pack_into_files
from tallyhouse.operators.quality import QualityGateFailed
from tallyhouse.plans.medallion.layers import Stamp
from tallyhouse.session import parallelism
from tallyhouse.sources.literals import create_small_df
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.storage.loads import Load, LoadStore, Table
from tallyhouse.storage.upkeep import archive_stale_files
from tallyhouse.storage.warehouse import materialize

BRONZE = Table(
    "bronze",
    f"{SCHEMAS['raw_events']}, ingested_at timestamp_ntz, job_version string, arrival_month string",
    partition_by=("arrival_month",),
)

_MAX_DAYS_PER_MONTH = 31


def append_events(load: Load, raw: DataFrame, stamp: Stamp | None = None) -> DataFrame:
    """Append the raw rows to bronze with audit columns and return the written rows."""
    audited = (stamp or Stamp.of()).on(raw, "ingested_at")
    return load.append(
        BRONZE, audited.withColumn("arrival_month", month_name(F.col("arrived_at")))
    )


def append_daily_files(load: Load, raw: DataFrame) -> None:
    """Append multiple days in one load, writing separate files per day as daily appends would."""
    # Salt each day across enough writers that a day with a third of all rows isn't a straggler.
    max_tasks = min(
        parallelism(raw.sparkSession), raw.count() // hot_keys.MIN_PORTION_ROWS
    )
    writers_per_day = max(1, max_tasks // 3)
    partition_id = (F.dayofmonth("arrived_at") - 1) * writers_per_day + salt_bucket(
        ["arrival_id"], writers_per_day
    )
    by_day = raw.withColumn("_task", partition_id).repartitionById(
        _MAX_DAYS_PER_MONTH * writers_per_day, "_task"
    )
    append_events(load, by_day.drop("_task"))


def compact(store: LoadStore, max_rows: int) -> None:
    """Compact the data loaded since the last compaction into the fewest files per month.

    Each file holds at most ``max_rows`` rows. The old files stay active until the new ones are
    fully written and the row counts match, and are then archived out of the table directory.
    """
    load_numbers = store.loads_of(BRONZE)
    last_compaction = store.marks.get("last_compaction", 0)
    if loads_to_compact := [
        load_no for load_no in load_numbers if load_no > last_compaction
    ]:
        in_compacted_month = F.col("arrival_month").isin(
            *store.marks.get("compacted_files", {})
        )
        if (
            last_compaction in load_numbers
            and not store.versions(BRONZE, loads_to_compact)
            .filter(in_compacted_month)
            .isEmpty()
        ):
            loads_to_compact.append(last_compaction)
        store.apply(None, _rewrite_uncompacted, loads_to_compact, max_rows)
    archive_stale_files(store, BRONZE)


def compacted_files(store: LoadStore) -> DataFrame:
    """Return each month's file count before and after its latest compaction."""
    file_counts = store.marks.get("compacted_files", {})
    rows = ((month, *counts) for month, counts in file_counts.items())
    schema = "arrival_month string, files_before bigint, files_after bigint"
    return create_small_df(store.spark, rows, schema)


def arrival_counts() -> list[Column]:
    """Return row and distinct arrival count aggregates, which differ if arrivals are duplicated."""
    return [
        F.count("*").alias("row_count"),
        F.count_distinct("arrival_id").alias("distinct_arrivals"),
    ]


def summarize_by_file(bronze: DataFrame) -> DataFrame:
    """Return row counts and the arrival ID range per month and source file."""
    return bronze.groupBy(
        F.col("arrival_month").alias("load_month"), "source_file"
    ).agg(
        *arrival_counts(),
        F.min("arrival_id").alias("min_arrival_id"),
        F.max("arrival_id").alias("max_arrival_id"),
    )


def summarize_by_month(bronze: DataFrame) -> DataFrame:
    """Return row counts and the number of distinct arrival days per month."""
    # Count days with a bitmask: a second distinct count would double the rows to aggregate.
    day_count = F.bit_count(F.bit_or(F.expr("shiftleft(1L, dayofmonth(arrived_at))")))
    return bronze.groupBy("arrival_month").agg(
        *arrival_counts(), day_count.cast("bigint").alias("arrival_days")
    )


def _rewrite_uncompacted(load: Load, loose: list[int], max_rows: int) -> None:
    stored = load.store.versions(BRONZE, loose)
    sizes = materialize(count_rows_per_file(stored, "arrival_month"))
    compacted = pack_into_files(stored, sizes, "arrival_month", max_rows)
    written = load.replace(BRONZE, loose, compacted, maxRecordsPerFile=max_rows)
    rows_before, files_before = _count_rows_and_files(sizes)
    rows_after, files_after = _count_rows_and_files(
        count_rows_per_file(written, "arrival_month")
    )
    if rows_after != rows_before:
        raise QualityGateFailed(
            f"compaction turned {rows_before} rows into {rows_after}"
        )
    file_counts = {
        month: (count, files_after[month]) for month, count in files_before.items()
    }
    previous_counts = load.store.marks.get("compacted_files", {})
    load.mark(
        compacted_files=previous_counts | file_counts, last_compaction=load.number
    )
    load.report(compacted_files=file_counts)


def _count_rows_and_files(sizes: DataFrame) -> tuple[dict[str, int], dict[str, int]]:
    totals = sizes.groupBy("arrival_month").agg(F.sum("rows"), F.count("*")).collect()
    return {month: rows for month, rows, _ in totals}, {
        month: files for month, _, files in totals
    }

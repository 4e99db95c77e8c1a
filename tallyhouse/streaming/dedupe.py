"""Stateful streaming deduplication, for cases where any one of the duplicates may be kept.

Its cost scales with batch size rather than history. When it matters which duplicate is kept, use
:func:`tallyhouse.plans.incremental.silver.insert_new_events` on each micro-batch instead.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.functions.hashing import salt_bucket
from tallyhouse.operators.dedupe import deduplicate_new_keys
from tallyhouse.operators.reuse import cached
from tallyhouse.storage.loads import Load, Table
from tallyhouse.streaming.runtime import StreamConfig

# Far larger than the shuffle partition count, so salted duplicates spread across all partitions.
_SALTS = 2**30


def start_deduplicated_append(
    setup: StreamConfig, table: Table, rows: DataFrame, arrival_time: Column
) -> StreamingQuery:
    """Append one row per key (the table's ``found_by`` column) to a store named after the table.

    A key is evicted from state ``setup.memory_days`` after its ``arrival_time``, so rows older than
    that can't be deduplicated against state. These late rows are counted in the ledger and checked
    against the stored table instead, so a new key is never dropped.
    """
    (key,) = table.found_by
    timestamped_df = rows.select(*table.columns.names, arrival_time.alias("_arrival"))
    if setup.memory_days is None:
        deduped_df = deduplicate_stream(timestamped_df, key, F.col("_arrival"), None)
        return setup.start_loading(
            table.name, deduped_df, lambda load, df: load.append(table, df)
        )
    combined_df = deduplicate_stream(
        timestamped_df, key, F.col("_arrival"), setup.memory_days, with_offered=True
    )
    return setup.start_loading(
        table.name, combined_df, partial(_append_with_late_rows, table)
    )


def deduplicate_stream(
    rows: DataFrame,
    key: str,
    time_col: Column,
    memory_days: int | None,
    *,
    with_offered: bool = False,
) -> DataFrame:
    """Emit one row per key, retaining state indefinitely or within a watermark on ``time_col``.

    ``memory_days`` sets the watermark delay, and older rows are dropped. To make them recoverable,
    ``with_offered`` unions all :func:`_pre_deduplicate` rows with the output (flagged ``_passed``).
    """
    # The initial watermark is the Unix epoch, and rows at or before it are dropped. Clamp first
    # occurrences to after the epoch, and set duplicates to the epoch to keep them out of state.
    epoch_ts = F.timestamp_seconds(F.lit(0))
    min_valid_ts = F.timestamp_seconds(F.lit(1))
    flagged_df = _pre_deduplicate(
        rows.withColumn("_clock", F.greatest(time_col, min_valid_ts)), key
    )
    is_first = ~F.col("_spare")
    if memory_days is None:
        return flagged_df.filter(is_first).select(*rows.columns).dropDuplicates([key])
    effective_ts = F.when(is_first, F.col("_clock")).otherwise(epoch_ts)
    watermarked_df = flagged_df.withColumn("_clock", effective_ts).withWatermark(
        "_clock", f"{memory_days} days"
    )
    if not with_offered:
        return (
            watermarked_df.filter(is_first)
            .dropDuplicatesWithinWatermark([key])
            .select(*rows.columns)
        )
    # Both branches reuse this shuffle, so the source is read once and rows stay partitioned by key.
    partitioned_df = watermarked_df.repartition(key)
    deduped_df = partitioned_df.dropDuplicatesWithinWatermark([key])
    return deduped_df.withColumn("_passed", F.lit(True)).union(
        partitioned_df.select("*", F.lit(False))
    )


def _append_with_late_rows(table: Table, load: Load, batch: DataFrame) -> None:
    """Append the deduplicated rows, plus any late rows with new keys.

    ``batch`` is the union of the deduplicated rows (flagged ``_passed``) and all input rows.
    """
    store, (key,), arrival_seconds = (
        load.store,
        table.found_by,
        F.unix_seconds("_arrival"),
    )
    prev_max_arrival = store.marks.get("newest_arrival", 1)
    is_late = ~F.col("_passed") & (
        arrival_seconds <= prev_max_arrival - store.memory.total_seconds()
    )
    # Cache only the rows that may be appended and those needed for the maximum arrival time.
    batch = batch.filter(F.col("_passed") | is_late | F.col("_latest")).drop(
        "_clock", "_latest"
    )
    with cached(batch):
        batch_max_arrival, late_count = batch.agg(
            F.max(arrival_seconds), F.count_if(is_late)
        ).first()
        new_df = batch.filter("_passed")
        if late_count:
            original_key = F.when(F.col("_spare"), F.col("_spare_key")).otherwise(
                F.col(key)
            )
            late_df = batch.filter(is_late).withColumn(key, original_key)
            stored_df = store.read(table, near=late_df.select(key))
            seen_keys_df = stored_df.select(key).union(new_df.select(key))
            new_df = new_df.unionByName(
                deduplicate_new_keys(
                    late_df, seen_keys_df, [key], ["_arrival", "_spare"]
                )
            )
        load.append(table, new_df)
    load.mark(
        newest_arrival=max(prev_max_arrival, batch_max_arrival or prev_max_arrival)
    )
    load.report(overdue_rows=late_count)


def _pre_deduplicate(rows: DataFrame, key: str) -> DataFrame:
    """Flag and salt duplicates within each Arrow batch to avoid skew when shuffling by key.

    Duplicates are flagged ``_spare``; their key is saved in ``_spare_key`` and replaced by a salt.
    In each batch, one row with the maximum ``_clock`` is flagged ``_latest``.

    Streams support neither window functions nor sorts, and a preliminary ``dropDuplicates`` per
    input partition would double the state size.
    """

    def flag_duplicates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[key]
            timestamps = batch["_clock"]
            row_indices = np.arange(len(batch))
            duplicate_mask = pc.not_equal(row_indices, pc.index_in(keys, keys))
            latest_mask = pc.equal(
                row_indices, pc.index(timestamps, pc.max(timestamps))
            )
            yield batch.append_column("_spare", duplicate_mask).append_column(
                "_latest", latest_mask
            )

    schema = (
        StructType([*rows.schema]).add("_spare", "boolean").add("_latest", "boolean")
    )
    flagged_df = rows.mapInArrow(flag_duplicates, schema)
    is_duplicate = F.col("_spare")
    salt = salt_bucket(rows.columns, _SALTS).cast(rows.schema[key].dataType)
    with_saved_key_df = flagged_df.withColumn(
        "_spare_key", F.when(is_duplicate, F.col(key))
    )
    return with_saved_key_df.withColumn(
        key, F.when(is_duplicate, salt).otherwise(F.col(key))
    )

"""Compact and clean up a store's tables so external readers can use them without the ledger."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.quality import (
    QualityGateFailed,
    compute_table_fingerprint,
    row_count_from_fingerprint,
)
from tallyhouse.sources.literals import create_small_df
from tallyhouse.storage import files
from tallyhouse.storage.loads import LOAD_NO, Load, LoadStore, Table
from tallyhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

RETIRED = "retired"

_REPORT_SCHEMA = (
    "table_name string, files_before bigint, rows_before bigint, files_after bigint, "
    "rows_after bigint"
)

# Row counts cached by set of data files. Files are immutable, so a run counts each set only once.
_RowCounts = dict[frozenset[str], int]


def keep_up(spark: SparkSession, output_dir: str, store_name: str) -> DataFrame:
    """Reduce each table folder to its current rows, and report file and row counts.

    Upserted tables are compacted, and the compaction commits only if its output matches the
    current rows. An interruption loses no data, and later loads are unaffected. Do not run this
    concurrently with loads or readers of the store.
    """
    store = LoadStore(Warehouse(spark, output_dir), store_name)
    tables = [Table(**entry["table"]) for entry in store.contents.values()]
    counted: _RowCounts = {}
    counts_before = [_count_files_and_rows(store, table, counted) for table in tables]
    if tables_to_compact := [
        table for table in tables if table.keys and len(store.loads_of(table)) > 1
    ]:
        store.apply(None, _compact_tables, tables_to_compact, counted)
    report_rows = []
    for table, counts in zip(tables, counts_before, strict=True):
        archive_stale_files(store, table)
        report_rows.append(
            (table.name, *counts, *_count_files_and_rows(store, table, counted))
        )
        log.info(
            "%s had %d files with %d rows and has %d files with %d rows",
            *report_rows[-1],
        )
    return create_small_df(spark, report_rows, _REPORT_SCHEMA)


def archive_stale_files(store: LoadStore, table: Table) -> None:
    """Move the output of superseded and uncommitted loads to ``retired/<table>``."""
    spark = store.spark
    folder = store.warehouse.path(table.name)
    active_partitions = {f"{LOAD_NO}={number}" for number in store.loads_of(table)}
    archive_path = store.warehouse.path(f"{RETIRED}/{table.name}/{uuid.uuid4().hex}")
    for name in files.list_names(spark, folder):
        if name.startswith(f"{LOAD_NO}=") and name not in active_partitions:
            files.move(spark, f"{folder}/{name}", f"{archive_path}/{name}")


def read_all_data_files(store: LoadStore, table: Table) -> DataFrame:
    """Read every data file in a table's folder, ignoring the ledger as an external reader would."""
    if not store.warehouse.exists(table.name):
        return store.read(table)
    return store.warehouse.read(table.name, table.columns).select(*table.columns.names)


def _compact_tables(load: Load, tables: list[Table], counted: _RowCounts) -> None:
    for table in tables:
        current_df = load.store.read(table)
        compacted_df = load.replace(table, load.store.loads_of(table), current_df)
        fingerprint = compute_table_fingerprint(compacted_df)
        if fingerprint != compute_table_fingerprint(current_df):
            raise QualityGateFailed(f"folding {table.name} changed its rows")
        counted[frozenset(compacted_df.inputFiles())] = row_count_from_fingerprint(
            fingerprint
        )


def _count_files_and_rows(
    store: LoadStore, table: Table, counted: _RowCounts
) -> tuple[int, int]:
    df = read_all_data_files(store, table)
    paths = frozenset(df.inputFiles())
    if paths not in counted:
        counted[paths] = df.count()
    return len(paths), counted[paths]

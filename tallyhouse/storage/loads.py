"""Incrementally loaded Parquet tables with exactly-once semantics.

A load writes to ``<table>/load_no=<n>`` in any number of tables, then commits by appending one
ledger entry. Readers see only committed loads, so each load is atomic. A failed load is overwritten
by the next attempt, and replaying a committed load is a no-op.

A store supports one writer at a time.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import timedelta
from functools import cached_property
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.operators.dedupe import version_window, get_latest_versions
from tallyhouse.session import SHUFFLE_PARTITIONS, default_settings, parallelism
from tallyhouse.sources.literals import create_empty_df
from tallyhouse.storage import files
from tallyhouse.storage.buckets import read_buckets, write_buckets
from tallyhouse.storage.ledger import Ledger
from tallyhouse.storage.warehouse import Warehouse, materialize, temporary_scratch

log = logging.getLogger(__name__)

# An upsert writes only the changed rows. At this many change sets, the newer ones are compacted.
MAX_CHANGE_SETS = 16
# Compact this many consecutive appends into one if their total size is within this limit.
MAX_SMALL_APPENDS = 16
SMALL_APPENDS_BYTES = 256 * 2**20
# Tables above this size are never shuffled; unbucketed ones are rewritten with bucketing.
SMALL_TABLE_BYTES = 128 * 2**20

LOAD_NO = "load_no"

# Callback that processes the rows of one load or micro-batch.
Step = Callable[["Load", DataFrame], object]


@dataclass(frozen=True)
class Table:
    """A table definition: upserted with one row per key if it has ``keys``, otherwise append-only.

    An upsert adds to the ``summed`` columns and takes the maximum of the ``largest`` columns,
    ignoring nulls. The ``kept`` columns retain their first stored value, and all others are
    overwritten, even with null. ``found_by`` lists the lookup columns, which default to the keys;
    ``unique`` declares that they uniquely identify a row.

    Set ``large`` for a table that grows with the input. It is bucketed from its first load, which
    avoids a full rewrite later.
    """

    name: str
    schema: str
    keys: Sequence[str] = ()
    summed: Sequence[str] = ()
    largest: Sequence[str] = ()
    kept: Sequence[str] = ()
    found_by: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    unique: bool = False
    large: bool = False

    @cached_property
    def columns(self) -> StructType:
        """The parsed schema."""
        return StructType.fromDDL(self.schema)

    @property
    def bucket_keys(self) -> list[str]:
        return list(self.found_by or self.keys)

    @property
    def has_even_buckets(self) -> bool:
        return self.unique or not self.found_by

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select, order and cast columns to match the table schema. Missing columns are an error."""
        return rows.selectExpr(*self.columns.names).to(self.columns)


class LoadStore:
    """A warehouse subfolder whose tables share one ledger, which is read when the store is opened.

    ``memory`` is the retention period: how long after a row arrives loads must still recognise it.
    It is unlimited by default.
    """

    def __init__(self, parent: Warehouse, name: str, memory: timedelta | None = None):
        self.spark = parent.spark
        self.warehouse = Warehouse(self.spark, parent.path(name))
        self.memory = memory
        self.ledger = Ledger(self.spark, self.warehouse.path("ledger"))

    @property
    def marks(self) -> dict[str, Any]:
        """State saved for later loads. ``last_name`` is the highest load name committed so far."""
        return self.ledger.latest.get("marks", {})

    @property
    def contents(self) -> dict[str, dict[str, Any]]:
        """Metadata by table name: the ``table`` definition, active ``loads`` and ``buckets``."""
        return self.ledger.latest.get("contents", {})

    def has_finished(self, name: str) -> bool:
        """Return whether the named load is committed. Only out-of-order names scan the ledger."""
        if name >= (max_load_name := self.marks.get("last_name", "")):
            return name == max_load_name
        return (
            not self.ledger.entries("name string")
            .filter(F.col("name") == name)
            .isEmpty()
        )

    def apply(
        self, name: str | None, step: Callable[..., object], *inputs: Any
    ) -> bool:
        """Run ``step(load, *inputs)`` as the named load. Return False if it was already committed.

        An unnamed load modifies the stored data and can be rerun any number of times.
        """
        if name and self.has_finished(name):
            log.info("load %s has finished before and is skipped", name)
            return False
        load = Load(self, name)
        shuffle_conf = {SHUFFLE_PARTITIONS: str(parallelism(self.spark))}
        with temporary_scratch(self.spark), default_settings(self.spark, shuffle_conf):
            step(load, *inputs)
        load.mark(last_name=max(name or "", self.marks.get("last_name", "")))
        state = {
            "contents": self.contents | load.written,
            "marks": self.marks | load.marks,
        }
        self.ledger.add(name=name, figures=load.figures, **state)
        log.info("load %s finished: %s", name or load.number, load.figures)
        return True

    def loads_of(self, table: Table) -> list[int]:
        """Return the table's active load numbers."""
        return self.contents.get(table.name, {}).get("loads", [])

    def buckets_of(self, table: Table) -> int:
        """Return the table's bucket count, or 0 if it is not bucketed yet."""
        return self.contents.get(table.name, {}).get("buckets", 0)

    def read(
        self,
        table: Table,
        near: DataFrame | None = None,
        join_condition: Column | None = None,
    ) -> DataFrame:
        """Read the table as of the last committed load.

        ``near`` holds the bucket key values to look up, and ``join_condition`` optionally relates
        its other columns to the table's. Filtering is best-effort: unmatched rows may be omitted.
        """
        loads = self.loads_of(table)
        return _resolve_current_rows(
            table, loads, self.versions(table, loads, near, join_condition)
        )

    def versions(
        self,
        table: Table,
        loads: Sequence[int],
        near: DataFrame | None = None,
        join_condition: Column | None = None,
        buckets: int = 0,
    ) -> DataFrame:
        """Read the current and superseded row versions written by ``loads``, with their ``load_no``.

        Only an in-progress load needs to pass ``buckets``, as the ledger may not record it yet.
        """
        schema = StructType([*table.columns, StructField(LOAD_NO, LongType())])
        if not loads:
            return create_empty_df(self.spark, schema)
        buckets = buckets or self.buckets_of(table)
        if buckets and near is not None and self._is_worth_matching(table, loads):
            return _with_load_no(
                _filter_matching_rows(
                    table, self._by_bucket(table, loads, buckets), near, join_condition
                )
            )
        needs_key_partitioning = near is not None or (table.keys and len(loads) > 1)
        if buckets and table.has_even_buckets and needs_key_partitioning:
            return _with_load_no(self._by_bucket(table, loads, buckets))
        reader = self.spark.read.schema(schema).option(
            "basePath", self.warehouse.path(table.name)
        )
        return reader.parquet(*(self.folder(table, number) for number in loads)).to(
            schema
        )

    def exceed(self, table: Table, loads: Sequence[int], limit: int) -> bool:
        """Return whether ``loads`` wrote more than ``limit`` bytes to the table in total."""
        return files.exceed(
            self.spark, (self.folder(table, number) for number in loads), limit
        )

    def figures(self, schema: str) -> DataFrame:
        """Return the metrics declared in ``schema``, one row per named load, oldest first."""
        entries_df = self.ledger.entries(f"name string, figures struct<{schema}>")
        return entries_df.dropna(subset="name").orderBy("number").select("figures.*")

    def folder(self, table: Table, number: int | str) -> str:
        """Return the table's partition path for the given load."""
        return self.warehouse.path(f"{table.name}/{LOAD_NO}={number}")

    def _is_worth_matching(self, table: Table, loads: Sequence[int]) -> bool:
        """Return whether to filter by key. A full scan is cheaper for small, unique-key tables."""
        return not table.has_even_buckets or self.exceed(
            table, loads, SMALL_TABLE_BYTES
        )

    def _by_bucket(self, table: Table, loads: Sequence[int], buckets: int) -> DataFrame:
        """Read by bucket to co-locate each key's versions without a shuffle, and add ``_file``."""
        folder_glob = self.folder(table, f"{{{','.join(map(str, loads))}}}")
        stored = read_buckets(
            self.spark, folder_glob, table.schema, table.bucket_keys, buckets
        )
        return stored.withColumn("_file", F.col("_metadata.file_path"))


class Load:
    """An in-progress load. It writes each table at most once; writes become visible on commit."""

    def __init__(self, store: LoadStore, name: str | None):
        self.store = store
        self.name = name
        self.number = store.ledger.length + 1
        self.written: dict[str, dict[str, Any]] = {}
        self.figures: dict[str, Any] = {}
        self.marks: dict[str, Any] = {}

    def report(self, **figures: Any) -> None:
        """Record metrics to be logged and stored in the ledger."""
        self.figures.update(figures)

    def mark(self, **marks: Any) -> None:
        """Save state for later loads. Each value persists until a load overwrites it."""
        self.marks.update(marks)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows to a table and return them as written.

        Earlier small loads may be compacted into this one, so that a stream does not accumulate
        a folder per micro-batch.
        """
        store = self.store
        loads_to_compact = self.store.loads_of(table)
        if not (needs_bucketing := self._is_outgrown(table)):
            loads_to_compact = loads_to_compact[-MAX_SMALL_APPENDS:]
            if len(loads_to_compact) < MAX_SMALL_APPENDS or store.exceed(
                table, loads_to_compact, SMALL_APPENDS_BYTES
            ):
                return self.replace(table, [], rows)
        new_df = materialize(table.conform(rows))
        combined_df = new_df.unionByName(
            store.versions(table, loads_to_compact).drop(LOAD_NO)
        )
        if not needs_bucketing and not store.buckets_of(table):
            combined_df = combined_df.hint("rebalance", *table.partition_by)
        self.replace(table, loads_to_compact, combined_df)
        return new_df

    def replace(
        self, table: Table, loads: Sequence[int], rows: DataFrame, **options: str | int
    ) -> DataFrame:
        """Supersede the table's data from ``loads`` with ``rows``, and return them as written."""
        if table.name in self.written:
            raise ValueError(f"load {self.name} has written {table.name} already")
        retained_loads = [
            number for number in self.store.loads_of(table) if number not in loads
        ]
        buckets = self.store.buckets_of(table)
        if (
            not retained_loads
            and not buckets
            and (table.large or self._is_outgrown(table))
        ):
            buckets = int(self.store.spark.conf.get(SHUFFLE_PARTITIONS))
        entry = {
            "table": asdict(table),
            "loads": [*retained_loads, self.number],
            "buckets": buckets,
        }
        self.written[table.name] = entry
        partition = f"{table.name}/{LOAD_NO}={self.number}"
        warehouse = self.store.warehouse
        if not buckets:
            return warehouse.replace(
                partition, table.conform(rows), table.partition_by, **options
            )
        keys = table.bucket_keys
        unique = table.has_even_buckets
        write_buckets(
            table.conform(rows), warehouse.path(partition), keys, buckets, unique=unique
        )
        return warehouse.read(partition, table.columns)

    def upsert(
        self, table: Table, rows: DataFrame, source: DataFrame | None = None
    ) -> DataFrame:
        """Upsert one row per key using null-safe key matching, and return the rows written.

        If ``rows`` is expensive to compute, pass a cheaper ``source`` that contains its keys.
        """
        store = self.store
        existing_loads = self.store.loads_of(table)
        changes_df = table.conform(rows).withColumn(LOAD_NO, F.lit(self.number))
        if existing_loads and (table.summed or table.largest or table.kept):
            lookup_df = (rows if source is None else source).select(*table.bucket_keys)
            changes_df = self._continued(
                table, changes_df, store.versions(table, existing_loads, lookup_df)
            )
        loads_to_compact = (
            existing_loads
            if self._is_outgrown(table)
            else _select_loads_to_compact(existing_loads, self.number)
        )
        if not loads_to_compact:
            return self.replace(table, [], changes_df)
        combined_df = changes_df.unionByName(store.versions(table, loads_to_compact))
        return self.replace(
            table,
            loads_to_compact,
            get_latest_versions(combined_df, table.keys, LOAD_NO),
        )

    def outcome(
        self,
        table: Table,
        near: DataFrame | None = None,
        join_condition: Column | None = None,
    ) -> DataFrame:
        """Read a table written by this load as it will appear after the load commits."""
        loads, buckets = (
            self.written[table.name][field] for field in ("loads", "buckets")
        )
        return _resolve_current_rows(
            table,
            loads,
            self.store.versions(table, loads, near, join_condition, buckets),
        )

    def _is_outgrown(self, table: Table) -> bool:
        if self.store.buckets_of(table) or not table.bucket_keys:
            return False
        return self.store.exceed(table, self.store.loads_of(table), SMALL_TABLE_BYTES)

    def _continued(
        self, table: Table, changes_df: DataFrame, stored: DataFrame
    ) -> DataFrame:
        """Merge the stored ``summed``, ``largest`` and ``kept`` values into the changed rows."""
        history_window = version_window(table.keys, LOAD_NO)
        merge_exprs = {name: F.first(name).over(history_window) for name in table.kept}
        merge_exprs |= {
            name: F.max(name).over(history_window) for name in table.largest
        }
        for name in table.summed:
            new = F.col(name)
            old = F.lag(name).over(history_window)
            merge_exprs[name] = F.coalesce(new + old, new, old)
        existing_df = stored.select(*table.keys, *merge_exprs, LOAD_NO)
        if table.has_even_buckets and (buckets := self.store.buckets_of(table)):
            # A union preserves co-partitioning, and Spark skips a redundant repartition.
            changes_df, existing_df = (
                df.repartition(buckets, *table.keys) for df in (changes_df, existing_df)
            )
        return (
            changes_df.unionByName(existing_df, allowMissingColumns=True)
            .withColumns(merge_exprs)
            .filter(F.col(LOAD_NO) == self.number)
        )


def _filter_matching_rows(
    table: Table, rows: DataFrame, near: DataFrame, join_condition: Column | None
) -> DataFrame:
    """Semi-join bucketed rows to ``near``, shuffling only ``near``. Keep rows with null keys."""
    keys = table.bucket_keys
    lookup_df = near.distinct().withColumnsRenamed(
        {key: f"_near_{key}" for key in keys}
    )
    conditions = [F.col(key) == F.col(f"_near_{key}") for key in keys]
    conditions += [] if join_condition is None else [join_condition]
    matched_df = rows.join(lookup_df.hint("shuffle_hash"), conditions, "left_semi")
    return matched_df.unionByName(
        rows.filter(" OR ".join(f"{key} IS NULL" for key in keys))
    )


def _with_load_no(rows: DataFrame) -> DataFrame:
    number = F.substring_index(F.substring_index("_file", f"/{LOAD_NO}=", -1), "/", 1)
    return rows.withColumn(LOAD_NO, number.cast("long")).drop("_file")


def _select_loads_to_compact(loads: list[int], number: int) -> list[int]:
    """Select the change sets to compact.

    A change set becomes eligible once its age reaches the number of loads it spans, so older rows
    are rewritten less and less often.
    """
    if len(loads) < MAX_CHANGE_SETS:
        return []
    eligible_loads = (
        current
        for previous, current in pairwise([0, *loads])
        if current - previous <= number - current
    )
    return loads[loads.index(next(eligible_loads, loads[-1])) :]


def _resolve_current_rows(
    table: Table, loads: Sequence[int], versions_df: DataFrame
) -> DataFrame:
    if table.keys and len(loads) > 1:
        versions_df = get_latest_versions(versions_df, table.keys, LOAD_NO)
    return versions_df.drop(LOAD_NO)

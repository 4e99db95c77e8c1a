"""Run streaming queries with exactly-once guarantees across interruptions and restarts."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tallyhouse.session import SHUFFLE_PARTITIONS, default_settings, parallelism
from tallyhouse.sources.literals import create_empty_df
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.storage import files
from tallyhouse.storage.loads import LoadStore, Step, Table
from tallyhouse.storage.warehouse import Warehouse

# RocksDB keeps state on disk rather than on the heap. Each batch checkpoints only its changes and
# skips the extra lookup per key needed to track the state row count.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No output here waits for a watermark, so state eviction can wait for the next non-empty batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class StreamConfig:
    """Output, source and checkpoint configuration for a streaming query.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped; otherwise it
    processes the available files and exits. ``max_files`` caps each micro-batch, oldest first.

    IDs are retained for deduplication for at least ``memory_days`` after arrival, regardless of
    stream downtime. By default they are retained indefinitely, which is exact but means each batch
    reads slightly more data than the last.
    """

    output: Warehouse
    source_dir: str
    progress_dir: str
    interval: str | None = None
    max_files: int | None = None
    memory_days: int | None = None

    def read(self, table: str) -> DataFrame:
        """Read the source directory as a Parquet stream with the table's declared schema."""
        return self._reader().schema(SCHEMAS[table]).parquet(self.source_dir)

    def read_text(self, line_separator: str | None = None) -> DataFrame:
        """Read the source directory as a stream of text lines."""
        return self._reader().text(self.source_dir, lineSep=line_separator)

    def start_appending(self, table: Table, df: DataFrame) -> StreamingQuery:
        """Append a stream to one table through Spark's exactly-once file sink."""
        self._require_own_progress(table.name, self.output.exists(table.name))
        writer = table.conform(df).writeStream.format("parquet")
        return self._start(
            table.name, writer.option("path", self.output.path(table.name))
        )

    def appended(self, table: Table) -> DataFrame:
        """Return the rows written so far by :meth:`start_appending`."""
        if not self.output.exists(table.name):
            return create_empty_df(self.output.spark, table.columns)
        return self.output.read(table.name, table.columns)

    def start_loading(self, name: str, df: DataFrame, step: Step) -> StreamingQuery:
        """Apply each micro-batch of a stream as one load of the named store."""
        store = self._resumed_store(name)

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not store.apply(f"batch-{batch_id:010d}", step, batch_df):
                # A retried batch that is already committed must still run to update Spark's state.
                batch_df.write.format("noop").mode("append").save()

        return self._start(name, df.writeStream.foreachBatch(apply_batch))

    def current(self, table: Table) -> DataFrame:
        """Read a table from the store of the same name, as of the last committed batch."""
        return self.store(table.name).read(table)

    def store(self, name: str) -> LoadStore:
        """Return the named store as of the last committed batch."""
        retention = (
            None if self.memory_days is None else timedelta(days=self.memory_days)
        )
        return LoadStore(self.output, name, retention)

    def _resumed_store(self, name: str) -> LoadStore:
        store = self.store(name)
        self._require_own_progress(name, bool(store.ledger.length))
        return store

    def _require_own_progress(self, name: str, has_output: bool) -> None:
        """Raise if output exists but its checkpoint is missing.

        A new checkpoint would reset batch IDs, so new batches would be skipped as already written.
        """
        if has_output and not files.exists(
            self.output.spark, f"{self.progress_dir}/{name}"
        ):
            raise ValueError(
                f"{self.output.path(name)} was written with another progress folder"
            )

    def _reader(self) -> DataStreamReader:
        # By default Spark would ignore a delayed file that is a week older than the newest one.
        options = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
        if self.max_files:
            options["maxFilesPerTrigger"] = str(self.max_files)
        return self.output.spark.readStream.options(**options)

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        spark = self.output.spark
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{self.progress_dir}/{name}")
        settings = {
            **_STATE_STORE_DEFAULTS,
            SHUFFLE_PARTITIONS: str(parallelism(spark)),
        }
        with default_settings(spark, settings):
            return writer.trigger(**trigger).start()


def await_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate and raise its error, if any. An interrupt stops the query."""
    try:
        query.awaitTermination()
    finally:
        query.stop()

"""Medallion layers built from a stream of raw events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import to_zoned_timestamp, batch_time
from tallyhouse.operators.reuse import run_concurrently
from tallyhouse.plans.incremental import bronze, silver
from tallyhouse.plans.incremental.gold import USER_TOTALS
from tallyhouse.plans.medallion import gold, layers
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.storage.loads import Load, Step, Table
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.dedupe import start_deduplicated_append
from tallyhouse.streaming.runtime import StreamConfig, await_termination

BRONZE = Table(
    "streamed_bronze",
    f"{SCHEMAS['raw_events']}, ingested_at timestamp_ntz, job_version string",
)
SILVER = Table(
    "streamed_silver",
    silver.ARRIVAL_SCHEMA,
    found_by=("event_id",),
    unique=True,
    large=True,
)
ACCEPTED = Table("accepted", silver.ARRIVAL_SCHEMA)

SPLIT_STORE = "screened"
LAYERS_STORE = "streamed_layers"


def start_bronze(setup: StreamConfig) -> StreamingQuery:
    """Append every input row to bronze as is, adding audit columns."""
    audit_cols = {"ingested_at": batch_time(), "job_version": F.lit(layers.JOB_VERSION)}
    return setup.start_appending(
        BRONZE, setup.read("raw_events").withColumns(audit_cols)
    )


def start_quarantine_split(setup: StreamConfig) -> StreamingQuery:
    """Route rows to the accepted or quarantine table. Each batch commits to both atomically."""
    return setup.start_loading(
        SPLIT_STORE,
        layers.validate_events(setup.read("raw_events")),
        _split_valid_and_rejected,
    )


def start_silver(setup: StreamConfig) -> StreamingQuery:
    """Append deduplicated valid events to silver. Event IDs expire from state by arrival time."""
    valid_df = layers.select_valid_rows(setup.read("raw_events"))
    arrival_time = to_zoned_timestamp(F.col("arrived_at"))
    return start_deduplicated_append(setup, SILVER, valid_df, arrival_time)


def start_on_new_events(
    setup: StreamConfig, name: str, columns: list[str], step: Step
) -> StreamingQuery:
    """Deduplicate valid events, keeping the first arrival, and pass ``columns`` to ``step``."""
    seen_table = silver.seen_events(*columns)

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        step(load, silver.insert_new_events(load, batch_df, seen_table))

    # Select columns up front, since Spark can't push column pruning through foreachBatch.
    required_cols = dict.fromkeys(["event_id", *layers.ARRIVAL_ORDER, *columns])
    valid_df = layers.select_valid_rows(setup.read("raw_events")).select(*required_cols)
    return setup.start_loading(name, valid_df, process_batch)


def start_medallion(setup: StreamConfig) -> StreamingQuery:
    """Maintain bronze, quarantine, silver and gold users. Each batch commits to all atomically."""
    return setup.start_loading(LAYERS_STORE, setup.read("raw_events"), _refresh_layers)


def run_medallion_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    progress_dir: str,
    *,
    interval: str | None = None,
    max_files: int | None = None,
    memory_days: int | None = None,
) -> DataFrame:
    """Run :func:`start_medallion` until it has caught up or is stopped; return the gold users."""
    warehouse = Warehouse(spark, output_dir)
    setup = StreamConfig(
        warehouse, source_dir, progress_dir, interval, max_files, memory_days
    )
    await_termination(start_medallion(setup))
    return gold_users(setup)


def gold_users(setup: StreamConfig) -> DataFrame:
    """Return the gold user table as of the last batch committed by :func:`start_medallion`."""
    return gold.buyers(setup.store(LAYERS_STORE).read(USER_TOTALS))


def _split_valid_and_rejected(load: Load, screened: DataFrame) -> None:
    run_concurrently(
        load.store.spark,
        lambda: load.append(ACCEPTED, layers.accepted(screened)),
        lambda: silver.quarantine_invalid(load, screened),
    )


def _refresh_layers(load: Load, raw: DataFrame) -> None:
    audit_stamp = layers.Stamp.of()
    new_events_df = silver.merge_events(
        load, bronze.append_events(load, raw, audit_stamp), audit_stamp
    )
    load.upsert(USER_TOTALS, gold.user_totals(new_events_df), source=new_events_df)

"""Update all event layers on any schedule, loading the rows that arrived since the previous run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reuse import run_concurrently
from tallyhouse.plans.incremental import bronze, feed, silver
from tallyhouse.plans.incremental.gold import PRODUCT_TOTALS, USER_TOTALS
from tallyhouse.plans.medallion import gold
from tallyhouse.plans.medallion.flow import MIN_SILVER_ROWS
from tallyhouse.plans.medallion.layers import JOB_VERSION, Stamp
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.loads import Load, LoadStore, Table
from tallyhouse.storage.warehouse import Warehouse

STORE = "scheduled_layers"

# Reporting tables derived from the running totals.
USER_SUMMARY = Table("gold_user_summary", USER_TOTALS.schema, keys=("user_id",))
PRODUCT_PERFORMANCE = Table(
    "gold_product_performance",
    f"product string, total_revenue {TOTAL_TYPE}, order_count bigint, avg_price double",
    keys=("product",),
)
WITHDRAWN_FILES = Table(
    "withdrawn_files", "source_file string, withdrawn_at timestamp_ntz"
)

_RUN_METRICS_SCHEMA = (
    "as_of timestamp_ntz, job_version string, duplicate_rows bigint, passed_gate boolean, "
    "gold_users bigint, net_spend double, gold_products bigint, total_revenue double"
)


def run_scheduled(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: datetime | str | None = None,
    version: str = JOB_VERSION,
    *,
    min_rows: int = MIN_SILVER_ROWS,
) -> DataFrame:
    """Load new arrivals up to ``as_of`` (default: now) into all layers and return metrics per run.

    Bronze, quarantine and silver rows record ``as_of`` and ``version`` in audit columns. Gold stays
    empty until silver has ``min_rows`` rows. Repeating a completed run is a no-op, but raises
    ``ValueError`` if its input rows have changed.
    """
    store = LoadStore(Warehouse(spark, output_dir), STORE)
    stamp = Stamp.of(as_of, version)
    raw = read_table(spark, data_dir, "raw_events")
    load_name = stamp.as_of.isoformat()
    months = feed.find_pending_months(store, raw, stamp.as_of)
    if months and store.has_finished(load_name):
        raise ValueError(
            f"the run as of {load_name} has finished without some rows now offered to it"
        )
    feed.load_months(
        store,
        raw,
        months,
        lambda *args: _run_scheduled_load(*args, stamp, min_rows),
        load_name,
    )
    return reconcile_runs(store)


def reconcile_runs(store: LoadStore) -> DataFrame:
    """Return each run's stored row counts, duplicate count and post-run gold metrics."""
    runs = store.figures(_RUN_METRICS_SCHEMA)
    for table, timestamp_col, count_col in (
        (bronze.BRONZE, "ingested_at", "bronze_rows"),
        (silver.QUARANTINE, "quarantined_at", "quarantined_rows"),
        (silver.SILVER, "cleaned_at", "silver_rows"),
    ):
        counts = (
            store.read(table)
            .groupBy(F.col(timestamp_col).alias("as_of"), "job_version")
            .count()
        )
        runs = runs.join(counts, ["as_of", "job_version"], "left")
        runs = runs.withColumn(count_col, F.zeroifnull("count")).drop("count")
    return runs.orderBy("as_of")


def _run_scheduled_load(
    load: Load, raw: DataFrame, stamp: Stamp, min_rows: int
) -> None:
    store = load.store
    ingested = bronze.append_events(load, raw, stamp)
    if store.loads_of(WITHDRAWN_FILES):
        withdrawn_files = store.read(WITHDRAWN_FILES).select("source_file")
        ingested = lookup_join(ingested, withdrawn_files, ["source_file"], "left_anti")
        input_count = ingested.count()
        load.report(
            withdrawn_rows=load.figures["offered_rows"] - input_count,
            offered_rows=input_count,
        )
    new_events = silver.merge_events(load, ingested, stamp)
    passed_gate = bool(store.loads_of(USER_TOTALS))
    if not passed_gate:
        # Include the few earlier events that the row count quality gate has kept out of gold.
        new_events = new_events.unionByName(store.read(silver.SILVER))
        passed_gate = (
            load.figures["inserted_rows"] >= min_rows or new_events.count() >= min_rows
        )
    load.report(
        as_of=stamp.as_of.isoformat(),
        job_version=stamp.version,
        passed_gate=passed_gate,
    )
    load.report(gold_users=0, net_spend=0.0, gold_products=0, total_revenue=0.0)
    if passed_gate:
        run_concurrently(
            store.spark,
            lambda: _upsert_user_summary(load, new_events),
            lambda: _upsert_product_performance(load, new_events),
        )


def _upsert_user_summary(load: Load, new_events: DataFrame) -> None:
    updated_totals = load.upsert(
        USER_TOTALS, gold.user_totals(new_events), source=new_events
    )
    load.upsert(USER_SUMMARY, gold.buyers(updated_totals))
    _report_table_metrics(load, USER_SUMMARY, "gold_users", "net_spend")


def _upsert_product_performance(load: Load, new_events: DataFrame) -> None:
    increments = gold.product_totals(new_events).withColumn(
        "last_load", F.lit(load.name)
    )
    updated_totals = load.upsert(PRODUCT_TOTALS, increments, source=new_events)
    load.upsert(PRODUCT_PERFORMANCE, gold.compute_product_performance(updated_totals))
    _report_table_metrics(load, PRODUCT_PERFORMANCE, "gold_products", "total_revenue")


def _report_table_metrics(
    load: Load, table: Table, count_metric: str, amount_col: str
) -> None:
    total = F.zeroifnull(F.sum(amount_col)).cast("double").alias(amount_col)
    load.report(
        **load.outcome(table)
        .agg(F.count("*").alias(count_metric), total)
        .first()
        .asDict()
    )

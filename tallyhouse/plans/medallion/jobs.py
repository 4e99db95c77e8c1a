"""Entry points that build and audit the medallion layers from ``raw_events``."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.columns import cast_money_to_double
from tallyhouse.plans.medallion import audits, flow, gold, layers
from tallyhouse.plans.medallion.layers import Stamp
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def medallion_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime | str | None = None,
    version: str = layers.JOB_VERSION,
    min_rows: int = flow.MIN_SILVER_ROWS,
    by_day: bool = False,
) -> DataFrame:
    """Build bronze, quarantine, silver and gold from raw events and reconcile the row counts.

    Fails before any gold table is written if silver has fewer than ``min_rows`` rows. Returns one
    row per layer; bronze equals quarantine plus duplicates plus silver. ``by_day`` partitions
    silver by event date. ``version`` and ``as_of`` populate the layers' audit columns; ``as_of``
    defaults to the current time.
    """
    raw_df = read_table(spark, data_dir, "raw_events")
    warehouse = Warehouse(spark, output_dir)
    catalogue = read_table(spark, data_dir, "product_catalogue")
    stamp = Stamp.of(as_of, version)
    report = flow.run_medallion(
        warehouse, raw_df, catalogue, stamp, min_rows=min_rows, by_day=by_day
    )
    return cast_money_to_double(report)


def bronze_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime | str | None = None,
    version: str = layers.JOB_VERSION,
) -> DataFrame:
    """Ingest raw events unchanged, with audit columns, so that downstream layers can be rebuilt."""
    raw_df = read_table(spark, data_dir, "raw_events")
    return flow.write_bronze(
        Warehouse(spark, output_dir), raw_df, Stamp.of(as_of, version)
    )


def quarantine_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each rejected event with its raw values and the first validation rule it failed."""
    raw_df = read_table(spark, data_dir, "raw_events")
    quarantine = flow.write_quarantine(Warehouse(spark, output_dir), raw_df, Stamp.of())
    return quarantine.drop("arrived_at", "job_version")


def silver_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    by_day: bool = False,
) -> DataFrame:
    """Write typed, valid events to silver, deduplicated to the earliest arrival of each event.

    ``by_day`` partitions the table by event date.
    """
    stamp = Stamp.of()
    bronze = stamp.on(read_table(spark, data_dir, "raw_events"), "ingested_at")
    silver = flow.write_silver(
        Warehouse(spark, output_dir), bronze, stamp, by_day=by_day
    )
    return cast_money_to_double(
        silver.select(*layers.SOURCE_COLUMNS, "arrival_id", "source_file")
    )


def gold_user_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write purchases, refunds and net spend per buyer; return them by descending net spend."""
    silver = layers.clean_events(read_table(spark, data_dir, "raw_events"))
    users = flow.write_gold_users(Warehouse(spark, output_dir), silver)
    return cast_money_to_double(users).orderBy(F.desc("net_spend"), "user_id")


def gold_product_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write revenue, orders and average price per product; return them by descending revenue."""
    silver = layers.clean_events(read_table(spark, data_dir, "raw_events"))
    products = flow.write_gold_products(Warehouse(spark, output_dir), silver)
    return cast_money_to_double(products).orderBy(F.desc("total_revenue"), "product")


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich cleaned events with catalogue category and brand, dropping unmatched events."""
    silver = layers.clean_events(read_table(spark, data_dir, "raw_events"))
    return cast_money_to_double(
        gold.enriched(silver, read_table(spark, data_dir, "product_catalogue"))
    )


def duplicate_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicates dropped per event and how many conflict with the retained row."""
    return audits.build_duplicate_log(read_table(spark, data_dir, "raw_events"))


def load_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per source file: quarantined by reason, duplicate and retained."""
    return audits.reconcile_by_file(read_table(spark, data_dir, "raw_events"))


def event_fault_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw events per combination of data quality issues to help prioritize fixes."""
    return audits.profile_quality_issues(read_table(spark, data_dir, "raw_events"))


def arrival_delay_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    allowances_hours: Sequence[int] = (0, 1, 24, 168, 720),
) -> DataFrame:
    """Profile arrival delays to help choose the allowed lateness for batch loads and streams."""
    raw_df = read_table(spark, data_dir, "raw_events")
    return cast_money_to_double(audits.profile_arrival_delays(raw_df, allowances_hours))


def quality_gate_by_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_events: int = flow.MIN_SILVER_ROWS,
) -> DataFrame:
    """Publish only the files that have at least ``min_events`` distinct valid events.

    The ``held_files`` table reports each failing file with its expected and actual count.
    """
    raw_df = read_table(spark, data_dir, "raw_events")
    warehouse = Warehouse(spark, output_dir)
    gate_results = warehouse.replace(
        "file_verdicts", audits.file_verdicts(raw_df, min_events)
    )
    failures = gate_results.filter(~F.col("passed")).select(
        "source_file",
        F.lit(min_events).alias("expected_events"),
        F.col("valid_events").alias("actual_events"),
    )
    held_files = warehouse.replace("held_files", failures)
    if held_count := held_files.count():
        log.warning(
            "%d files are held back, see %s", held_count, warehouse.path("held_files")
        )
    published_df = warehouse.replace(
        "published_events", audits.select_publishable_events(raw_df, held_files)
    )
    published_counts = published_df.groupBy("source_file").agg(
        F.count("*").alias("published_rows")
    )
    return gate_results.join(published_counts, "source_file", "left").fillna(
        0, ["published_rows"]
    )

"""Entry points that incrementally load ``raw_events`` into stored tables.

When rerun with the same ``output_dir``, each job resumes after its last completed load.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.operators.columns import cast_money_to_double
from tallyhouse.operators.reuse import run_concurrently
from tallyhouse.plans.incremental import (
    bronze,
    feed,
    gold,
    repair,
    rollback,
    schedule,
    silver,
)
from tallyhouse.plans.medallion.gold import compute_product_performance
from tallyhouse.plans.medallion.layers import Stamp
from tallyhouse.sources.literals import create_small_df
from tallyhouse.sources.tables import read_table
from tallyhouse.storage import upkeep
from tallyhouse.storage.loads import Load, LoadStore
from tallyhouse.storage.warehouse import Warehouse


def bronze_monthly_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each month's arrivals to bronze exactly once and summarize bronze by source file."""
    store = LoadStore(Warehouse(spark, output_dir), "bronze_loads")
    feed.load_pending_by_month(
        store, read_table(spark, data_dir, "raw_events"), bronze.append_events
    )
    return bronze.summarize_by_file(store.read(bronze.BRONZE))


def bronze_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_rows: int = 1_000_000,
) -> DataFrame:
    """Store bronze in daily files, then compact each month into as few files as possible."""
    store = LoadStore(Warehouse(spark, output_dir), "compacted_bronze")
    feed.load_all_pending(
        store, read_table(spark, data_dir, "raw_events"), bronze.append_daily_files
    )
    bronze.compact(store, max_rows)
    monthly_summary = bronze.summarize_by_month(store.read(bronze.BRONZE))
    return monthly_summary.join(bronze.compacted_files(store), "arrival_month")


def silver_incremental_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each month into the silver table, inserting only new events."""
    store = LoadStore(Warehouse(spark, output_dir), "merged_silver")
    feed.load_pending_by_month(
        store, read_table(spark, data_dir, "raw_events"), silver.merge_events
    )
    load_month = F.col("load_name").alias("load_month")
    return cast_money_to_double(
        store.read(silver.SILVER).select(*silver.EVENT_COLUMNS, load_month)
    )


def silver_correction_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the current state of each event, overwriting it on each valid redelivery."""
    store = LoadStore(Warehouse(spark, output_dir), "corrected_silver")
    feed.load_pending_by_month(
        store, read_table(spark, data_dir, "raw_events"), silver.upsert_corrections
    )
    return cast_money_to_double(
        store.read(silver.CURRENT_EVENTS).drop("first_load_no", "last_load_no")
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair quarantined events, merge the recovered ones into silver and report each outcome."""
    store = LoadStore(Warehouse(spark, output_dir), "repaired_silver")
    feed.load_all_pending(
        store, read_table(spark, data_dir, "raw_events"), silver.merge_events
    )
    store.apply(None, repair.replay_quarantine)
    return cast_money_to_double(store.read(repair.OUTCOMES))


def gold_product_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the gold product table with each month's new purchases."""
    store = LoadStore(Warehouse(spark, output_dir), "product_gold")
    feed.load_pending_by_month(
        store, read_table(spark, data_dir, "raw_events"), gold.upsert_products
    )
    products = cast_money_to_double(
        compute_product_performance(store.read(gold.PRODUCT_TOTALS))
    )
    return products.select(
        "product", "total_revenue", "order_count", "avg_price", "last_load"
    )


def gold_daily_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load daily totals for all but the last month, then restate only the days it affects."""
    store = LoadStore(Warehouse(spark, output_dir), "daily_gold")
    raw = read_table(spark, data_dir, "raw_events")
    months = feed.find_pending_months(store, raw)
    feed.load_months(store, raw, months[:-1], gold.restate_days)
    feed.load_months(store, raw, months[-1:], gold.restate_days)
    return cast_money_to_double(gold.daily_gold(store))


def medallion_scheduled_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    runs: Sequence[tuple[datetime | str, str]] = (),
) -> DataFrame:
    """Execute a series of scheduled incremental runs and return reconciliation metrics for each.

    ``runs`` holds ``(as_of, version)`` pairs. The default is three runs in mid-February 2025 and
    one on the next version that loads the remaining rows.
    """
    warehouse_dir = Warehouse(spark, output_dir).root
    runs = runs or [
        *(
            (as_of, "1.0.0")
            for as_of in ("2025-02-15", "2025-02-16", "2025-02-16 12:00")
        ),
        (max(datetime(2025, 5, 1), _get_latest_arrival_time(spark, data_dir)), "1.1.0"),
    ]
    for as_of, version in runs:
        run_metrics = schedule.run_scheduled(
            spark, data_dir, warehouse_dir, as_of, version
        )
    run_rows = enumerate((Stamp.of(as_of).as_of for as_of, _ in runs), start=1)
    numbered_runs = create_small_df(spark, run_rows, "run_no int, as_of timestamp_ntz")
    return numbered_runs.join(run_metrics, "as_of").select(
        *("run_no", "as_of", "job_version"),
        *("bronze_rows", "quarantined_rows", "duplicate_rows", "silver_rows"),
        *("gold_users", "net_spend", "gold_products", "total_revenue"),
    )


def medallion_file_rollback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source_files: Sequence[str] | None = None,
) -> DataFrame:
    """Load all layers, roll back source files from silver and gold, and return the impact per user.

    By default, the largest file of each month is rolled back.
    """
    warehouse_dir = Warehouse(spark, output_dir).root
    schedule.run_scheduled(
        spark,
        data_dir,
        warehouse_dir,
        _get_latest_arrival_time(spark, data_dir),
        min_rows=0,
    )
    if source_files is None:
        source_files = rollback.find_largest_file_per_month(
            read_table(spark, data_dir, "raw_events")
        )
    return cast_money_to_double(
        rollback.withdraw_files(spark, warehouse_dir, source_files)
    )


def stored_table_upkeep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load three tables, running table maintenance before and after the last month.

    Return metrics computed directly from the data files, as an external reader would see them.
    """
    warehouse = Warehouse(spark, output_dir)
    store_name = "kept_up"
    raw = read_table(spark, data_dir, "raw_events")
    months = feed.find_pending_months(LoadStore(warehouse, store_name), raw)
    for batch in (months[:-1], months[-1:]):
        for month in batch:
            feed.load_months(
                LoadStore(warehouse, store_name), raw, [month], _load_three_tables
            )
        upkeep.keep_up(spark, warehouse.root, store_name)
    store = LoadStore(warehouse, store_name)
    summaries = []
    for table, month, key, amount in (
        (bronze.BRONZE, "arrival_month", "arrival_id", F.lit(None)),
        (silver.CURRENT_EVENTS, "last_load", "event_id", F.col("amount")),
        (gold.PRODUCT_TOTALS, "last_load", "product", F.col("total_revenue")),
    ):
        group_cols = F.lit(table.name).alias("table_name"), F.col(month).alias(
            "load_month"
        )
        metrics = (
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct(key)).alias("key_count"),
            F.sum(amount.cast(TOTAL_TYPE)).alias("amount_total"),
        )
        summaries.append(
            upkeep.read_all_data_files(store, table).groupBy(*group_cols).agg(*metrics)
        )
    return cast_money_to_double(reduce(DataFrame.unionByName, summaries))


def _load_three_tables(load: Load, raw: DataFrame) -> None:
    # Read the month back from its bronze files, since filtering the input also scans other months.
    ingested = bronze.append_events(load, raw)
    run_concurrently(
        load.store.spark,
        lambda: silver.upsert_corrections(load, ingested),
        lambda: gold.upsert_products(load, ingested),
    )


def _get_latest_arrival_time(spark: SparkSession, data_dir: str) -> datetime:
    raw = read_table(spark, data_dir, "raw_events")
    return raw.agg(F.max("arrived_at")).first()[0] or datetime(1970, 1, 1)

"""Roll back source files delivered in error from the layers built by scheduled runs.

Bronze retains every row. A withdrawn event is restored if another file contains a duplicate of it,
so silver and gold match a rebuild from the remaining files.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.functions.times import month_start
from tallyhouse.operators.joins import equi_join, lookup_join
from tallyhouse.operators.reuse import run_concurrently
from tallyhouse.operators.top import top_per_group
from tallyhouse.plans.incremental import schedule
from tallyhouse.plans.incremental.bronze import BRONZE
from tallyhouse.plans.incremental.gold import PRODUCT_TOTALS, USER_TOTALS
from tallyhouse.plans.incremental.schedule import (
    PRODUCT_PERFORMANCE,
    USER_SUMMARY,
    WITHDRAWN_FILES,
)
from tallyhouse.plans.incremental.silver import SILVER
from tallyhouse.plans.medallion import gold, layers
from tallyhouse.sources.literals import create_small_df
from tallyhouse.storage.loads import LOAD_NO, Load, LoadStore, Table
from tallyhouse.storage.warehouse import Warehouse

WITHDRAWN_EVENTS = Table("withdrawn_events", f"{SILVER.schema}, from_load bigint")
RESTORED_EVENTS = Table("restored_events", SILVER.schema)
AFFECTED_USERS = Table(
    "affected_users",
    f"user_id string, withdrawn_events bigint, restored_events bigint, net_spend_before {TOTAL_TYPE}",
    keys=("user_id",),
    summed=("withdrawn_events", "restored_events"),
    kept=("net_spend_before",),
)


def withdraw_files(
    spark: SparkSession, output_dir: str, source_files: Sequence[str]
) -> DataFrame:
    """Roll back source files from silver and gold, and exclude them from later runs.

    All tables are updated atomically, and files already withdrawn are skipped. Return the result
    of :func:`summarize_user_impact`.
    """
    store = LoadStore(Warehouse(spark, output_dir), schedule.STORE)
    requested_files = create_small_df(
        spark, zip(sorted(set(source_files))), "source_file string"
    )
    pending_files = requested_files.join(
        store.read(WITHDRAWN_FILES), "source_file", "left_anti"
    )
    if not pending_files.isEmpty():
        store.apply(None, _roll_back_files, pending_files)
    return summarize_user_impact(store)


def summarize_user_impact(store: LoadStore) -> DataFrame:
    """Return withdrawn and restored event counts per user, with net spend before and after.

    Covers every user who has or had events in silver.
    """
    users = store.read(SILVER).select("user_id").distinct()
    spend_after = store.read(USER_SUMMARY).select(
        "user_id", F.col("net_spend").alias("net_spend_after")
    )
    combined = users.unionByName(store.read(AFFECTED_USERS), True).unionByName(
        spend_after, True
    )
    per_user = combined.groupBy("user_id").agg(
        *(F.max(name).alias(name) for name in combined.columns[1:])
    )
    spend_before = F.nvl2("withdrawn_events", "net_spend_before", "net_spend_after")
    count_cols = ["withdrawn_events", "restored_events"]
    return per_user.withColumn("net_spend_before", spend_before).fillna(0, count_cols)


def find_largest_file_per_month(raw: DataFrame) -> list[str]:
    """Return the file with the most rows per arrival month, breaking ties by ascending name."""
    row_counts = raw.groupBy(
        month_start(F.col("arrived_at")).alias("month"), "source_file"
    ).count()
    largest = top_per_group(row_counts, ["month"], [F.desc("count"), "source_file"], 1)
    return [row.source_file for row in largest.collect()]


def _roll_back_files(load: Load, named: DataFrame) -> None:
    store, stamp = load.store, layers.Stamp.of()
    files = load.append(WITHDRAWN_FILES, stamp.on(named, "withdrawn_at")).select(
        "source_file"
    )
    silver = store.versions(SILVER, store.loads_of(SILVER)).withColumnRenamed(
        LOAD_NO, "from_load"
    )
    withdrawn = load.append(
        WITHDRAWN_EVENTS, lookup_join(silver, files, ["source_file"], "left_semi")
    )

    excluded_files = files.unionByName(
        store.read(WITHDRAWN_FILES).select("source_file")
    )
    remaining = lookup_join(
        store.read(BRONZE), excluded_files, ["source_file"], "left_anti"
    )
    withdrawn_ids = withdrawn.select("event_id")
    duplicates = lookup_join(
        remaining, withdrawn_ids, ["event_id"], "left_semi", null_safe=True
    )
    replacements = stamp.on(layers.clean_events(duplicates), "cleaned_at")
    restored = load.append(
        RESTORED_EVENTS, replacements.withColumn("load_name", F.lit("rollback"))
    )

    # Rewrite only the loads that contained a withdrawn row.
    affected_loads = [
        load_no for (load_no,) in withdrawn.select("from_load").distinct().collect()
    ]
    retained = lookup_join(
        store.versions(SILVER, affected_loads), files, ["source_file"], "left_anti"
    )
    run_concurrently(
        store.spark,
        lambda: load.replace(
            SILVER, affected_loads, retained.drop(LOAD_NO).unionByName(restored)
        ),
        lambda: _upsert_affected_users(load, withdrawn, restored),
        lambda: store.loads_of(USER_TOTALS)
        and _restate_gold(load, withdrawn, restored),
    )


def _upsert_affected_users(
    load: Load, withdrawn: DataFrame, restored: DataFrame
) -> None:
    changes = withdrawn.select("user_id", F.lit(True).alias("out")).unionByName(
        restored.select("user_id", F.lit(False).alias("out"))
    )
    counts = changes.groupBy("user_id").agg(
        F.count_if("out").alias("withdrawn_events"),
        F.count_if(~F.col("out")).alias("restored_events"),
    )
    user_summary = load.store.read(USER_SUMMARY, near=changes.select("user_id"))
    spend_before = user_summary.select(
        "user_id", F.col("net_spend").alias("net_spend_before")
    )
    load.upsert(
        AFFECTED_USERS,
        equi_join(counts, spend_before, ["user_id"], "left"),
        source=changes,
    )


def _restate_gold(load: Load, withdrawn: DataFrame, restored: DataFrame) -> None:
    def adjust_totals(
        table: Table, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        reversals = aggregate(withdrawn).withColumns(
            {name: -F.col(name) for name in table.summed}
        )
        sums = (F.sum(name).alias(name) for name in table.summed)
        net_change = (
            reversals.unionByName(aggregate(restored)).groupBy(*table.keys).agg(*sums)
        )
        load.upsert(table, net_change.withColumn("last_load", F.lit("rollback")))
        return load.outcome(table)

    users = gold.buyers(adjust_totals(USER_TOTALS, gold.user_totals))
    sold_products = adjust_totals(PRODUCT_TOTALS, gold.product_totals).filter(
        "purchase_events > 0"
    )
    products = gold.compute_product_performance(sold_products)
    for table, df in ((USER_SUMMARY, users), (PRODUCT_PERFORMANCE, products)):
        load.replace(table, load.store.loads_of(table), df)

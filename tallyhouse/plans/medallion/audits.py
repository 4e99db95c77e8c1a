"""Event audits: reconciliation, duplicates, quality issues, delays and per-file quality gates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import safe_divide, sum_where
from tallyhouse.operators.aggregates import overall
from tallyhouse.operators.dedupe import deduplicate_by_key
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.quality import all_failed_rules
from tallyhouse.plans.medallion.layers import (
    ARRIVAL_ORDER,
    SOURCE_COLUMNS,
    clean_events,
    is_valid,
    validate_events,
    select_valid_rows,
)
from tallyhouse.storage.warehouse import materialize


def build_duplicate_log(events: DataFrame) -> DataFrame:
    """Report the retained arrival and the dropped and conflicting counts per duplicated event.

    Valid rows are first grouped by content into versions. Every row outside the earliest version
    conflicts with it, so no join back to the retained row is needed.
    """
    versions = (
        select_valid_rows(_find_duplicate_candidates(events))
        .groupBy(*SOURCE_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct(*ARRIVAL_ORDER)).alias("first"),
            F.max("arrived_at").alias("last"),
        )
    )
    return (
        versions.groupBy("event_id")
        .agg(
            F.min("first")["arrival_id"].alias("kept_arrival_id"),
            (F.sum("copies") - 1).alias("dropped_count"),
            (F.sum("copies") - F.min_by("copies", "first")).alias("conflicting_count"),
            F.max("last").alias("last_arrived_at"),
        )
        .filter(F.col("dropped_count") > 0)
    )


def reconcile_by_file(events: DataFrame) -> DataFrame:
    """Break down each source file's row count into rejections by reason, duplicates and silver."""
    bronze_outcomes = validate_events(events).select(
        "source_file", F.coalesce("rejection_reason", F.lit("valid")).alias("outcome")
    )
    silver_outcomes = clean_events(events).select(
        "source_file", F.lit("kept").alias("outcome")
    )
    outcome = F.col("outcome")
    silver_count = F.count_if(outcome == "kept")
    return (
        bronze_outcomes.unionByName(silver_outcomes)
        .groupBy("source_file")
        .agg(
            F.count_if(outcome != "kept").alias("bronze_rows"),
            F.count_if(outcome == "null_amount").alias("null_amount_rows"),
            F.count_if(outcome == "non_positive_amount").alias("non_positive_rows"),
            F.count_if(outcome == "invalid_timestamp").alias("invalid_timestamp_rows"),
            (F.count_if(outcome == "valid") - silver_count).alias("duplicate_rows"),
            silver_count.alias("silver_rows"),
        )
    )


def profile_quality_issues(events: DataFrame) -> DataFrame:
    """Count rows per combination of quality issues, including issues that don't cause rejection."""
    rules = {
        "null_amount": F.col("amount").isNull(),
        "malformed_amount": F.col("amount").isNotNull()
        & F.col("typed_amount").isNull(),
        "non_positive_amount": F.col("typed_amount") <= 0,
        "invalid_timestamp": F.col("typed_ts").isNull(),
        "null_event_id": F.col("event_id").isNull(),
        "null_user_id": F.col("user_id").isNull(),
        "null_product": F.col("product").isNull(),
    }
    counts = (
        validate_events(events)
        .groupBy(F.coalesce(all_failed_rules(rules), F.lit("none")).alias("faults"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("arrival_id").alias("example_arrival_id"),
        )
    )
    share = F.col("row_count") / overall(events, F.count("*"))
    return counts.select(
        "faults", "row_count", share.alias("row_share"), "example_arrival_id"
    )


def profile_arrival_delays(
    events: DataFrame, allowances_hours: Sequence[int]
) -> DataFrame:
    """Return the count, share and total amount of valid rows exceeding each lateness threshold."""
    delay = F.col("arrived_at") - F.col("event_ts")
    metrics = []
    for hours in allowances_hours:
        is_late = delay > F.make_dt_interval(hours=F.lit(hours))
        metrics.append(
            F.struct(
                F.lit(hours).alias("allowance_hours"),
                F.count_if(is_late).alias("late_rows"),
                safe_divide(F.count_if(is_late), F.count("*")).alias("late_share"),
                sum_where(is_late, "amount").alias("late_amount"),
            )
        )
    return (
        select_valid_rows(events)
        .agg(F.array(*metrics).alias("all"))
        .select(F.inline("all"))
    )


def file_verdicts(events: DataFrame, min_events: int) -> DataFrame:
    """Check whether each source file has at least ``min_events`` distinct valid events."""
    # Wrap the ID in a struct so that null counts as a distinct value instead of being skipped.
    valid_id = F.when(is_valid(), F.struct("event_id"))
    return (
        validate_events(events)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("bronze_rows"),
            F.count_distinct(valid_id).alias("valid_events"),
        )
        .withColumn("passed", F.col("valid_events") >= min_events)
    )


def select_publishable_events(events: DataFrame, held_files: DataFrame) -> DataFrame:
    """Return the earliest valid row per source file and event, excluding ``held_files``."""
    deduped_df = deduplicate_by_key(
        select_valid_rows(events), ["source_file", "event_id"], ARRIVAL_ORDER
    )
    return lookup_join(
        deduped_df, held_files.select("source_file"), ["source_file"], "left_anti"
    )


def _find_duplicate_candidates(events: DataFrame) -> DataFrame:
    """Return rows whose event ID hash repeats. Most IDs are unique and need no further checks."""
    hashed_df = events.withColumn("id_hash", F.xxhash64("event_id"))
    duplicate_hashes = (
        hashed_df.groupBy("id_hash").count().filter(F.col("count") > 1).drop("count")
    )
    return lookup_join(
        hashed_df, materialize(duplicate_hashes), ["id_hash"], "left_semi"
    ).drop("id_hash")

import logging
from pathlib import Path

import pytest

from tallyhouse.operators.quality import QualityGateFailed
from tallyhouse.plans.medallion import jobs, sql
from tests.compare import assert_matches_sql, job_name, get_physical_plan
from tests.tables import event, write_tables

SAMPLE_EVENTS = [
    event(1, event_id="sale", amount="oops"),
    event(2, event_id="sale", amount="80.00"),
    event(3, event_id="sale", amount="8e1"),
    event(4, event_id="sale", amount="90.00"),
    event(5, event_type="refund", amount="80.00"),
    event(6, user_id="ben", product="pan", amount="0.10"),
    event(7, user_id="ben", product="pan", amount="0.20", event_id=None),
    event(8, user_id="cem", event_type="refund", amount="5.00"),
    event(9, event_ts="2025-02-30 12:00:00"),
]


@pytest.fixture
def shop_dir(spark, tmp_path):
    catalogue = [("kettle", "kitchen", "Brisk")]
    return write_tables(
        tmp_path / "data", raw_events=SAMPLE_EVENTS, product_catalogue=catalogue
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (jobs.silver_events, sql.SILVER_EVENTS),
        (jobs.gold_user_summary, sql.GOLD_USER_SUMMARY),
        (jobs.gold_product_performance, sql.GOLD_PRODUCT_PERFORMANCE),
        (jobs.enriched_events, sql.ENRICHED_EVENTS),
        (jobs.duplicate_event_log, sql.DUPLICATE_EVENT_LOG),
        (jobs.load_accounting, sql.LOAD_ACCOUNTING),
        (jobs.event_fault_profile, sql.EVENT_FAULT_PROFILE),
        (jobs.arrival_delay_profile, sql.ARRIVAL_DELAY_PROFILE),
        (jobs.quality_gate_by_file, sql.QUALITY_GATE_BY_FILE),
    ],
    ids=job_name,
)
def test_job_matches_sql(spark, any_dir, job, expected):
    assert_matches_sql(job(spark, any_dir), expected, any_dir)


def test_full_pipeline_matches_sql(spark, data_dir):
    assert_matches_sql(jobs.medallion_run(spark, data_dir), sql.MEDALLION_RUN, data_dir)


@pytest.mark.parametrize(
    ("job", "stamp", "expected"),
    [
        (jobs.bronze_events, "ingested_at", sql.BRONZE_WITHOUT_TIMESTAMP),
        (jobs.quarantine_events, "quarantined_at", sql.QUARANTINE_WITHOUT_TIMESTAMP),
    ],
    ids=job_name,
)
def test_layer_preserves_raw_values_and_adds_timestamp(
    spark, data_dir, job, stamp, expected
):
    layer_df = job(spark, data_dir)
    assert_matches_sql(layer_df.drop(stamp), expected, data_dir)
    ((timestamp,),) = layer_df.select(stamp).distinct().collect()
    assert timestamp is not None


def test_pipeline_matches_hand_computed_values(spark, shop_dir, warehouse, caplog):
    with caplog.at_level(logging.INFO, "tallyhouse"):
        report_df = jobs.medallion_run(spark, shop_dir, warehouse.root)
    assert {
        layer: (row_count, amount) for layer, row_count, amount in report_df.collect()
    } == {
        "bronze": (9, None),
        "quarantine": (2, None),
        "duplicates": (2, None),
        "silver": (5, 165.3),
        "gold_users": (2, 0.3),
        "gold_products": (2, 80.3),
        "enriched": (3, 165.0),
    }
    assert "'duplicates': 2" in caplog.text
    assert {"ingested_at", "job_version", "cleaned_at"} <= set(
        warehouse.read("silver").columns
    )


def test_gold_tables_are_sorted_by_amount_descending(spark, shop_dir):
    users = jobs.gold_user_summary(spark, shop_dir).collect()
    assert users == [("ben", 0.3, 1, 0.0, 0, 0.3), ("ann", 80.0, 1, 80.0, 1, 0.0)]
    products = jobs.gold_product_performance(spark, shop_dir).collect()
    assert products == [("kettle", 80.0, 1, 80.0), ("pan", 0.3, 1, 0.15)]


def test_duplicate_amounts_conflict_only_when_numerically_different(spark, shop_dir):
    (log_entry,) = jobs.duplicate_event_log(spark, shop_dir).collect()
    assert log_entry[:4] == ("sale", 2, 2, 1)


def test_quality_gate_fails_before_gold_and_rerun_completes(spark, shop_dir, warehouse):
    with pytest.raises(QualityGateFailed, match="silver has 5 rows, but at least 6"):
        jobs.medallion_run(spark, shop_dir, warehouse.root, min_rows=6)
    tables = {table.name for table in Path(warehouse.root).iterdir()}
    assert tables == {"bronze", "quarantine", "silver"}
    initial_bronze_rows = set(warehouse.read("bronze").collect())

    write_tables(Path(shop_dir), raw_events=[*SAMPLE_EVENTS, event(10)])
    report_df = jobs.medallion_run(spark, shop_dir, warehouse.root, min_rows=6)
    assert_matches_sql(report_df, sql.MEDALLION_RUN, shop_dir)
    assert initial_bronze_rows < set(warehouse.read("bronze").collect())


def test_file_failing_quality_gate_is_reported_and_not_published(
    spark, tmp_path, warehouse
):
    duplicates = [
        event(20 + n, source_file="thin.csv", event_id="sale") for n in range(6)
    ]
    data_dir = write_tables(tmp_path / "data", raw_events=[*SAMPLE_EVENTS, *duplicates])
    jobs.quality_gate_by_file(spark, data_dir, warehouse.root)
    assert warehouse.read("held_files").collect() == [("thin.csv", 5, 1)]
    published_counts_df = (
        warehouse.read("published_events").groupBy("source_file").count()
    )
    assert published_counts_df.collect() == [("daily.csv", 5)]


def test_enrichment_prunes_columns_and_shuffles_once(spark, sample_dir):
    plan = get_physical_plan(jobs.enriched_events(spark, sample_dir))
    assert "source_file" not in plan
    assert "BroadcastHashJoin" in plan
    assert plan.count(") Exchange") == 1


def test_silver_by_day_enables_partition_pruning(spark, odd_dir, warehouse):
    silver_df = jobs.silver_events(spark, odd_dir, warehouse.root, by_day=True)
    assert_matches_sql(silver_df, sql.SILVER_EVENTS, odd_dir)
    day_df = warehouse.read("silver").filter("event_date = DATE '2025-01-31'")
    assert (
        "2025-01-31"
        in get_physical_plan(day_df).split("PartitionFilters")[1].splitlines()[0]
    )
    assert (
        day_df.count()
        == silver_df.filter("date(event_ts) = DATE '2025-01-31'").count()
        > 0
    )


def test_layers_share_run_timestamp_and_version(spark, odd_dir, warehouse):
    jobs.medallion_run(
        spark, odd_dir, warehouse.root, as_of="2025-06-01 08:00", version="2.3"
    )
    ts_columns = {
        "bronze": "ingested_at",
        "quarantine": "quarantined_at",
        "silver": "cleaned_at",
    }
    for layer, column in ts_columns.items():
        audit_df = (
            warehouse.read(layer)
            .selectExpr(f"string({column})", "job_version")
            .distinct()
        )
        assert audit_df.collect() == [("2025-06-01 08:00:00", "2.3")]

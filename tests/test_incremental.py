import math
from pathlib import Path
from unittest.mock import patch

import pytest

from tallyhouse.operators.quality import QualityGateFailed
from tallyhouse.plans.incremental import (
    bronze,
    feed,
    gold,
    jobs,
    rollback,
    schedule,
    silver,
    sql,
)
from tallyhouse.plans.medallion.layers import select_valid_rows
from tallyhouse.plans.medallion.sql import QUARANTINE_WITHOUT_TIMESTAMP
from tallyhouse.sources.tables import read_table
from tallyhouse.storage import upkeep
from tallyhouse.storage.loads import Load, LoadStore
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    counting_work,
    job_name,
    get_physical_plan,
    count_shuffled_rows,
)
from tests.failures import stopped_at_load
from tests.tables import event, write_tables

JOBS = [
    (jobs.bronze_monthly_append, sql.BRONZE_BY_FILE),
    (jobs.silver_incremental_merge, sql.SILVER_INCREMENTAL_MERGE),
    (jobs.silver_correction_upsert, sql.SILVER_CORRECTION_UPSERT),
    (jobs.quarantine_replay, sql.QUARANTINE_REPLAY),
    (jobs.gold_product_upsert, sql.GOLD_PRODUCT_UPSERT),
    (jobs.gold_daily_restatement, sql.GOLD_DAILY_RESTATEMENT),
    (jobs.medallion_scheduled_run, sql.FOUR_RUN_RECONCILIATION),
    (jobs.medallion_file_rollback, sql.USERS_WITHOUT_LARGEST_FILES),
    (jobs.stored_table_upkeep, sql.CURRENT_ROWS_BY_MONTH),
]

JANUARY_EVENTS = [
    event(1, event_id="sale", amount="10.00"),
    event(2, event_id="mended later", amount="oops"),
    event(3, event_ts="2025-01-11 08:00:00"),
    event(4, event_id=None, amount="$4.00"),
]
FEBRUARY_EVENTS = [
    event(5, "2025-02-01", event_id="sale", amount="99.00", user_id=None),
    event(6, "2025-02-01", event_id="mended later", amount="7.00"),
    event(7, "2025-02-02", event_ts="2025-02-01 09:00:00", event_type="refund"),
]


@pytest.fixture
def two_months(spark, tmp_path):
    return write_tables(tmp_path / "data", raw_events=JANUARY_EVENTS + FEBRUARY_EVENTS)


@pytest.mark.parametrize(("job", "expected"), JOBS, ids=job_name)
def test_incremental_loads_match_full_recompute(spark, any_dir, job, expected):
    assert_matches_sql(job(spark, any_dir), expected, any_dir)


@pytest.mark.parametrize(("job", "expected"), JOBS, ids=job_name)
def test_restart_and_rerun_are_idempotent(spark, two_months, warehouse, job, expected):
    with stopped_at_load(2):
        job(spark, two_months, warehouse.root)
    for _ in range(2):
        assert_matches_sql(job(spark, two_months, warehouse.root), expected, two_months)


def test_merge_row_counts_reconcile_per_load(spark, two_months, warehouse):
    jobs.silver_incremental_merge(spark, two_months, warehouse.root)
    store = LoadStore(warehouse, "merged_silver")
    counts_df = store.figures(
        "quarantined_rows int, duplicate_rows int, inserted_rows int"
    )
    assert counts_df.collect() == [(2, 0, 2), (0, 1, 2)]
    quarantine_df = store.read(silver.QUARANTINE).drop(
        "arrived_at", "quarantined_at", "job_version"
    )
    assert_matches_sql(quarantine_df, QUARANTINE_WITHOUT_TIMESTAMP, two_months)


def test_correction_upsert_replaces_entire_row(spark, two_months, warehouse):
    current_df = jobs.silver_correction_upsert(spark, two_months, warehouse.root)
    sale = current_df.filter("event_id = 'sale'").first()
    assert (sale.user_id, sale.amount, *sale[-3:]) == (
        None,
        99.0,
        "2025-01",
        "2025-02",
        2,
    )
    counts_df = LoadStore(warehouse, "corrected_silver").figures(
        "inserted_rows int, updated_rows int"
    )
    assert counts_df.collect() == [(2, 0), (2, 1)]


def test_quarantine_replay_inserts_recovered_event_once(spark, two_months, warehouse):
    for _ in range(2):
        jobs.quarantine_replay(spark, two_months, warehouse.root)
        silver_df = LoadStore(warehouse, "repaired_silver").read(silver.SILVER)
        assert sorted(row.arrival_id for row in silver_df.collect()) == [1, 3, 4, 6, 7]


def test_replay_does_not_shuffle_or_rewrite_existing_silver(
    spark, tmp_path, warehouse, large_loads
):
    events = [*(event(n) for n in range(300)), event(300, amount="$4.00")]
    data_dir = write_tables(tmp_path / "data", raw_events=events)
    with counting_work(spark) as metrics:
        outcomes_df = jobs.quarantine_replay(spark, data_dir, warehouse.root)
    assert outcomes_df.select("arrival_id", "outcome").collect() == [(300, "recovered")]
    # The invalid row is written three times: to the quarantine, silver and outcomes tables.
    assert metrics["written"] == 300 + 3 and metrics["shuffled"] < 300 + 50


def test_restatement_rewrites_only_affected_partitions(
    spark, tmp_path, two_months, warehouse
):
    def list_partition_files(day):
        return set(
            Path(warehouse.path(f"daily_gold/gold_daily/event_date={day}")).iterdir()
        )

    january_dir = write_tables(tmp_path / "january", raw_events=JANUARY_EVENTS)
    jobs.gold_daily_restatement(spark, january_dir, warehouse.root)
    restated = list_partition_files("2025-01-10")
    untouched = list_partition_files("2025-01-11")
    daily_df = jobs.gold_daily_restatement(spark, two_months, warehouse.root).orderBy(
        "event_date"
    )
    assert [day.day_status for day in daily_df.collect()] == [
        "restated",
        "untouched",
        "new",
    ]
    assert list_partition_files("2025-01-10").isdisjoint(restated)
    assert list_partition_files("2025-01-11") == untouched


@pytest.mark.parametrize(
    ("arrived", "complaint"),
    [
        ("2025-01-19", "2025-01 was loaded with 4 rows"),
        ("2024-12-31", "2024-12 was loaded with 0"),
    ],
)
def test_rejects_rows_backdated_before_last_load(
    spark, tmp_path, warehouse, arrived, complaint
):
    before_dir = write_tables(tmp_path / "before", raw_events=JANUARY_EVENTS)
    after_dir = write_tables(
        tmp_path / "after", raw_events=[*JANUARY_EVENTS, event(9, arrived)]
    )
    jobs.bronze_monthly_append(spark, before_dir, warehouse.root)
    with pytest.raises(ValueError, match=complaint):
        jobs.bronze_monthly_append(spark, after_dir, warehouse.root)


def test_rejects_changed_input_with_same_row_count(spark, tmp_path, warehouse):
    before_dir = write_tables(tmp_path / "before", raw_events=[event(1), event(2)])
    after_dir = write_tables(
        tmp_path / "after", raw_events=[event(1, amount="10.01"), event(2)]
    )
    jobs.silver_incremental_merge(spark, before_dir, warehouse.root)
    with pytest.raises(ValueError, match="loaded with 2 rows, not these 2"):
        jobs.silver_incremental_merge(spark, after_dir, warehouse.root)


@pytest.mark.parametrize(("job", "expected"), [*JOBS[:3], JOBS[4]], ids=job_name)
def test_loads_new_rows_for_partially_loaded_month(
    spark, tmp_path, two_months, warehouse, job, expected
):
    for num_events in (2, 5):
        partial_dir = write_tables(
            tmp_path / str(num_events),
            raw_events=(JANUARY_EVENTS + FEBRUARY_EVENTS)[:num_events],
        )
        job(spark, partial_dir, warehouse.root)
    new_events_dir = write_tables(tmp_path / "new", raw_events=FEBRUARY_EVENTS[1:])
    for data_dir in (new_events_dir, two_months):
        assert_matches_sql(job(spark, data_dir, warehouse.root), expected, two_months)


def test_load_shuffles_only_ids_in_incoming_batch(
    spark, tmp_path, warehouse, as_if_large
):
    history = [event(n, f"2025-0{1 + n // 1000}-05") for n in range(3000)]
    data_dir = write_tables(tmp_path / "a", raw_events=history)
    jobs.silver_incremental_merge(spark, data_dir, warehouse.root)
    batch_dir = write_tables(
        tmp_path / "b", raw_events=[event(n) for n in range(2990, 3010)]
    )
    load = Load(LoadStore(warehouse, "merged_silver"), "2025-04")
    with patch.object(load, "append", lambda _, df: df):
        inserted_df = silver.insert_new_events(
            load, select_valid_rows(read_table(spark, batch_dir, "raw_events"))
        )
    assert "Bucketed: true" in get_physical_plan(
        inserted_df
    ) and "Broadcast" not in get_physical_plan(inserted_df)
    assert (count_shuffled_rows(inserted_df), inserted_df.count()) == (20 + 20, 10)


def test_corrections_are_shuffled_once_and_compacted_without_reshuffle(
    spark, tmp_path, warehouse, large_loads
):
    history = [event(n, f"2025-0{1 + n // 100}-05") for n in range(300)]
    data_dir = write_tables(tmp_path / "data", raw_events=history)
    with counting_work(spark) as load_metrics:
        jobs.silver_correction_upsert(spark, data_dir, warehouse.root)
    # The shuffle budget covers each row once, the later months' IDs and a few partial counts.
    assert load_metrics["shuffled"] < 300 + 200 + 50 and load_metrics["written"] == 300
    with counting_work(spark) as compaction_metrics:
        upkeep.keep_up(spark, warehouse.root, "corrected_silver")
    assert compaction_metrics["shuffled"] < 100 and compaction_metrics["written"] == 300


def test_loads_three_tables_from_single_source_scan(spark, tmp_path):
    null_key_events = [
        event(n, f"2025-0{n - 7}-25", event_id=None, product=None) for n in (8, 9)
    ]
    invalid_march_event = event(10, "2025-03-01", amount=None)
    events = [*JANUARY_EVENTS, *FEBRUARY_EVENTS, *null_key_events, invalid_march_event]
    data_dir = write_tables(tmp_path / "data", raw_events=events)
    with (
        patch.object(
            silver, "upsert_corrections", wraps=silver.upsert_corrections
        ) as corrections_spy,
        patch.object(
            gold, "upsert_products", wraps=gold.upsert_products
        ) as products_spy,
    ):
        counts_df = jobs.stored_table_upkeep(spark, data_dir)
    assert_matches_sql(counts_df, sql.CURRENT_ROWS_BY_MONTH, data_dir)
    for spy in (corrections_spy, products_spy):
        input_files = [
            path for call in spy.call_args_list for path in call.args[1].inputFiles()
        ]
        assert input_files and all("/bronze/" in path for path in input_files)


def test_scheduled_runs_enforce_quality_gate_and_reject_changed_history(
    spark, tmp_path, warehouse
):
    def run_pipeline(version, events, as_of):
        data_dir = write_tables(tmp_path / version, raw_events=events)
        runs_df = schedule.run_scheduled(
            spark, data_dir, warehouse.root, as_of, version
        )
        return runs_df.select(
            "job_version", "silver_rows", "passed_gate", "net_spend"
        ).collect()

    events = [event(n, f"2025-01-20 0{n}:00") for n in range(6)]
    assert run_pipeline("a", events, "2025-01-20 03:00") == [("a", 4, False, 0)]
    assert run_pipeline("b", events, "2025-01-20T10:00+01:00") == [
        ("a", 4, False, 0),
        ("b", 2, True, 60),
    ]
    with pytest.raises(ValueError, match="as of 2025-01-20T09:00:00 has finished"):
        run_pipeline("c", [*events, event(7, "2025-01-20 07:00")], "2025-01-20 09:00")


def test_scheduled_run_scans_existing_ids_once_without_shuffling_them(
    spark, tmp_path, warehouse
):
    def run_pipeline(as_of, *events):
        data_dir = write_tables(tmp_path / as_of, raw_events=events)
        return schedule.run_scheduled(spark, data_dir, warehouse.root, as_of)

    run_pipeline("2025-01-01")
    run_pipeline(
        "2025-01-21", *(event(n) for n in range(2000)), event(2000, event_id=None)
    )
    ids = enumerate([None, "e1", "", ""], start=2001)
    next_batch = [event(n, "2025-01-22", event_id=event_id) for n, event_id in ids]
    with counting_work(spark) as metrics:
        runs_df = run_pipeline(
            "2025-01-23", *next_batch, event(2005, "2025-01-22", amount=None)
        )
    counts_df = runs_df.select(
        "bronze_rows", "quarantined_rows", "duplicate_rows", "silver_rows"
    )
    assert counts_df.collect() == [(0, 0, 0, 0), (2001, 0, 0, 2001), (5, 1, 3, 1)]
    assert metrics["read"] < 1.5 * 2000 and metrics["shuffled"] < 100


def test_file_rollback_promotes_duplicates_and_persists_across_runs(
    spark, tmp_path, warehouse
):
    def run_pipeline(name, as_of, *events):
        data_dir = write_tables(tmp_path / name, raw_events=events)
        schedule.run_scheduled(spark, data_dir, warehouse.root, as_of, min_rows=0)

    bad_file_fields = {"source_file": "wrong.csv", "user_id": "bob", "product": "pan"}
    run_pipeline(
        "a",
        "2025-01-21",
        event(1, **bad_file_fields),
        event(2, event_id="e1", amount="4.00"),
        event(3),
    )
    impact_df = rollback.withdraw_files(
        spark, warehouse.root, ["wrong.csv", "unknown.csv"]
    )
    assert sorted(impact_df.collect()) == [
        ("ann", 0, 1, 10, 14),
        ("bob", 1, 0, 10, None),
    ]
    run_pipeline(
        "b",
        "2025-01-23",
        event(4, "2025-01-22", **bad_file_fields),
        event(5, "2025-01-22"),
    )
    store = LoadStore(warehouse, schedule.STORE)
    assert store.read(bronze.BRONZE).count() == 5
    assert sorted(row.arrival_id for row in store.read(silver.SILVER).collect()) == [
        2,
        3,
        5,
    ]
    assert store.read(schedule.PRODUCT_PERFORMANCE).collect() == [
        ("kettle", 24, 3, 8.0)
    ]
    assert store.read(schedule.USER_SUMMARY).collect() == [("ann", 24, 3, 0, 0, 24)]


def test_month_filter_is_pushed_down_to_scan(spark, two_months, warehouse):
    raw_df = read_table(spark, two_months, "raw_events")
    _, february = feed.find_pending_months(LoadStore(warehouse, "loads"), raw_df)
    february_df = feed.filter_to_months(raw_df, [february])
    assert (
        "GreaterThanOrEqual(arrival_id,5), LessThanOrEqual(arrival_id,7)"
        in get_physical_plan(february_df)
    )
    assert_same_rows(february_df.collect(), FEBRUARY_EVENTS)


def test_compaction_minimizes_file_count_and_preserves_rows(spark, any_dir, warehouse):
    raw_df = read_table(spark, any_dir, "raw_events")
    max_rows = raw_df.count() // 9 + 1
    monthly_df = jobs.bronze_compaction(
        spark, any_dir, warehouse.root, max_rows=max_rows
    )
    assert_matches_sql(
        monthly_df.drop("files_before", "files_after"), sql.BRONZE_BY_MONTH, any_dir
    )
    for month in monthly_df.collect():
        assert month.files_before >= month.arrival_days
        assert month.files_after == math.ceil(month.row_count / max_rows)
    bronze_df = LoadStore(warehouse, "compacted_bronze").read(bronze.BRONZE)
    assert_same_rows(bronze_df.select(*raw_df.columns).collect(), raw_df.collect())
    if warehouse.exists("compacted_bronze"):
        assert warehouse.read("compacted_bronze/bronze").count() == raw_df.count()


def test_compaction_that_drops_rows_is_not_committed(
    spark, two_months, warehouse, monkeypatch
):
    monkeypatch.setattr(
        bronze, "pack_into_files", lambda df, *_: df.filter("arrival_id > 1")
    )
    with pytest.raises(QualityGateFailed, match="compaction"):
        jobs.bronze_compaction(spark, two_months, warehouse.root)
    assert LoadStore(warehouse, "compacted_bronze").read(bronze.BRONZE).count() == 7


def test_compacted_months_are_not_rewritten(spark, tmp_path, two_months, warehouse):
    def compact_and_list_files(data_dir):
        monthly_df = jobs.bronze_compaction(spark, data_dir, warehouse.root)
        files = (
            LoadStore(warehouse, "compacted_bronze").read(bronze.BRONZE).inputFiles()
        )
        assert sum(month.files_after for month in monthly_df.collect()) == len(files)
        return set(files)

    january_files = compact_and_list_files(
        write_tables(tmp_path / "january", raw_events=JANUARY_EVENTS)
    )
    assert (
        january_files
        < compact_and_list_files(two_months)
        == compact_and_list_files(two_months)
    )


def test_month_with_new_rows_is_fully_recompacted(spark, tmp_path, warehouse):
    for num_events in (2, 4):
        data_dir = write_tables(
            tmp_path / str(num_events), raw_events=JANUARY_EVENTS[:num_events]
        )
        month = jobs.bronze_compaction(spark, data_dir, warehouse.root).first()
        bronze_df = warehouse.read("compacted_bronze/bronze")
        assert (month.row_count, month.files_after, len(bronze_df.inputFiles())) == (
            num_events,
            1,
            1,
        )

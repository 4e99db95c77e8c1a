import logging
from datetime import datetime
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.incremental import bronze, silver
from tallyhouse.plans.medallion.sql import BRONZE_WITHOUT_TIMESTAMP, GOLD_USER_SUMMARY
from tallyhouse.storage.loads import Table
from tallyhouse.streaming import dedupe, jobs, layers, refunds, sessions, sql, totals
from tallyhouse.streaming.replay import replay
from tallyhouse.streaming.runtime import StreamConfig, await_termination
from tests.compare import assert_matches_sql, counting_work, job_name, run_sql
from tests.failures import stopped_at_load
from tests.tables import event, write_file, write_tables

JOBS = [
    (jobs.stream_medallion_run, GOLD_USER_SUMMARY),
    (jobs.stream_quarantine_split, sql.OUTCOMES_BY_ARRIVAL_DATE),
    (jobs.stream_late_accounting, sql.LATE_EVENT_RECONCILIATION),
    (jobs.stream_daily_totals, sql.DAILY_TOTALS),
    (jobs.stream_sliding_category_revenue, sql.SLIDING_CATEGORY_REVENUE),
    (jobs.stream_user_sessions, sql.USER_SESSIONS),
    (jobs.stream_server_errors, sql.HOURLY_SERVER_ERRORS),
    (jobs.stream_refund_matching, sql.REFUNDS_WITH_PURCHASES),
]


@pytest.fixture
def watching(tmp_path, warehouse):
    """Return a StreamConfig factory bound to an empty source directory."""
    (tmp_path / "landing").mkdir()
    return partial(
        StreamConfig, warehouse, str(tmp_path / "landing"), str(tmp_path / "progress")
    )


def write_stream_input(config: StreamConfig, *events: tuple) -> None:
    """Write events to the source directory atomically, via a hidden temporary file."""
    temp_path = Path(config.source_dir, "_draft")
    write_file(temp_path, "raw_events", events)
    temp_path.rename(temp_path.with_name(f"{events[0][0]}.parquet"))


def at(time_str: str) -> datetime:
    return datetime.fromisoformat(f"2025-01-10 {time_str}")


@pytest.mark.parametrize(("job", "expected"), JOBS, ids=job_name)
def test_stream_matches_batch_result(spark, sample_dir, empty_dir, job, expected):
    for data_dir in (sample_dir, empty_dir):
        assert_matches_sql(job(spark, data_dir), expected, data_dir)
    assert not spark.streams.active


@pytest.mark.parametrize("data_dir", ["odd"], indirect=True)
@pytest.mark.parametrize(("job", "expected"), JOBS, ids=job_name)
def test_output_is_exactly_once_after_mid_batch_failures(
    spark, data_dir, warehouse, job, expected
):
    for recorded in (False, True):
        with stopped_at_load(2, recorded=recorded):
            job(spark, data_dir, warehouse.root)
    assert_matches_sql(job(spark, data_dir, warehouse.root), expected, data_dir)


def test_bronze_ingests_each_file_once(spark, any_dir, warehouse):
    for _ in range(2):
        bronze_df = jobs.stream_bronze_ingest(spark, any_dir, warehouse.root)
        actual_df = bronze_df.filter("ingested_at IS NOT NULL").drop("ingested_at")
        assert_matches_sql(actual_df, BRONZE_WITHOUT_TIMESTAMP, any_dir)


def test_silver_keeps_one_intact_valid_row_per_event(spark, any_dir):
    rows = jobs.stream_silver_dedup(spark, any_dir).collect()
    valid_rows = set(run_sql(sql.VALID_DELIVERIES, any_dir).fetchall())
    assert set(rows) <= valid_rows
    assert (
        len(rows)
        == len({row.event_id for row in rows})
        == len({row[0] for row in valid_rows})
    )


def test_silver_keeps_arrivals_at_or_before_unix_epoch(spark, tmp_path):
    events = [
        event(1, "1969-12-31"),
        event(2, "1970-01-01"),
        event(3),
        event(4, event_id="e1"),
    ]
    silver_df = jobs.stream_silver_dedup(
        spark, write_tables(tmp_path / "data", raw_events=events)
    )
    assert sorted(row.arrival_id for row in silver_df.collect()) == [1, 2, 3]


def test_silver_evicts_dedup_state_only_after_retention_period(watching):
    config = watching(memory_days=10)
    arrivals = [
        event(1, "2025-01-01", event_id="sale"),
        event(2, "2025-01-10", event_id="sale"),
        event(3, "2025-03-01"),
        event(4, "2025-03-02"),
        event(5, "2025-03-03", event_id="sale"),
    ]
    for arrival in arrivals:
        write_stream_input(config, arrival)
        await_termination(layers.start_silver(config))
    assert sorted(
        row.arrival_id for row in config.current(layers.SILVER).collect()
    ) == [1, 3, 4, 5]


def test_late_event_is_counted_and_inserted_unless_already_stored(watching):
    config = watching(memory_days=10)
    late_events = [event(4, "2025-02-01"), event(5, "2025-02-02", event_id="e4")]
    late_events.append(event(6, "2025-02-01", event_id="e1"))
    on_time_batches = [event(1, "2025-01-01"), event(2, "2025-03-01")], [
        event(3, "2025-03-02")
    ]
    for events in (*on_time_batches, late_events):
        write_stream_input(config, *events)
        with stopped_at_load(
            config.store(layers.SILVER.name).ledger.length + 1, recorded=True
        ):
            await_termination(layers.start_silver(config))
        await_termination(layers.start_silver(config))
    assert sorted(
        row.arrival_id for row in config.current(layers.SILVER).collect()
    ) == [1, 2, 3, 4]
    late_counts = config.store(layers.SILVER.name).figures("overdue_rows int").collect()
    assert late_counts == [(0,), (0,), (3,)]


def test_lateness_uses_arrival_time_of_each_duplicate_in_batch(watching):
    config = watching(memory_days=10)
    # The latest arrival, which sets the lateness cutoff, is a duplicate.
    resent = [event(2, "2025-03-01"), event(3, "2025-03-05", event_id="e2")]
    mixed = [event(4, "2025-03-04"), event(5, "2025-02-22", event_id="e4")]
    mixed += [
        event(6, "2025-02-02", event_id=None),
        event(7, "2025-02-01", event_id=None),
    ]
    mixed += [event(8, "2025-02-01", event_id="e1")] * 2
    for events in ([event(1, "2025-03-01")], resent, mixed, [event(9, amount=None)]):
        write_stream_input(config, *events)
        await_termination(layers.start_silver(config))
    df = config.current(layers.SILVER).select("arrival_id", "event_id", "amount")
    assert sorted(df.collect()) == [
        (1, "e1", 10),
        (2, "e2", 10),
        (4, "e4", 10),
        (7, None, 10),
    ]
    late_counts = config.store(layers.SILVER.name).figures("overdue_rows int").collect()
    assert late_counts == [(0,), (0,), (5,), (0,)]


def test_tied_late_duplicates_keep_lowest_arrival_id(watching):
    config = watching(memory_days=10)
    duplicates = [event(n, "2025-02-01", event_id="tied") for n in range(3, 30)]
    for events in ([event(1, "2025-03-01")], [event(2, "2025-03-02")], duplicates):
        write_stream_input(config, *events)
        await_termination(layers.start_silver(config))
    assert sorted(
        row.arrival_id for row in config.current(layers.SILVER).collect()
    ) == [1, 2, 3]


def test_silver_reads_and_shuffles_batch_once(spark, watching):
    config = watching(memory_days=10)
    write_stream_input(config, *(event(n) for n in range(1000)))
    with counting_work(spark) as stats:
        await_termination(layers.start_silver(config))
    assert (
        stats["read"] < 1000 + 50
        and stats["shuffled"] < 1000 + 50
        and stats["written"] == 1000
    )


@pytest.mark.parametrize("memory_days", [None, 10])
def test_duplicate_salt_does_not_collide_with_event_id(
    watching, monkeypatch, memory_days
):
    monkeypatch.setattr(dedupe, "_SALTS", 1)
    config = watching(memory_days=memory_days)
    for events in ([event(1), event(2, event_id="e1")], [event(3, event_id="0")]):
        write_stream_input(config, *events)
        await_termination(layers.start_silver(config))
    silver_df = config.current(layers.SILVER).select("arrival_id", "event_id")
    assert sorted(silver_df.collect()) == [(1, "e1"), (3, "0")]


def test_pre_dedup_rows_of_hot_key_are_distributed_across_tasks(watching):
    config = watching()
    write_stream_input(config, *(event(n, event_id=None) for n in range(4000)))
    raw_df = config.read("raw_events")
    sink = Table("tasks", "task int, _passed boolean")
    df = dedupe.deduplicate_stream(
        raw_df, "event_id", F.current_timestamp(), 1, with_offered=True
    )
    await_termination(
        config.start_appending(sink, df.withColumn("task", F.spark_partition_id()))
    )
    assert config.appended(sink).filter("_passed").count() == 1
    task_sizes = [
        count for _, count in config.appended(sink).groupBy("task").count().collect()
    ]
    assert sum(task_sizes) == 4000 + 1 and max(task_sizes) < 1000


def test_stored_ids_expire_by_arrival_time_not_processing_time(watching):
    config = watching(memory_days=0)
    for n, day, event_count in (
        (1, "2025-01-01", 1),
        (2, "2025-01-01", 1),
        (3, "2025-01-02", 2),
    ):
        write_stream_input(config, event(n, day, event_id="sale"))
        await_termination(totals.start_daily_totals(config))
        assert config.current(totals.DAILY_TOTALS).first().event_count == event_count


def test_late_purchase_updates_stored_refund_match(watching, as_if_large):
    config = watching()
    for arrival_id, event_type, event_ts, match in (
        (1, "refund", "2025-01-31 12:00:00", None),
        (2, "purchase", "2025-01-01 11:59:59", None),
        (3, "purchase", "2025-01-01 12:00:00", 3),
        (4, "purchase", "2025-01-31 12:00:00", 4),
        (5, "purchase", "2025-01-31 12:00:01", 4),
    ):
        write_stream_input(
            config, event(arrival_id, event_type=event_type, event_ts=event_ts)
        )
        await_termination(refunds.start_refund_matching(config))
        assert config.current(refunds.REFUNDS).select(
            "purchase_arrival_id"
        ).collect() == [(match,)]


def test_purchases_without_candidate_refunds_cause_no_extra_writes(spark, watching):
    config = watching()
    with counting_work(spark) as stats:
        for offset in (0, 200):
            purchases = (event(n, user_id=f"u{n}") for n in range(offset, offset + 100))
            write_stream_input(
                config,
                *purchases,
                event(offset + 100, user_id=f"u{offset}", event_type="refund"),
            )
            await_termination(refunds.start_refund_matching(config))
    matches_df = config.current(refunds.REFUNDS).select(
        "arrival_id", "purchase_arrival_id"
    )
    assert sorted(matches_df.collect()) == [(100, 0), (300, 200)]
    # Each purchase is written twice (seen events and purchases); the two refunds add a few rows.
    assert 2 * 200 < stats["written"] <= 2 * 200 + 10


def test_hot_key_is_deduplicated_before_state_store(watching):
    config = watching()
    write_stream_input(
        config, *(event(n, event_id=[None, "hot"][n % 2]) for n in range(5000))
    )
    deduped_df = dedupe.deduplicate_stream(
        config.read("raw_events"), "event_id", F.current_timestamp(), 1
    )
    sink = Table("ids", "event_id string")
    query = config.start_appending(sink, deduped_df)
    await_termination(query)
    assert set(config.appended(sink).collect()) == {(None,), ("hot",)}
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        == 0
    )


def test_running_stream_updates_all_medallion_layers(watching):
    config = watching(interval="100 milliseconds")
    query = layers.start_medallion(config)
    try:
        write_stream_input(
            config, event(1, event_type="refund", amount="3.00"), event(2, amount="0")
        )
        query.processAllAvailable()
        assert layers.gold_users(config).collect() == []
        write_stream_input(config, event(3), event(4, event_id="e1"))
        query.processAllAvailable()
        assert layers.gold_users(config).collect() == [("ann", 10, 1, 3, 1, 7)]
    finally:
        query.stop()
    store = config.store(layers.LAYERS_STORE)
    tables = (bronze.BRONZE, silver.QUARANTINE, silver.SILVER)
    assert [store.read(table).count() for table in tables] == [4, 1, 2]
    assert store.figures("duplicate_rows int").collect() == [(0,), (1,)]


def test_each_layer_writes_an_event_once(spark, tmp_path, large_loads):
    events = [event(n, f"2025-0{1 + n // 100}-05") for n in range(300)]
    data_dir = write_tables(tmp_path / "data", raw_events=events)
    with counting_work(spark) as stats:
        users_df = jobs.stream_medallion_run(spark, data_dir)
    assert_matches_sql(users_df, GOLD_USER_SUMMARY, data_dir)
    # Each event is written to landing, bronze and silver; the single user row once per batch.
    assert stats["written"] == 3 * 300 + 3


def test_replay_with_few_batches_writes_without_sorting(spark, warehouse):
    df = warehouse.replace("rows", spark.range(100))
    status_store = spark._jsparkSession.sharedState().statusStore()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    baseline_id = status_store.executionsList().last().executionId()
    config = replay(warehouse, "numbers", df, F.col("id") % 3, lambda _: Mock())
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    for exec_id in range(
        baseline_id + 1, status_store.executionsList().last().executionId() + 1
    ):
        execution = status_store.execution(exec_id)
        assert (
            execution.isEmpty()
            or ") Sort" not in execution.get().physicalPlanDescription()
        )
    landing_df = spark.read.parquet(config.source_dir)
    assert sorted(landing_df.collect()) == [(n, n % 3) for n in range(100)]


def test_replay_with_many_batches_writes_all_rows(spark, warehouse):
    config = replay(
        warehouse, "numbers", spark.range(20), F.col("id") % 7, lambda _: Mock()
    )
    landing_df = spark.read.parquet(config.source_dir)
    assert sorted(landing_df.collect()) == [(n, n % 7) for n in range(20)]


def test_backlog_is_processed_in_bounded_micro_batches(watching):
    config = watching(max_files=2)
    for arrival_id in range(3):
        write_stream_input(config, event(arrival_id))
    await_termination(totals.start_daily_totals(config))
    assert config.store(totals.DAILY_TOTALS.name).ledger.length == 2
    assert config.current(totals.DAILY_TOTALS).first()[1:] == ("purchase", 3, 30)


def test_late_events_extend_and_merge_sessions(watching):
    config = watching()

    def ingest_and_get_sessions(*events):
        write_stream_input(
            config, *(event(n, event_ts=str(at(time_str))) for n, time_str in events)
        )
        await_termination(sessions.start_sessions(config))
        sessions_df = sessions.read_sessions(config.store(sessions.STORE))
        return sorted(row[1:4] for row in sessions_df.collect())

    separate_session = (at("12:30:01"), at("12:30:01"), 1)
    assert ingest_and_get_sessions((1, "12:00"), (2, "12:20"), (3, "12:30:01")) == [
        (at("12:00"), at("12:00"), 1),
        (at("12:20"), at("12:20"), 1),
        separate_session,
    ]
    assert ingest_and_get_sessions((4, "12:10")) == [
        (at("12:00"), at("12:20"), 3),
        separate_session,
    ]
    assert ingest_and_get_sessions((5, "11:55"), (6, "12:20")) == [
        (at("11:55"), at("12:20"), 5),
        separate_session,
    ]


def test_late_rows_are_retained_and_do_not_suppress_on_time_duplicate(
    spark, tmp_path, warehouse
):
    events = [
        event(1, event_ts=str(at("12:00"))),
        event(2, "2025-02-01", event_id="slow", event_ts=str(at("10:59:59"))),
        event(3, "2025-02-02", event_id="slow", event_ts=str(at("11:00"))),
    ]
    data_dir = write_tables(tmp_path / "data", raw_events=events)
    assert jobs.stream_late_accounting(spark, data_dir, warehouse.root).collect() == [
        ("2025-01", None, 1, 0, 0, 0, 1),
        ("2025-02", at("11:00"), 2, 0, 1, 0, 1),
    ]
    assert [row.arrival_id for row in warehouse.read("lateness/late").collect()] == [2]


def test_errors_with_invalid_timestamps_are_counted_in_warning(spark, tmp_path, caplog):
    logs = [
        ("db", "ERROR", "soon", 1),
        ("web", "ERROR", None, 1),
        ("db", "INFO", "soon", 1),
    ]
    with caplog.at_level(logging.WARNING, "tallyhouse"):
        df = jobs.stream_server_errors(
            spark, write_tables(tmp_path / "data", server_logs=logs)
        )
    assert df.count() == 0
    assert "2 error lines" in caplog.text


@pytest.mark.parametrize("start", [layers.start_bronze, layers.start_quarantine_split])
def test_output_rejects_different_checkpoint_dir(watching, start):
    config = watching()
    write_stream_input(config, event(1))
    await_termination(start(config))
    with pytest.raises(ValueError, match="another progress folder"):
        start(
            StreamConfig(config.output, config.source_dir, f"{config.progress_dir}-new")
        )


@pytest.mark.parametrize("others", [[event(1), event(2)], [event(1, user_id="bob")]])
def test_replay_rejects_resume_with_changed_input(spark, tmp_path, warehouse, others):
    original_dir = write_tables(tmp_path / "before", raw_events=[event(1)])
    changed_dir = write_tables(tmp_path / "after", raw_events=others)
    jobs.stream_bronze_ingest(spark, original_dir, warehouse.root)
    with pytest.raises(ValueError, match="began with 1 rows"):
        jobs.stream_bronze_ingest(spark, changed_dir, warehouse.root)

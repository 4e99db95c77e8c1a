import os
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.operators.quality import QualityGateFailed, compute_table_fingerprint
from tallyhouse.operators.reuse import run_concurrently
from tallyhouse.session import default_settings
from tallyhouse.sources.literals import create_small_df
from tallyhouse.storage import files, loads, upkeep
from tallyhouse.storage.loads import LoadStore, Table
from tallyhouse.storage.warehouse import (
    Warehouse,
    keeping_only_result,
    leaving_no_scratch,
    materialize,
    allocate_scratch_folder,
)
from tests.compare import counting_work
from tests.failures import stopped_at_load

SCHEMA = "key string, total bigint, first string, last string"
JOURNAL_TABLE = Table("journal", SCHEMA)
TOTALS_TABLE = Table(
    "totals", SCHEMA, keys=("key",), summed=("total",), kept=("first",)
)


def book(load, amounts, label):
    rows = [(key, amount, label, label) for key, amount in amounts.items()]
    df = create_small_df(load.store.spark, rows, SCHEMA)
    load.append(JOURNAL_TABLE, df)
    load.upsert(TOTALS_TABLE, df)
    load.report(keys=len(rows))


def book_and_die(load, amounts, label):
    book(load, amounts, label)
    raise InterruptedError


def fake_session(master, checkpoint_dir):
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_folders_are_unique_and_under_checkpoint_dir():
    cluster_session = fake_session("yarn", "hdfs://shared/")
    assert allocate_scratch_folder(cluster_session).startswith(
        "hdfs://shared/tallyhouse-app/"
    )
    assert allocate_scratch_folder(cluster_session) != allocate_scratch_folder(
        cluster_session
    )


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert allocate_scratch_folder(fake_session("local[2]", None))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        allocate_scratch_folder(fake_session("spark://host:7077", None))


def test_functions_and_loads_clean_up_only_intermediates(
    spark, configure, tmp_path, warehouse
):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure("spark.checkpoint.dir", str(tmp_path))
    input_df = materialize(spark.range(3))
    result_df = keeping_only_result(
        lambda df: materialize(materialize(df).filter("id > 0"))
    )(input_df)
    store = LoadStore(warehouse, "books")
    store.apply("1", lambda _: run_concurrently(spark, lambda: materialize(input_df)))
    assert (input_df.count(), result_df.count(), len([*tmp_path.glob("*/*/rows")])) == (
        3,
        2,
        2,
    )


def test_retained_result_is_cleaned_up_by_outer_scratch_scope(
    spark, configure, tmp_path
):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure("spark.checkpoint.dir", str(tmp_path))
    count = leaving_no_scratch(
        lambda rows: keeping_only_result(materialize)(rows=rows).count()
    )
    input_df = materialize(spark.range(3))
    assert (
        count(rows=input_df),
        input_df.count(),
        len([*tmp_path.glob("*/*/rows")]),
    ) == (3, 3, 1)


def test_publish_is_atomic_and_never_overwrites(spark, warehouse):
    with pytest.raises(Exception, match="halfway"):
        warehouse.publish(
            "table", spark.range(9).filter("assert_true(id < 5, 'halfway') IS NULL")
        )
    assert not warehouse.exists("table")
    assert warehouse.publish("table", spark.range(2)).count() == 2
    with pytest.raises(FileExistsError):
        warehouse.publish("table", spark.range(3))
    assert warehouse.read("table").count() == 2


def test_replace_overwrites_only_the_target_table(spark, warehouse, configure):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    warehouse.replace("other", spark.range(2))
    for key in ("old", "new"):
        df = create_small_df(spark, [(key, 1)], "key string, n int")
        stored_df = warehouse.replace("table", df, ["key"])
    assert stored_df.collect() == [("new", 1)]
    assert warehouse.read("other").count() == 2


@pytest.mark.parametrize("small_table_bytes", [0, 2**30])
def test_upsert_sums_preserves_and_overwrites_columns(
    warehouse, monkeypatch, small_table_bytes
):
    monkeypatch.setattr(loads, "SMALL_TABLE_BYTES", small_table_bytes)
    store = LoadStore(warehouse, "books")
    store.apply("1", book, {"a": 1, None: 2, "idle": 3}, "one")
    store.apply("2", book, {"a": 10, None: 20}, "two")
    store.apply("3", book, {"a": 100, "b": 5}, None)
    assert set(store.read(TOTALS_TABLE).collect()) == {
        ("a", 111, "one", None),
        (None, 22, "one", "two"),
        ("idle", 3, "one", "one"),
        ("b", 5, None, None),
    }
    assert store.warehouse.read("totals/load_no=3").count() == 2
    assert bool(store.buckets_of(TOTALS_TABLE)) == (small_table_bytes == 0)
    assert store.figures("keys int").collect() == [(3,), (2,), (2,)]


@pytest.mark.parametrize("small_table_bytes", [0, 2**30])
def test_change_set_count_is_bounded(warehouse, monkeypatch, small_table_bytes):
    monkeypatch.setattr(loads, "SMALL_TABLE_BYTES", small_table_bytes)
    monkeypatch.setattr(loads, "MAX_CHANGE_SETS", 2)
    store = LoadStore(warehouse, "books")
    for number in range(5):
        store.apply(str(number), book, {"all": 1, f"only {number}": 1}, str(number))
        assert len(store.loads_of(TOTALS_TABLE)) <= 2
    totals = {key: values for key, *values in store.read(TOTALS_TABLE).collect()}
    assert totals.pop("all") == [5, "0", "4"]
    assert totals == {
        f"only {number}": [1, str(number), str(number)] for number in range(5)
    }


@pytest.mark.parametrize(("small_bytes", "folders"), [(2**20, 2), (0, 5)])
def test_only_small_appends_are_compacted(
    spark, warehouse, monkeypatch, small_bytes, folders
):
    monkeypatch.setattr(loads, "MAX_SMALL_APPENDS", 3)
    monkeypatch.setattr(loads, "SMALL_APPENDS_BYTES", small_bytes)
    store = LoadStore(warehouse, "books")
    rows = [("a", number, None, None) for number in range(5)]

    def append_row(load, row):
        assert load.append(
            JOURNAL_TABLE, create_small_df(spark, [row], SCHEMA)
        ).collect() == [row]

    for row in rows:
        store.apply(None, append_row, row)
    assert len(store.loads_of(JOURNAL_TABLE)) == folders
    assert sorted(store.read(JOURNAL_TABLE).collect()) == rows


def test_bucketed_table_supports_relative_path(spark, tmp_path):
    table = Table("totals", SCHEMA, keys=("key",), summed=("total",), large=True)
    store = LoadStore(
        Warehouse(spark, os.path.relpath(tmp_path / "my output")), "books"
    )
    df = create_small_df(spark, [("a", 1, None, None), (None, 2, None, None)], SCHEMA)
    for name in "12":
        store.apply(name, lambda load: load.upsert(table, df))
        assert store.buckets_of(table)
    assert {row[:2] for row in store.read(table).collect()} == {("a", 2), (None, 4)}


def test_load_is_applied_exactly_once_across_crash_restart_and_replay(warehouse):
    LoadStore(warehouse, "books").apply("1", book, {"a": 1}, "one")
    with pytest.raises(InterruptedError):
        LoadStore(warehouse, "books").apply("2", book_and_die, {"a": 10}, "two")

    store = LoadStore(warehouse, "books")
    assert (
        store.read(TOTALS_TABLE).collect()
        == store.read(JOURNAL_TABLE).collect()
        == [("a", 1, "one", "one")]
    )
    assert store.apply("2", book, {"a": 10}, "two")
    assert not store.apply("1", book, {"a": 1}, "one")
    assert store.read(TOTALS_TABLE).collect() == [("a", 11, "one", "two")]
    assert store.warehouse.read("journal").count() == 2


def test_partially_written_ledger_entry_is_ignored(warehouse):
    ledger_dir = Path(warehouse.path("books/ledger"))
    ledger_dir.mkdir(parents=True)
    (ledger_dir / "_0000000001.json.draft").write_text('{"num')
    store = LoadStore(warehouse, "books")
    assert store.read(TOTALS_TABLE).count() == 0
    assert store.apply("1", book, {"a": 1}, "one")


def test_opening_store_reads_single_ledger_entry(warehouse):
    store = LoadStore(warehouse, "books")
    for number in range(21):
        store.apply(f"{number:02}", lambda load: load.mark(seen=load.number))
    with patch.object(files, "read_text", wraps=files.read_text) as read_spy:
        reopened = LoadStore(warehouse, "books")
    assert (read_spy.call_count, reopened.marks["seen"]) == (1, 21)
    assert [reopened.has_finished(name) for name in ("03", "035", "20", "21")] == [
        True,
        False,
    ] * 2


def test_fingerprint_depends_on_values_nulls_and_duplicates_but_not_order(spark):
    def fingerprint(*rows):
        return compute_table_fingerprint(
            create_small_df(spark, rows, "a string, b string")
        )

    x, y = ("x", None), (None, "x")
    assert fingerprint(x, y) == fingerprint(y, x)
    assert (
        len({fingerprint(x, y), fingerprint(x, x), fingerprint(y, y), fingerprint()})
        == 4
    )


def test_maintenance_is_crash_safe_and_leaves_only_current_rows(spark, warehouse):
    def read_current_rows():
        store = LoadStore(warehouse, "books")
        return [
            sorted(store.read(table).collect())
            for table in (JOURNAL_TABLE, TOTALS_TABLE)
        ]

    for name in "12":
        LoadStore(warehouse, "books").apply(name, book, {"a": 1, name: 1}, name)
    with pytest.raises(InterruptedError):
        LoadStore(warehouse, "books").apply("3", book_and_die, {"a": 10}, "3")
    expected = read_current_rows()
    for committed in (False, True):
        with stopped_at_load(3, recorded=committed):
            upkeep.keep_up(spark, warehouse.root, "books")
        assert read_current_rows() == expected
    for rows_before in ([5, 3 + 4], [4, 3]):
        report_df = upkeep.keep_up(spark, warehouse.root, "books").orderBy("table_name")
        assert report_df.select("rows_before", "rows_after").collect() == [
            *zip(rows_before, [4, 3])
        ]
        raw_dfs = (
            warehouse.read(f"books/{name}").drop("load_no")
            for name in ("journal", "totals")
        )
        assert (
            [sorted(df.collect()) for df in raw_dfs] == read_current_rows() == expected
        )

    store = LoadStore(warehouse, "books")
    assert not store.apply("2", book, {"a": 1}, "2") and store.apply(
        "3", book, {"a": 10}, "3"
    )
    assert store.read(TOTALS_TABLE).filter("key = 'a'").collect() == [
        ("a", 12, "1", "3")
    ]


def test_maintenance_avoids_redundant_scans(spark, warehouse):
    for name in "12":
        LoadStore(warehouse, "books").apply(name, book, {None: 1, "": 1, name: 1}, name)
    with counting_work(spark) as metrics:
        report_df = upkeep.keep_up(spark, warehouse.root, "books").orderBy("table_name")
    assert report_df.select("rows_before", "rows_after").collect() == [(6, 6), (6, 4)]
    for name, file_count in report_df.select("table_name", "files_after").collect():
        assert file_count == len(warehouse.read(f"books/{name}").inputFiles())
    # Rows read: both original tables, the compaction input, and both sides of its validation.
    assert metrics["read"] == (6 + 6) + 6 + (4 + 6)
    with counting_work(spark) as metrics:
        upkeep.keep_up(spark, warehouse.root, "books")
    assert metrics["read"] == 6 + 4


def test_compaction_that_changes_rows_is_not_committed(spark, warehouse, monkeypatch):
    for name in "12":
        LoadStore(warehouse, "books").apply(name, book, {name: 1}, name)
    monkeypatch.setattr(Table, "conform", lambda _, df: df.replace("1", "one"))
    with pytest.raises(QualityGateFailed, match="folding totals"):
        upkeep.keep_up(spark, warehouse.root, "books")
    assert LoadStore(warehouse, "books").loads_of(TOTALS_TABLE) == [1, 2]


def test_load_rejects_second_write_to_same_table(warehouse):
    def write_twice(load):
        book(load, {"a": 1}, "one")
        book(load, {"b": 1}, "two")

    with pytest.raises(ValueError, match="has written journal already"):
        LoadStore(warehouse, "books").apply("1", write_twice)


def test_conform_rejects_missing_columns(spark):
    with pytest.raises(AnalysisException):
        TOTALS_TABLE.conform(create_small_df(spark, [("a",)], "key string"))


def test_default_settings_respect_session_config_and_are_unset_on_exit(spark):
    with default_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "tallyhouse.test": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("tallyhouse.test") == "on"
    assert spark.conf.get("tallyhouse.test", None) is None

"""Tests for the CSV ingestion jobs. All input files, including malformed ones, are synthetic."""

import gzip

import pytest

from tallyhouse.operators.quality import QualityGateFailed
from tallyhouse.plans.csv_feed import flow, jobs, sql
from tests.compare import assert_matches_sql, assert_same_rows, job_name
from tests.failures import stopped_at_load
from tests.tables import HEADER, EDGE_CASE_NAMES, write_tables


def sale(number: int, product: str = "pan") -> str:
    return f"e{number},ann,purchase,{product},2.50,2025-01-10 12:00:00"


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    return inbox_dir


@pytest.mark.parametrize(
    ("job", "expected"),
    [(jobs.csv_header_check, sql.CSV_HEADER_CHECK), (jobs.csv_ingest, sql.CSV_INGEST)],
    ids=job_name,
)
def test_job_matches_sql(spark, any_dir, job, expected):
    assert_matches_sql(job(spark, any_dir), expected, any_dir)


def test_end_to_end_pipeline_matches_sql(spark, data_dir):
    products_df = jobs.medallion_from_files(spark, data_dir)
    assert_matches_sql(products_df, sql.MEDALLION_FROM_FILES, data_dir)


def test_restored_files_are_reused_only_for_identical_input(spark, tmp_path, warehouse):
    lines = [
        (n, "a.csv", text) for n, text in enumerate([HEADER, sale(1), "", sale(2)])
    ]
    data_dir = write_tables(tmp_path / "before", event_lines=lines[:3])
    for _ in range(2):
        assert jobs.csv_ingest(spark, data_dir, warehouse.root).count() == 1
    for name, changed_lines in (("more", lines), ("as many", [*lines[:2], lines[3]])):
        data_dir = write_tables(tmp_path / name, event_lines=changed_lines)
        with pytest.raises(ValueError, match="different table: 3 rows"):
            jobs.csv_ingest(spark, data_dir, warehouse.root)


def test_byte_order_mark_is_not_stripped(spark, tmp_path):
    bom = "\ufeff"
    files = {
        "marked.csv": [bom + HEADER, sale(1)],
        "plain.csv": [HEADER, bom + sale(2), sale(2)],
    }
    lines = [(name, text) for name, file_lines in files.items() for text in file_lines]
    data_dir = write_tables(
        tmp_path, event_lines=[(n, *line) for n, line in enumerate(lines)]
    )
    assert_same_rows(
        jobs.csv_ingest(spark, data_dir)
        .select("status", "event_id", "raw_line")
        .collect(),
        [
            *(("bad_header", None, text) for text in files["marked.csv"]),
            *(("ok", event_id, None) for event_id in (f"{bom}e2", "e2")),
        ],
    )


def test_preserves_source_names_that_are_not_path_safe(spark, tmp_path):
    lines = [
        (name, text) for name in ["", *EDGE_CASE_NAMES] for text in (HEADER, sale(1))
    ]
    data_dir = write_tables(
        tmp_path, event_lines=[(n, *line) for n, line in enumerate(lines)]
    )
    actual = jobs.csv_ingest(spark, data_dir).select("source_file", "status").collect()
    assert_same_rows(actual, [(name, "ok") for name in ["", *EDGE_CASE_NAMES]])


def test_ingest_preserves_file_names_and_validates_each_file_independently(
    inbox, warehouse
):
    (inbox / "till 1+2.csv").write_text(
        "\n".join([HEADER, sale(1, '"tent, 2"" pole"'), "cut,off"])
    )
    (inbox / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{sale(2)}\n".encode())
    )
    (inbox / "late").mkdir()
    (inbox / "late" / "till 1+2.csv").write_text(sale(3))
    store = flow.ingest(warehouse, str(inbox))
    assert_same_rows(
        store.read(flow.BRONZE).select("source_file", "product").collect(),
        [("till 1+2.csv", 'tent, 2" pole'), ("packed.csv.gz", "pan")],
    )
    assert_same_rows(
        store.read(flow.REJECTED_LINES).collect(),
        [
            ("till 1+2.csv", "corrupt", "cut,off"),
            ("till 1+2.csv", "bad_header", sale(3)),
        ],
    )


def test_ingests_files_exactly_once_after_crash_and_quality_gate_failure(
    spark, inbox, warehouse
):
    def run_pipeline():
        return flow.run_from_csv(spark, str(inbox), warehouse.root)

    (inbox / "monday.csv").write_text(
        "\n".join([HEADER, *map(sale, [1, 2, 3, 3]), "e9,,,,0,"])
    )
    with stopped_at_load(1):
        run_pipeline()
    with pytest.raises(QualityGateFailed, match="silver has 3 rows"):
        run_pipeline()
    assert not warehouse.exists("gold_product_performance")

    (inbox / "tuesday.csv").write_text("\n".join([HEADER, *map(sale, [3, 4, 5])]))
    assert run_pipeline().collect() == [("pan", 12.5, 5, 2.5)]
    assert warehouse.read("csv_intake/bronze").count() == 8
    assert warehouse.read("gold_user_summary").first().net_spend == 12.5
    rejected_df = warehouse.read("quarantine").select("source_file", "rejection_reason")
    assert rejected_df.collect() == [("monday.csv", "non_positive_amount")]

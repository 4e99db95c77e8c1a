import math
import statistics
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.layout import count_rows_per_file
from tallyhouse.plans.layout import jobs, sql, writes
from tallyhouse.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.tables import EDGE_CASE_NAMES, write_file


def test_totals_match_sql(spark, any_dir):
    assert_matches_sql(
        jobs.region_txn_totals(spark, any_dir), sql.REGION_TXN_TOTALS, any_dir
    )


def test_colocated_regions_share_a_file_if_they_share_a_partition(
    spark, any_dir, warehouse
):
    report_df = jobs.region_layout_write(spark, any_dir, warehouse.root)
    assert_matches_sql(
        report_df.drop("partition_no", "file_no"), sql.COLOCATED_CONTENTS, any_dir
    )
    partition_files = set(report_df.select("partition_no", "file_no").collect())
    assert len(partition_files) == len(dict(partition_files))
    assert all(
        partition in range(10) and file in range(5)
        for partition, file in partition_files
    )
    source_df = read_table(spark, any_dir, "region_txns")
    assert_same_rows(warehouse.read("txns_by_region").collect(), source_df.collect())


def test_audit_reports_write_time_partitions(spark, sample_dir, warehouse):
    audit_df = jobs.region_layout_write(
        spark, sample_dir, warehouse.root, partitions=7, max_files=7
    )
    assert all(row.partition_no == row.file_no for row in audit_df.collect())


def test_partition_counts_are_reported(spark, warehouse):
    df = spark.range(0, 1000, numPartitions=3)
    table = writes.write_colocated(
        warehouse, "numbers", df, "id", partitions=10, max_files=5
    )
    assert table.partitions == {"read": 3, "arranged": 10, "written": 5}


def test_balanced_write_bounds_file_size_and_count(spark, any_dir, warehouse):
    limit = 150
    report_df = jobs.region_balanced_write(
        spark, any_dir, warehouse.root, max_rows=limit
    )
    contents_df = report_df.select("region", "row_count", "total_revenue")
    assert_matches_sql(contents_df, sql.BALANCED_CONTENTS, any_dir)
    for row in report_df.collect():
        assert row.min_files == math.ceil(row.row_count / limit)
        assert row.min_files <= row.file_count < 2 * row.min_files
        assert row.largest_file_rows <= limit


@pytest.mark.parametrize("limit", [30, 400])
def test_large_region_is_written_by_multiple_tasks(spark, odd_dir, warehouse, limit):
    jobs.region_balanced_write(spark, odd_dir, warehouse.root, max_rows=limit)
    files = Path(warehouse.path("sales_by_region/region_key=Hot")).glob("part-*")
    assert len({file.name.split("-")[1] for file in files}) > 1


def test_single_file_of_identical_rows_is_written_by_multiple_tasks(
    spark, tmp_path, warehouse
):
    write_file(
        tmp_path / "region_revenue.parquet",
        "region_revenue",
        [("Hot", "pan", 1.0)] * 3000,
    )
    jobs.region_balanced_write(spark, str(tmp_path), warehouse.root, max_rows=900)
    files = Path(warehouse.path("sales_by_region/region_key=Hot")).glob("part-*")
    assert len({file.name.split("-")[1] for file in files}) == 4


def test_path_unsafe_partition_values_round_trip(spark, tmp_path, warehouse):
    sales = [(name, "pan", 1.0) for name in [*EDGE_CASE_NAMES, None, ""]]
    write_file(tmp_path / "region_revenue.parquet", "region_revenue", sales)
    report_df = jobs.region_balanced_write(spark, str(tmp_path), warehouse.root)
    expected = dict.fromkeys(EDGE_CASE_NAMES, 1) | {None: 2}
    assert dict(report_df.select("region", "row_count").collect()) == expected
    assert len([*Path(warehouse.path("sales_by_region")).glob("region_key=*")]) == len(
        expected
    )


def test_parallel_write_avoids_small_files(spark, warehouse, configure):
    configure("spark.sql.shuffle.partitions", "32")
    df = spark.range(300_000).withColumn("region", F.lit("Hot"))
    written_df = writes.write_balanced(
        warehouse, "sales", df, "region", max_rows=10_000
    )
    row_counts = [
        row.rows for row in count_rows_per_file(written_df, "region").collect()
    ]
    assert sum(row_counts) == 300_000
    assert 5_000 < min(row_counts) <= max(row_counts) <= 10_000


def test_rebalancing_removes_skew(spark, any_dir):
    report = jobs.partition_balance_report(spark, any_dir).collect()
    regions = run_sql(
        "SELECT count(*) FROM region_revenue GROUP BY region", any_dir
    ).fetchall()
    sizes = [size for (size,) in regions]
    assert {(row.total_rows, row.total_regions) for row in report} == {
        (sum(sizes), len(sizes))
    }
    layouts = {
        name: [r for r in report if r.layout == name]
        for name in ("by_region", "balanced")
    }
    for rows in layouts.values():
        median = statistics.median(row.row_count for row in rows)
        assert sorted(row.partition_no for row in rows) == list(range(10))
        assert sum(row.row_count for row in rows) == sum(sizes)
        assert all(row.is_skewed == (row.row_count > 5 * median) for row in rows)
    assert sum(row.region_count for row in layouts["by_region"]) == len(sizes)
    assert max(row.row_count for row in layouts["by_region"]) >= max(sizes, default=0)
    assert max(row.row_count for row in layouts["balanced"]) <= sum(sizes) / 10 + 3

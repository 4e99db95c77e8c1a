from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.columns import cast_money_to_double
from tallyhouse.plans.layout.reports import aggregate_transactions_by_region
from tallyhouse.plans.skew.revenue import build_region_report
from tallyhouse.sources import line_files, sequences
from tallyhouse.sources.literals import create_empty_df, create_small_df
from tallyhouse.sources.tables import SCHEMAS, SchemaMismatch, read_table


@pytest.mark.parametrize(
    ("stored", "complaint"),
    [
        ("region string", "regional_manager is missing"),
        ("region int, regional_manager string", "region is int, not string"),
        (
            "region string, regional_manager string, phone string",
            "phone is not declared",
        ),
    ],
)
def test_read_table_rejects_schema_mismatch(spark, warehouse, stored, complaint):
    warehouse.replace("regional_managers.parquet", create_empty_df(spark, stored))
    with pytest.raises(SchemaMismatch, match=complaint):
        read_table(spark, warehouse.root, "regional_managers", allow_extra=False)


def test_extra_and_reordered_columns_are_allowed_by_default(spark, warehouse):
    stored_df = create_empty_df(
        spark, "phone string, regional_manager string, region string"
    )
    warehouse.replace("regional_managers.parquet", stored_df)
    result_df = read_table(spark, warehouse.root, "regional_managers")
    assert result_df.columns == ["region", "regional_manager"]


def test_generated_transactions_are_uniform_across_regions(spark):
    txns_df = sequences.generate_transactions(spark, 500_000)
    assert txns_df.dtypes == create_empty_df(spark, SCHEMAS["region_txns"]).dtypes
    expected = [
        (region, 50_000, 100, 4_800_000 + 50_000 * region) for region in range(10)
    ]
    assert (
        sorted(
            cast_money_to_double(aggregate_transactions_by_region(txns_df)).collect()
        )
        == expected
    )


def test_generated_sales_are_skewed_to_one_region(spark):
    sales_df = sequences.generate_skewed_sales(spark, 1_500_000)
    assert sales_df.dtypes == create_empty_df(spark, SCHEMAS["region_revenue"]).dtypes
    high_value_stats = (1_095_000, 229_950_000, 210.0)
    report_df = cast_money_to_double(
        build_region_report(sales_df, high_above=100, salt_buckets=15)
    )
    assert sorted(report_df.collect()) == [
        ("REGION-0", 37_500, 6_300_000, 5, *high_value_stats),
        ("REGION-1", 37_500, 6_337_500, 4, *high_value_stats),
        ("REGION-2", 37_500, 6_375_000, 3, *high_value_stats),
        ("REGION-3", 37_500, 6_412_500, 2, *high_value_stats),
        ("REGION-WEST", 1_350_000, 228_825_000, 1, *high_value_stats),
    ]


def test_only_large_sources_are_split_into_part_files(
    spark, warehouse, as_if_large, configure
):
    rows = [
        (n, "small.csv" if n % 10 == 3 else "large.csv", f"line {n}")
        for n in range(2000)
    ]
    lines_df = create_small_df(spark, rows[::-1], SCHEMAS["event_lines"])
    folder = line_files.write_line_files(warehouse, "files", lines_df, max_lines=500)

    for source, is_split in (("small.csv", False), ("large.csv", True)):
        parts = sorted(Path(folder, f"source_file={source}").glob("part-*"))
        assert (len(parts) > 1) == is_split
        written = "".join(part.read_text() for part in parts).splitlines()
        assert written == [text for _, name, text in rows if name == source]

    configure("spark.sql.files.maxPartitionBytes", "500")
    text_df = line_files.select_lines_with_location(
        spark.read.text(folder, recursiveFileLookup=True)
    )
    assert (
        text_df.filter("path LIKE '%small.csv%'")
        .agg(F.count_distinct("block"))
        .first()[0]
        > 1
    )
    for header, header_source in (
        ("line 0", "large.csv"),
        ("line 3", "small.csv"),
        ("line 1", None),
    ):
        files = line_files.build_file_manifest(
            line_files.number_lines(text_df), header, folder
        ).collect()
        assert len(files) == len(text_df.inputFiles())
        assert all(
            file.has_header == (file.source_file == header_source) for file in files
        )

import pytest
from pyspark import StorageLevel

from tallyhouse.plans.skew import jobs, revenue, sql
from tallyhouse.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows, job_name, run_sql


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (jobs.key_skew_profile, sql.KEY_SKEW_PROFILE),
        (jobs.approx_hot_keys, sql.APPROX_HOT_KEYS),
        (jobs.region_skew_profile, sql.REGION_SKEW_PROFILE),
        (jobs.skewed_revenue_report, sql.SKEWED_REVENUE_REPORT),
        (jobs.high_value_sales, sql.HIGH_VALUE_SALES),
        (jobs.region_revenue_quantiles, sql.REGION_REVENUE_QUANTILES),
        (jobs.top_products_per_region, sql.TOP_PRODUCTS_PER_REGION),
    ],
    ids=job_name,
)
def test_job_matches_sql(spark, any_dir, job, expected):
    assert_matches_sql(job(spark, any_dir), expected, any_dir)


def test_sample_is_deterministic_and_about_10_percent(spark, data_dir):
    sample = jobs.sampled_region_skew(spark, data_dir).collect()
    assert_same_rows(jobs.sampled_region_skew(spark, data_dir).collect(), sample)
    sample_counts = {row.region: row.sample_rows for row in sample}
    for region, row_count, *_ in run_sql(sql.REGION_SKEW_PROFILE, data_dir).fetchall():
        assert (
            abs(sample_counts.get(region, 0) - row_count / 10)
            <= 3 + 1.5 * row_count**0.5
        )
    assert all(row.estimated_rows == 10 * row.sample_rows for row in sample)
    assert sum(row.estimated_share for row in sample) == pytest.approx(1)


def test_high_value_tables_are_consistent_and_leave_no_cache(spark, odd_dir, warehouse):
    jobs.high_value_sales(spark, odd_dir, warehouse.root)
    *_, count, total, mean = run_sql(sql.SKEWED_REVENUE_REPORT, odd_dir).fetchone()
    assert warehouse.read("high_value_overall").collect() == [(count, total, mean)]
    assert (
        sum(row.sale_count for row in warehouse.read("high_value_by_region").collect())
        == count
    )
    totals_df = revenue.aggregate_high_value_sales(
        read_table(spark, odd_dir, "region_revenue"), 100
    )
    assert totals_df.storageLevel == StorageLevel.NONE

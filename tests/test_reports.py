"""Tests for the user, product, server and employee reports."""

from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.plans.employees import jobs as employees
from tallyhouse.plans.employees import sql as employees_sql
from tallyhouse.plans.products import jobs as products
from tallyhouse.plans.products import sql as products_sql
from tallyhouse.plans.server_logs import jobs as servers
from tallyhouse.plans.server_logs import sql as servers_sql
from tallyhouse.plans.shoppers import jobs as shoppers
from tallyhouse.plans.shoppers import sql as shoppers_sql
from tests.compare import assert_matches_sql, job_name, get_physical_plan, run_sql
from tests.tables import write_tables


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (shoppers.top_users_by_net_spend, shoppers_sql.TOP_USERS_BY_NET_SPEND),
        (shoppers.over_refunded_users, shoppers_sql.OVER_REFUNDED_USERS),
        (shoppers.skewed_user_join, shoppers_sql.SKEWED_USER_JOIN),
        (shoppers.user_running_balance, shoppers_sql.USER_RUNNING_BALANCE),
        (shoppers.user_recent_products, shoppers_sql.USER_RECENT_PRODUCTS),
        (products.unmatched_products, products_sql.UNMATCHED_PRODUCTS),
        (products.product_monthly_rank, products_sql.PRODUCT_MONTHLY_RANK),
        (products.category_brand_summary, products_sql.CATEGORY_BRAND_SUMMARY),
        (servers.error_time_by_server, servers_sql.ERROR_TIME_BY_SERVER),
        (servers.server_daily_error_trend, servers_sql.SERVER_DAILY_ERROR_TREND),
        (employees.employee_sales_report, employees_sql.EMPLOYEE_SALES_REPORT),
        (employees.employee_rank_in_region, employees_sql.EMPLOYEE_RANK_IN_REGION),
        (employees.employee_row_rank, employees_sql.EMPLOYEE_ROW_RANK),
        (employees.employee_row_change, employees_sql.EMPLOYEE_ROW_CHANGE),
        (employees.employee_running_total, employees_sql.EMPLOYEE_RUNNING_TOTAL),
        (employees.employee_calendar_change, employees_sql.EMPLOYEE_CALENDAR_CHANGE),
        (employees.top_employees_by_month, employees_sql.TOP_EMPLOYEES_BY_MONTH),
        (employees.manager_monthly_sales, employees_sql.MANAGER_MONTHLY_SALES),
    ],
    ids=job_name,
)
def test_job_matches_sql(spark, any_dir, job, expected):
    assert_matches_sql(job(spark, any_dir), expected, any_dir)


def test_buyer_estimates_are_within_tolerance_and_use_stored_sketches(
    spark, data_dir, warehouse
):
    estimates_df = products.approx_distinct_buyers(spark, data_dir, warehouse.root)
    assert all("/buyer_sketches/" in file for file in estimates_df.inputFiles())
    rows = run_sql(products_sql.EXACT_DISTINCT_BUYERS, data_dir).fetchall()
    exact_counts = {row[:2]: row[2:] for row in rows}
    for category, period, purchases, buyers in estimates_df.collect():
        exact_purchases, exact_buyers = exact_counts.pop((category, period))
        assert purchases == exact_purchases
        assert buyers == pytest.approx(exact_buyers, rel=0.03)
    assert not exact_counts


def test_latency_percentiles_are_within_rank_error_bound(spark, data_dir):
    rows = run_sql(servers_sql.SORTED_RESPONSE_TIMES, data_dir).fetchall()
    groups = {(server, is_error): times for server, is_error, times in rows}
    for row in servers.approx_latency_percentiles(spark, data_dir).collect():
        times = groups.pop((row.server, row.is_error))
        assert row.value_count == len(times)
        for quantile, value in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            ranks = range(bisect_left(times, value) + 1, bisect_right(times, value) + 1)
            assert (
                min(abs(r - quantile * len(times)) for r in ranks)
                <= 0.001 * len(times) + 1
            )
    assert not groups


def test_error_time_report_sorts_descending_and_pushes_down_filter(spark, odd_dir):
    report_df = servers.error_time_by_server(spark, odd_dir)
    *totals, last_total = [row.total_response_time_ms for row in report_df.collect()]
    assert totals == sorted(totals, reverse=True)
    assert last_total is None
    plan = get_physical_plan(report_df)
    assert "(log_level,ERROR)" in plan.split("PushedFilters")[1]
    assert "log_ts" not in plan
    assert "partial_sum" in plan


def test_sales_reports_match_hand_computed_values(spark, tmp_path, warehouse):
    sales = [
        ("ida", "Coast", "2023-12", 50.0),
        ("ida", "Coast", "2024-01", 70.0),
        ("ida", "Coast", "2024-03", 40.0),
        ("jon", "Coast", "2024-01", 90.0),
        ("kit", "Hills", "2024-01", 10.0),
    ]
    data_dir = write_tables(
        tmp_path / "data", employee_sales=sales, regional_managers=[("Coast", "Lee")]
    )

    ranks = (
        employees.employee_rank_in_region(spark, data_dir)
        .orderBy("employee_id")
        .collect()
    )
    assert [row.rank_in_region for row in ranks] == [1, 2, 1]

    report_df = employees.employee_sales_report(spark, data_dir, warehouse.root)
    assert sorted(
        report_df.drop("region", "sales_amount", "prev_month_sales").collect()
    ) == [
        ("ida", "2023-12", 160.0, 1, None, "Lee"),
        ("ida", "2024-01", 160.0, 1, 20.0, "Lee"),
        ("ida", "2024-03", 160.0, 1, -30.0, "Lee"),
        ("jon", "2024-01", 90.0, 4, None, "Lee"),
    ]
    stored_ranks_df = warehouse.read("employee_ranks").select(
        "employee_id", "rank_in_region"
    )
    assert stored_ranks_df.collect() == [("ida", 1), ("jon", 4), ("kit", 1)]
    assert [row[:4] for row in warehouse.read("employee_changes").collect()] == sales

    monthly_df = employees.employee_calendar_change(spark, data_dir).filter(
        "employee_id = 'ida'"
    )
    assert [row.mom_ratio for row in monthly_df.orderBy("sales_month").collect()] == [
        None,
        0.4,
        None,
    ]

"""Tests for amounts at and beyond the decimal type limits, with hand-computed expected values."""

import pytest

from tallyhouse.plans.employees import jobs as employees
from tallyhouse.plans.layout import jobs as layout
from tallyhouse.plans.medallion import jobs as medallion
from tallyhouse.plans.packed.jobs import customer_net_effect
from tallyhouse.plans.skew import jobs as skew
from tests.tables import event, write_tables

AMOUNTS_BELOW_LIMIT = [
    "9999999999999999.996",
    " +09999999999999999.999999",
    "0.9999999999999999999e16",
]
OUT_OF_RANGE_AMOUNTS = [
    "10000000000000000",
    "10000000000000000.004",
    "1e16",
    "-1e16",
    "9e16",
]


@pytest.fixture(scope="module")
def huge_dir(spark, tmp_path_factory):
    descriptions = [
        "PURCHASE-A-1e27",
        "REFUND-A-1e27",
        "PURCHASE-B-1e300",
        "REFUND-B-0.25",
    ]
    return write_tables(
        tmp_path_factory.mktemp("huge"),
        raw_events=[
            event(n, amount=text)
            for n, text in enumerate(AMOUNTS_BELOW_LIMIT + OUT_OF_RANGE_AMOUNTS)
        ],
        region_revenue=[
            *(("huge", "pan", amount) for amount in (1e27, 1.0)),
            *(("large twice", "pan", 9e25) for _ in range(2)),
            ("at the limit", "pan", 1e26),
            *(("cancelled", "pan", amount) for amount in (1e30, -1e30, 0.01)),
        ],
        employee_sales=[
            ("ann", "north", "2025-01", 5.0),
            ("ann", "north", "2025-02", 1e27),
            ("ann", "north", "2025-03", -1e27),
            ("bob", "north", "2025-01", 1e27),
        ],
        region_txns=[(1, "c", 1, 1e27), (2, "c", 1, 2e27)],
        packed_txns=[("t", "c", description) for description in descriptions],
        product_catalogue=[],
    )


def test_event_amount_limit_applies_before_rounding(spark, huge_dir):
    silver_df = medallion.silver_events(spark, huge_dir).select("arrival_id", "amount")
    assert sorted(silver_df.collect()) == [(0, 1e16), (1, 1e16), (2, 1e16)]
    reasons_df = medallion.quarantine_events(spark, huge_dir).select("rejection_reason")
    assert reasons_df.collect() == [("null_amount",)] * len(OUT_OF_RANGE_AMOUNTS)


def test_large_sales_are_counted_summed_and_ranked(spark, huge_dir):
    report_df = skew.skewed_revenue_report(spark, huge_dir).orderBy("revenue_rank")
    assert report_df.select("region", "total_revenue", "high_count").collect() == [
        ("huge", 1e27, 5),
        ("large twice", 1.8e26, 5),
        ("at the limit", 1e26, 5),
        ("cancelled", 0.01, 5),
    ]
    top_product = (
        skew.top_products_per_region(spark, huge_dir).filter("region = 'huge'").first()
    )
    assert (top_product.sale_count, top_product.total_revenue) == (2, 1e27)
    assert layout.region_txn_totals(spark, huge_dir).first().total_amount == 1e27 + 2e27


def test_employee_reports_include_large_sales(spark, huge_dir):
    ranks_df = employees.employee_rank_in_region(spark, huge_dir).orderBy(
        "rank_in_region"
    )
    assert ranks_df.select("employee_id", "employee_total").collect() == [
        ("bob", 1e27),
        ("ann", 5),
    ]
    for job, column, expected in (
        (employees.employee_running_total, "running_total", [5, 1e27, 5]),
        (employees.employee_calendar_change, "mom_change", [None, 1e27, -2e27]),
    ):
        monthly_df = (
            job(spark, huge_dir).filter("employee_id = 'ann'").orderBy("sales_month")
        )
        assert [row[column] for row in monthly_df.collect()] == expected


def test_net_effect_includes_large_transactions(spark, huge_dir):
    assert sorted(customer_net_effect(spark, huge_dir).collect()) == [
        ("c", "A", 2, 1e27, 1e27, 0),
        ("c", "B", 2, 1e300, 0.25, 1e300),
    ]

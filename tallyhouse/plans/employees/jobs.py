"""Entry points that report on ``employee_sales`` and ``regional_managers``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.columns import cast_money_to_double
from tallyhouse.operators.reuse import run_concurrently
from tallyhouse.plans.employees import reports
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.warehouse import Warehouse


def employee_sales_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each sales row with the employee's total, rank, change and regional manager.

    Ranks are weighted by sales row count, and regions without a manager are excluded. Also writes
    two intermediate tables that cover all regions: ``employee_ranks`` and ``employee_changes``.
    """
    sales = _read_sales(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    managers = read_table(spark, data_dir, "regional_managers")

    def write_ranks() -> DataFrame:
        ranks = cast_money_to_double(
            reports.rank_employees_by_region(sales, count_rows=True)
        )
        order_by = ["region", "rank_in_region", "employee_id"]
        return warehouse.replace("employee_ranks", ranks.orderBy(*order_by))

    def write_changes() -> DataFrame:
        changes = reports.compute_row_changes(sales, stored=True, sort=True)
        return warehouse.replace("employee_changes", cast_money_to_double(changes))

    changes, ranks = run_concurrently(spark, write_changes, write_ranks)
    return reports.build_sales_report(changes, ranks, managers)


def employee_rank_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employees in each region by total sales over all months, counting each employee once."""
    return cast_money_to_double(
        reports.rank_employees_by_region(_read_sales(spark, data_dir))
    )


def employee_row_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employees in each region by total sales, weighting each by their sales row count."""
    return cast_money_to_double(
        reports.rank_employees_by_region(_read_sales(spark, data_dir), count_rows=True)
    )


def employee_row_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sales row with the employee's previous row, including regions with no manager."""
    return cast_money_to_double(
        reports.compute_row_changes(_read_sales(spark, data_dir), stored=True)
    )


def employee_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales row with the employee's running total and grand total."""
    return cast_money_to_double(
        reports.compute_running_totals(_read_sales(spark, data_dir), stored=True)
    )


def employee_calendar_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's month-over-month change; null if the previous month is missing."""
    return cast_money_to_double(
        reports.compute_month_over_month_changes(_read_sales(spark, data_dir))
    )


def top_employees_by_month(
    spark: SparkSession, data_dir: str, *, k: int = 3
) -> DataFrame:
    """Return the top ``k`` sellers per region and month, including ties."""
    return cast_money_to_double(
        reports.get_top_sellers(_read_sales(spark, data_dir), k)
    )


def manager_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per regional manager and month, including sales with no manager."""
    managers = read_table(spark, data_dir, "regional_managers")
    return cast_money_to_double(
        reports.compute_manager_totals(_read_sales(spark, data_dir), managers)
    )


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.round_sales_to_cents(read_table(spark, data_dir, "employee_sales"))

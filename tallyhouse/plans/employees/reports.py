"""Reports on monthly sales rows. Amounts must first be rounded by :func:`round_sales_to_cents`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import safe_divide
from tallyhouse.functions.times import month_number
from tallyhouse.functions.wide_money import (
    WIDE_FIELDS,
    as_double,
    wide_from_sums,
    to_wide,
    wide_difference,
    wide_sum,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.top import top_per_group
from tallyhouse.operators.windows import (
    GroupSum,
    Lag,
    RunningSum,
    with_rank,
    with_window_measures,
)

# Chronological order of an employee's rows; amount and region break ties within a month.
BOOKING_ORDER = ("sales_month", "sales_amount", "region")


def round_sales_to_cents(sales: DataFrame) -> DataFrame:
    """Round amounts to cents so that equal totals tie regardless of summation order."""
    return sales.withColumn("sales_amount", to_wide("sales_amount"))


def rank_employees_by_region(
    sales: DataFrame, *, count_rows: bool = False
) -> DataFrame:
    """Compute each employee's total sales and rank per region.

    The rank is 1 plus the number of employees who sold more or, with ``count_rows``, 1 plus the
    number of their sales rows: the rank that each row would get among the region's rows.
    """
    totals = sales.groupBy("region", "employee_id").agg(
        wide_sum("sales_amount").alias("employee_total"),
        (F.count("*") if count_rows else F.lit(1)).alias("weight"),
    )
    ranked = with_rank(
        totals, ["region"], "employee_total", "rank_in_region", weight="weight"
    )
    return ranked.drop("weight")


def compute_row_changes(
    sales: DataFrame, *, stored: bool = False, sort: bool = False
) -> DataFrame:
    """Add the amount from the employee's previous row and the change, regardless of month gaps.

    ``stored`` and ``sort`` are passed to :func:`tallyhouse.operators.windows.with_window_measures`.
    """
    measures = {"prev_month_sales": Lag("sales_amount")}
    lagged = with_window_measures(
        sales, ["employee_id"], BOOKING_ORDER, measures, stored=stored, sort=sort
    )
    return lagged.withColumn(
        "mom_change", wide_difference("sales_amount", "prev_month_sales")
    )


def build_sales_report(
    changes: DataFrame, ranks: DataFrame, managers: DataFrame
) -> DataFrame:
    """Join :func:`compute_row_changes` rows to their ranks, once per manager of their region."""
    ranked = lookup_join(changes, ranks, ["region", "employee_id"], null_safe=True)
    return lookup_join(ranked, managers, ["region"]).select(
        "employee_id",
        "region",
        "sales_month",
        "sales_amount",
        "employee_total",
        "rank_in_region",
        "prev_month_sales",
        "mom_change",
        "regional_manager",
    )


def compute_running_totals(sales: DataFrame, *, stored: bool = False) -> DataFrame:
    """Add the employee's running total and grand total to each sales row."""
    totals = {"running_total": RunningSum, "grand_total": GroupSum}
    measures = {
        f"{name}_{field}": measure_cls(f"sales_amount.{field}")
        for name, measure_cls in totals.items()
        for field in WIDE_FIELDS
    }
    return with_window_measures(
        sales, ["employee_id"], BOOKING_ORDER, measures, stored=stored
    ).select(
        *sales.columns,
        *(
            wide_from_sums(*(f"{name}_{field}" for field in WIDE_FIELDS)).alias(name)
            for name in totals
        ),
    )


def compute_month_over_month_changes(sales: DataFrame) -> DataFrame:
    """Compare each employee's monthly sales with the previous calendar month; null if missing."""
    month = month_number(F.col("sales_month"))
    monthly_sales = (
        sales.filter(F.col("employee_id").isNotNull() & month.isNotNull())
        .groupBy("employee_id", "sales_month")
        .agg(wide_sum("sales_amount").alias("month_sales"))
    )
    prev_month_window = (
        Window.partitionBy("employee_id").orderBy(month).rangeBetween(-1, -1)
    )
    prev_sales = as_double("prev_month_sales")
    return (
        monthly_sales.withColumn(
            "prev_month_sales", F.max("month_sales").over(prev_month_window)
        )
        .withColumn("mom_change", wide_difference("month_sales", "prev_month_sales"))
        .withColumn(
            "mom_ratio",
            F.when(prev_sales > 0, safe_divide(as_double("mom_change"), prev_sales)),
        )
    )


def get_top_sellers(sales: DataFrame, k: int) -> DataFrame:
    """Return the employees ranked ``k`` or better per region and month, ignoring rows with nulls."""
    keys = ["region", "sales_month"]
    total = wide_sum("sales_amount").alias("month_sales")
    monthly_sales = sales.dropna().groupBy(*keys, "employee_id").agg(total)
    top_sellers = top_per_group(
        monthly_sales, keys, [F.desc("month_sales")], k, "month_rank", with_ties=True
    )
    return top_sellers.withColumn("month_rank", F.col("month_rank").cast("bigint"))


def compute_manager_totals(sales: DataFrame, managers: DataFrame) -> DataFrame:
    """Aggregate sales per manager and month, grouping unmatched sales under a null manager."""
    valid_managers = managers.filter(F.col("regional_manager").isNotNull()).distinct()
    return (
        lookup_join(sales, valid_managers, ["region"], "left")
        .groupBy("regional_manager", "sales_month")
        .agg(
            F.count("*").alias("sales_rows"),
            F.count_distinct("region").alias("region_count"),
            F.count_distinct("employee_id").alias("employee_count"),
            wide_sum("sales_amount").alias("total_sales"),
        )
    )

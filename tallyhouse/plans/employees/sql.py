"""DuckDB SQL queries for the employee reports."""

from tallyhouse.functions.sql import round_to_cents_sql

_SALES_CTE = f"""
WITH sales AS (
    SELECT employee_id, region, sales_month, {round_to_cents_sql("sales_amount")} AS amount FROM employee_sales
), windowed AS (
    SELECT *, lag(amount) OVER w AS previous,
        sum(amount) OVER (w ROWS UNBOUNDED PRECEDING) AS so_far,
        sum(amount) OVER (PARTITION BY employee_id) AS everywhere,
        sum(amount) OVER (PARTITION BY employee_id, region) AS in_region
    FROM sales
    WINDOW w AS (PARTITION BY employee_id
        ORDER BY sales_month NULLS FIRST, amount NULLS FIRST, region NULLS FIRST)
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY region ORDER BY in_region DESC NULLS LAST) AS row_rank
    FROM windowed
)"""

EMPLOYEE_SALES_REPORT = f"""{_SALES_CTE}
SELECT employee_id, region, sales_month, amount::DOUBLE AS sales_amount,
    in_region::DOUBLE AS employee_total, row_rank AS rank_in_region,
    previous::DOUBLE AS prev_month_sales, (amount - previous)::DOUBLE AS mom_change,
    regional_manager
FROM ranked JOIN regional_managers USING (region)
"""

EMPLOYEE_RANK_IN_REGION = f"""{_SALES_CTE}
SELECT region, employee_id, sum(amount)::DOUBLE AS employee_total,
    rank() OVER (PARTITION BY region ORDER BY sum(amount) DESC NULLS LAST) AS rank_in_region
FROM sales GROUP BY 1, 2
"""

EMPLOYEE_ROW_RANK = f"""{_SALES_CTE}
SELECT DISTINCT region, employee_id, in_region::DOUBLE AS employee_total, row_rank AS rank_in_region
FROM ranked
"""

EMPLOYEE_ROW_CHANGE = f"""{_SALES_CTE}
SELECT employee_id, region, sales_month, amount::DOUBLE AS sales_amount,
    previous::DOUBLE AS prev_month_sales, (amount - previous)::DOUBLE AS mom_change
FROM windowed
"""

EMPLOYEE_RUNNING_TOTAL = f"""{_SALES_CTE}
SELECT employee_id, region, sales_month, amount::DOUBLE AS sales_amount,
    so_far::DOUBLE AS running_total, everywhere::DOUBLE AS grand_total
FROM windowed
"""

EMPLOYEE_CALENDAR_CHANGE = f"""{_SALES_CTE}, months AS (
    SELECT employee_id, sales_month, try_cast(sales_month || '-01' AS DATE) AS first_day,
        sum(amount) AS total
    FROM sales
    WHERE employee_id IS NOT NULL AND regexp_full_match(sales_month, '[0-9]{{4}}-(0[1-9]|1[0-2])')
    GROUP BY 1, 2
)
SELECT m.employee_id, m.sales_month, m.total::DOUBLE AS month_sales,
    p.total::DOUBLE AS prev_month_sales, (m.total - p.total)::DOUBLE AS mom_change,
    CASE WHEN p.total > 0 THEN (m.total - p.total)::DOUBLE / p.total::DOUBLE END AS mom_ratio
FROM months m
LEFT JOIN months p ON p.employee_id = m.employee_id AND p.first_day + INTERVAL 1 MONTH = m.first_day
"""

TOP_EMPLOYEES_BY_MONTH = f"""{_SALES_CTE}
SELECT region, sales_month, employee_id, sum(amount)::DOUBLE AS month_sales,
    rank() OVER (PARTITION BY region, sales_month ORDER BY sum(amount) DESC) AS month_rank
FROM sales WHERE COLUMNS(*) IS NOT NULL GROUP BY 1, 2, 3 QUALIFY month_rank <= 3
"""

MANAGER_MONTHLY_SALES = f"""{_SALES_CTE}
SELECT regional_manager, sales_month, count(*) AS sales_rows,
    count(DISTINCT region) AS region_count, count(DISTINCT employee_id) AS employee_count,
    sum(amount)::DOUBLE AS total_sales
FROM sales
LEFT JOIN (SELECT DISTINCT * FROM regional_managers WHERE regional_manager IS NOT NULL)
    USING (region)
GROUP BY 1, 2
"""

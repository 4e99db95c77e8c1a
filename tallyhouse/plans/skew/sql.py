"""The skew profiles and regional sales reports in DuckDB SQL."""

from tallyhouse.functions.sql import round_to_cents_sql

_SALES_CTE = f"""
WITH sales AS (SELECT region, product_id, {round_to_cents_sql("revenue")} AS cents FROM region_revenue)"""

KEY_SKEW_PROFILE = """
WITH counts AS (
    SELECT 'user_id' AS key_column, user_id AS key_value, count(*) AS row_count
    FROM raw_events GROUP BY 2
    UNION ALL SELECT 'product', product, count(*) FROM raw_events GROUP BY 2
)
SELECT *, row_count / (sum(row_count) OVER w)::DOUBLE AS row_share,
    row_count / median(row_count) OVER w AS ratio_to_median,
    row_count > 5 * median(row_count) OVER w AS is_hot
FROM counts WINDOW w AS (PARTITION BY key_column)
"""

APPROX_HOT_KEYS = f"""
SELECT key_column, key_value, row_count AS approx_rows,
    (SELECT count(*) FROM raw_events) AS total_rows
FROM ({KEY_SKEW_PROFILE}) WHERE row_share >= 0.01
"""

REGION_SKEW_PROFILE = """
SELECT *, row_count / (sum(row_count) OVER ())::DOUBLE AS row_share,
    row_count / median(row_count) OVER () AS ratio_to_median,
    row_count > 5 * median(row_count) OVER () AS is_hot
FROM (SELECT region, count(*) AS row_count FROM region_revenue GROUP BY 1)
"""

SKEWED_REVENUE_REPORT = f"""{_SALES_CTE}, high AS (SELECT cents FROM sales WHERE cents > 100)
SELECT region, count(*) AS row_count, sum(cents)::DOUBLE AS total_revenue,
    rank() OVER (ORDER BY sum(cents) DESC NULLS LAST) AS revenue_rank,
    (SELECT count(*) FROM high) AS high_count, (SELECT sum(cents)::DOUBLE FROM high) AS high_sum,
    (SELECT sum(cents)::DOUBLE / count(*) FROM high) AS high_avg
FROM sales GROUP BY 1
"""

HIGH_VALUE_SALES = f"""{_SALES_CTE}
SELECT product_id, count(*) AS sale_count, sum(cents)::DOUBLE AS total_revenue,
    sum(cents)::DOUBLE / count(*) AS avg_revenue
FROM sales WHERE cents > 100 GROUP BY 1
"""

REGION_REVENUE_QUANTILES = """
SELECT region, n AS value_count, sorted[(n * 50 + 99) // 100] AS p50_revenue,
    sorted[(n * 90 + 99) // 100] AS p90_revenue, sorted[(n * 99 + 99) // 100] AS p99_revenue,
    product_count
FROM (
    SELECT region, count(*) FILTER (isfinite(revenue)) AS n,
        list(revenue ORDER BY revenue) FILTER (isfinite(revenue)) AS sorted,
        count(DISTINCT product_id) AS product_count
    FROM region_revenue GROUP BY 1
)
"""

TOP_PRODUCTS_PER_REGION = f"""{_SALES_CTE}, best AS (
    SELECT region, product_id, count(*) AS sale_count, sum(cents)::DOUBLE AS total_revenue,
        row_number() OVER (PARTITION BY region ORDER BY sum(cents) DESC, product_id) AS place
    FROM sales WHERE product_id IS NOT NULL AND cents IS NOT NULL GROUP BY 1, 2 QUALIFY place <= 5
)
SELECT region, place::INT AS place, product_id, category, brand, sale_count, total_revenue
FROM best LEFT JOIN product_catalogue ON product = product_id
"""

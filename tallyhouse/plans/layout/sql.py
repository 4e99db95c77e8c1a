"""DuckDB SQL for the expected contents of each layout. Spark determines physical row placement."""

from tallyhouse.functions.sql import round_to_cents_sql

REGION_TXN_TOTALS = f"""
SELECT region_code, count(*) AS row_count, count(DISTINCT customer_id) AS customer_count,
    sum({round_to_cents_sql("amount")})::DOUBLE AS total_amount
FROM region_txns GROUP BY 1
"""

COLOCATED_CONTENTS = f"""
SELECT region_code, 1::BIGINT AS file_count, row_count, total_amount FROM ({REGION_TXN_TOTALS})
"""

BALANCED_CONTENTS = f"""
SELECT nullif(region, '') AS region, count(*) AS row_count,
    sum({round_to_cents_sql("revenue")})::DOUBLE AS total_revenue
FROM region_revenue GROUP BY 1
"""

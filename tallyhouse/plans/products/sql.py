"""DuckDB SQL equivalents of the product reports."""

from tallyhouse.plans.medallion.sql import LAYERS

UNMATCHED_PRODUCTS = f"""{LAYERS}
SELECT product, count(*) AS event_count, sum(amount)::DOUBLE AS total_amount,
    min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM silver ANTI JOIN product_catalogue USING (product) GROUP BY 1
"""

PRODUCT_MONTHLY_RANK = f"""{LAYERS}, months AS (
    SELECT product, strftime(event_ts, '%Y-%m') AS event_month, category, sum(amount) AS total
    FROM purchases JOIN product_catalogue USING (product) GROUP BY ALL
)
SELECT product, event_month, category, total::DOUBLE AS revenue,
    rank() OVER (PARTITION BY category, event_month ORDER BY total DESC) AS rank_in_category,
    (lag(total) OVER w)::DOUBLE AS prev_revenue,
    (total - lag(total) OVER w)::DOUBLE AS revenue_change
FROM months WINDOW w AS (PARTITION BY product ORDER BY event_month)
"""

CATEGORY_BRAND_SUMMARY = f"""{LAYERS}
SELECT category, brand, paid::DOUBLE AS total_purchases, repaid::DOUBLE AS total_refunds,
    (paid - repaid)::DOUBLE AS net_revenue,
    repaid::DOUBLE / nullif(paid, 0)::DOUBLE AS refund_ratio, buyer_count
FROM (
    SELECT category, brand, coalesce(sum(amount) FILTER (event_type = 'purchase'), 0) AS paid,
        coalesce(sum(amount) FILTER (event_type = 'refund'), 0) AS repaid,
        count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyer_count
    FROM silver LEFT JOIN product_catalogue USING (product)
    WHERE event_type IN ('purchase', 'refund') GROUP BY 1, 2
)
"""

EXACT_DISTINCT_BUYERS = f"""{LAYERS}
SELECT category, coalesce(event_month, 'all') AS period, count(*) AS purchase_count,
    count(DISTINCT user_id) AS buyers
FROM (SELECT *, strftime(event_ts, '%Y-%m') AS event_month FROM purchases WHERE user_id IS NOT NULL)
LEFT JOIN product_catalogue USING (product)
GROUP BY GROUPING SETS ((category, event_month), (category))
"""

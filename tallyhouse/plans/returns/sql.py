"""DuckDB SQL queries for the return model's features and baselines."""

from tallyhouse.plans.medallion.sql import LAYERS

USABLE_ORDERS = """
SELECT * FROM return_orders
WHERE returned IN (0, 1) AND category IS NOT NULL AND customer_tier IS NOT NULL
    AND prior_returns IS NOT NULL AND isfinite(order_amount)
"""

_FEATURE_VALUES_CTE = f"""
WITH usable AS ({USABLE_ORDERS}), counted AS (
    SELECT 'category' AS feature, category AS feature_value, count(*) AS order_count
    FROM usable GROUP BY 2
    UNION ALL SELECT 'customer_tier', customer_tier, count(*) FROM usable GROUP BY 2
), indexed AS (
    SELECT *, (row_number() OVER w - 1)::INT AS value_index,
        row_number() OVER w < count(*) OVER (PARTITION BY feature) AS has_indicator
    FROM counted WINDOW w AS (PARTITION BY feature ORDER BY order_count DESC, feature_value)
)"""

ORDER_CATEGORY_INDEX = f"{_FEATURE_VALUES_CTE} SELECT * FROM indexed"

NEW_ORDER_INPUT_CHECK = f"""{_FEATURE_VALUES_CTE}, incoming AS (
    SELECT 'category' AS feature, category AS feature_value, count(DISTINCT order_id) AS n
    FROM new_orders GROUP BY 2
    UNION ALL SELECT 'customer_tier', customer_tier, count(DISTINCT order_id)
    FROM new_orders GROUP BY 2
)
SELECT feature, feature_value, coalesce(order_count, 0) AS train_count, coalesce(n, 0) AS new_count,
    train_count / (SELECT nullif(count(*), 0) FROM usable) AS train_share,
    new_count / (SELECT nullif(count(DISTINCT order_id), 0) FROM new_orders) AS new_share,
    train_count = 0 AS unseen
FROM counted FULL JOIN incoming USING (feature, feature_value)
"""

FEATURE_AUC_BASELINE = f"""{_FEATURE_VALUES_CTE}, ranked AS (
    SELECT feature, returned,
        (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
    FROM (
        SELECT 'order_amount' AS feature, order_amount AS x, returned FROM usable
        UNION ALL SELECT 'prior_returns', prior_returns, returned FROM usable
    ) WINDOW w AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, count(*) FILTER (returned = 1) AS positives,
    count(*) FILTER (returned = 0) AS negatives,
    (sum(mid_rank) FILTER (returned = 1) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM (VALUES ('order_amount'), ('prior_returns')) features(feature) LEFT JOIN ranked USING (feature)
GROUP BY 1
"""

PURCHASE_RETURN_FEATURES = f"""{LAYERS}
SELECT arrival_id, user_id, event_ts, category, amount::DOUBLE AS order_amount,
    (SELECT count(*) FROM refunds r WHERE r.user_id = p.user_id AND r.event_ts < p.event_ts)
        AS prior_returns,
    EXISTS (
        FROM refunds r WHERE r.user_id = p.user_id AND r.product = p.product
            AND r.event_ts BETWEEN p.event_ts AND p.event_ts + INTERVAL 30 DAYS
    )::BIGINT AS returned
FROM purchases p LEFT JOIN product_catalogue USING (product) WHERE user_id IS NOT NULL
"""

"""DuckDB SQL queries for the user reports."""

from tallyhouse.plans.medallion.sql import LAYERS

TOP_USERS_BY_NET_SPEND = f"""{LAYERS}
SELECT (row_number() OVER (ORDER BY g.net_spend DESC, user_id))::INT AS place, user_id,
    g.net_spend::DOUBLE AS net_spend
FROM gold_users g WHERE user_id IS NOT NULL QUALIFY place <= 20
"""

OVER_REFUNDED_USERS = f"""{LAYERS}
SELECT user_id, coalesce(paid, 0)::DOUBLE AS total_purchases, repaid::DOUBLE AS total_refunds,
    (coalesce(paid, 0) - repaid)::DOUBLE AS net_spend, paid IS NULL AS refund_only
FROM (SELECT user_id, sum(amount) AS repaid FROM refunds GROUP BY 1)
LEFT JOIN (SELECT user_id, sum(amount) AS paid FROM purchases GROUP BY 1) USING (user_id)
WHERE user_id IS NOT NULL AND repaid > coalesce(paid, 0)
"""

SKEWED_USER_JOIN = f"""{LAYERS}
SELECT arrival_id, user_id, event_type, amount::DOUBLE AS amount,
    total_purchases::DOUBLE AS user_purchases, net_spend::DOUBLE AS user_net_spend,
    CASE WHEN event_type = 'purchase' THEN amount::DOUBLE / total_purchases::DOUBLE END
        AS purchase_share
FROM silver LEFT JOIN gold_users USING (user_id)
"""

USER_RUNNING_BALANCE = f"""{LAYERS}, moves AS (
    SELECT *, amount AS effect FROM purchases UNION ALL SELECT *, -amount FROM refunds
)
SELECT arrival_id, user_id, event_ts, effect::DOUBLE AS net_effect,
    (sum(effect) OVER w)::DOUBLE AS running_net,
    date_diff('second', lag(event_ts) OVER w, event_ts) AS seconds_since_previous
FROM moves WHERE user_id IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, arrival_id)
"""

USER_RECENT_PRODUCTS = f"""{LAYERS}
SELECT user_id, sum(n)::BIGINT AS purchase_events, count(*) AS product_count,
    list(product ORDER BY latest DESC, product)[1:10] AS recent_products
FROM (
    SELECT user_id, product, count(*) AS n, max(event_ts) AS latest FROM purchases
    WHERE user_id IS NOT NULL AND product IS NOT NULL GROUP BY 1, 2
) GROUP BY 1
"""
